"""Mixing a corpus to target weights with soft domain membership.

A word classifier, trained on labelled documents, gives every document its probabilities of belonging to each domain.
Every document has a rate, how many copies of it to expect in the mix, from one up to a limit.  The tokens expected of
each domain are the sum over all documents of rate, length and probability.  Projected gradient steps bring them as
near to the wanted numbers as least squares can: each step sums over all documents, then moves every document's rate
by what its domains have too much or too little, and back into its bounds.  So scarce domains are repeated and no
document is left out.  All work on documents is built-in expressions and aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steedval.llm.columns import let, words_of
from steedval.llm.samples import texts_per_label
from steedval.session import new_run_dir

#: Labelled documents the classifier is trained on, about.
TRAINING_ROWS = 5_000
#: All words of the training documents count.  They are told apart by a hash with so many values.
BUCKETS = 1 << 17
#: The part of a word's frequency in each domain that comes from all domains.
SHARED = 0.02
#: Gradient steps at most, and the largest move of a rate at which they end.
STEPS, CLOSE = 40, 1e-4
#: Copies of a document at most.  Models learn from text repeated so often nearly as well as from new text.
MOST_COPIES = 4.0


class Classifier(NamedTuple):
    """Log-probabilities per domain: before any word is seen, and of each word by its bucket.

    ``words`` has one row with one array; buckets without a known word are null.
    """

    domains: tuple[str, ...]
    prior: list[float]
    words: DataFrame


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def fit_classifier(labelled: DataFrame, domains: tuple[str, ...]) -> Classifier:
    """Train a naive Bayes classifier on ``labelled (text, domain)``; rows with other domains or without words are left out.

    No document belongs to a domain without usable rows.  If none has any, all are equally likely for every document.
    """
    known = labelled.filter(F.col("domain").isin(*domains) & (F.size(words_of(F.col("text"))) > 0)).select("text", "domain")
    sample, rows = texts_per_label(known, "domain", TRAINING_ROWS)
    counts = [F.count_if(F.col("domain") == d).cast("double").alias(f"n{k}") for k, d in enumerate(domains)]
    words = sample.select("domain", F.explode(words_of(F.lower("text"))).alias("word"))
    found = words.groupBy(_bucket(F.col("word")).alias("bucket")).agg(*counts).toArrow()
    used = np.stack([found[f"n{k}"].to_numpy() for k in range(len(domains))], axis=1)
    totals = used.sum(axis=0)
    own = used / np.maximum(totals, 1)
    overall = own.sum(axis=1, keepdims=True) / max((totals > 0).sum(), 1)
    table: list[list[float] | None] = [None] * BUCKETS
    for bucket, logs in zip(found["bucket"].to_pylist(), np.log((1 - SHARED) * own + SHARED * overall).tolist()):
        table[bucket] = logs
    stored = pa.table({"logs": pa.array([table], pa.list_(pa.list_(pa.float64())))})
    prior = [math.log(rows[d]) if d in rows else -math.inf if rows else 0.0 for d in domains]
    return Classifier(domains, prior, labelled.sparkSession.createDataFrame(stored))


def posteriors(words: Column, table: Column, prior: list[float]) -> Column:
    """The probabilities of the domains, in their order, given a document's lower-cased words and a classifier's numbers."""

    def read(so_far: Column, word: Column) -> Column:
        return F.coalesce(F.zip_with(so_far, F.get(table, _bucket(word)), lambda a, b: a + b), so_far)

    logs = F.aggregate(words, F.array(*map(F.lit, prior)), read)
    shares = let(logs, lambda all_: let(F.array_max(all_), lambda most: F.transform(all_, lambda x: F.exp(x - most))))
    return let(shares, lambda s: let(F.aggregate(s, F.lit(0.0), lambda a, b: a + b), lambda total: F.transform(s, lambda x: x / total)))


def rate(membership: Column, steps: list[list[float]], most: float) -> Column:
    """A document's rate after gradient ``steps``, each with a number per domain, from a rate of one."""
    p = [F.get(membership, k) for k in range(len(steps[0]))] if steps else []
    found = F.lit(1.0)
    for step in steps:
        found = F.least(F.lit(most), F.greatest(F.lit(1.0), found - sum((x * g for x, g in zip(p[1:], step[1:])), p[0] * step[0])))
    return found


def copies(found: Column, key: Column) -> Column:
    """Whole copies to take: the rate rounded up or down by a hash of ``key``, so that totals match in expectation."""
    draw = F.pmod(F.xxhash64(key, F.lit("mix")), F.lit(1_000_000)) / 1_000_000
    exact = F.round(found, 9)  # sums of probabilities miss one by a little
    return (F.floor(exact) + F.when(draw < exact - F.floor(exact), 1).otherwise(0)).cast("int")


def fit_rates(weighed: DataFrame, weights: list[float], most: float) -> list[list[float]]:
    """The gradient steps that bring the rates of ``weighed (n_tokens, membership)`` to the target ``weights``.

    The mix is as large as the most abundant domain makes it, whose documents are taken once.  What ``most`` copies of
    a domain can't reach is not asked of it, so stray probabilities don't raise the rates of other documents.  The
    squares are weighed by the domains' own tokens, which lets whole steps converge.
    """
    tokens = [F.col("n_tokens") * F.get("membership", k) for k in range(len(weights))]

    def expected(steps: list[list[float]]) -> np.ndarray:
        rates = rate(F.col("membership"), steps, most)
        return np.array([x or 0.0 for x in weighed.select(*(t.alias(f"t{k}") for k, t in enumerate(tokens)), rates.alias("rate")).agg(*(F.sum(F.col(f"t{k}") * F.col("rate")) for k in range(len(weights)))).first()])

    own, share = expected([]), np.array(weights, float)
    common = (share > 0) & (own > 0)
    if not common.any():
        return []
    wanted = np.clip(share * (own[common] / share[common]).max(), own, most * own)
    steps: list[list[float]] = []
    found = own
    while len(steps) < STEPS:
        step = np.where(own > 0, (found - wanted) / np.maximum(own, 1e-300), 0.0)
        if np.abs(step).max() < CLOSE:
            break
        steps.append(step.tolist())
        before, found = found, expected(steps)
        if np.abs(found - before).max() <= CLOSE * own.sum() / len(own) / 100:
            break
    return steps


def _weighed(docs: DataFrame, classifier: Classifier, kept: Column) -> DataFrame:
    """Rows ``(kept, n_tokens, membership)`` of ``docs``, with tokens counted as words; stored, so that texts are judged once."""
    # The optimizer moves the subquery to its one use, so that rows do not carry the table.
    given = docs.select(kept.alias("kept"), words_of(F.lower(docs["text"])).alias("words"), classifier.words.scalar().alias("table"))
    found = let(F.col("words"), lambda w: F.struct(F.size(w).cast("bigint").alias("n_tokens"), posteriors(w, F.col("table"), classifier.prior).alias("membership")))
    folder = new_run_dir(docs.sparkSession, "mixing")
    given.select("kept", found.alias("found")).select("kept", "found.n_tokens", "found.membership").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], most_copies: float = MOST_COPIES) -> DataFrame:
    """One row per document: ``doc_id, source, n_tokens, domains`` (probability per domain), ``rate`` and ``copies``.

    ``targets`` are token weights per domain, in any unit.  Every row is taken at least once and ``most_copies`` times at
    most; ``unmet_targets`` tells which targets that leaves open.  Null and blank texts have no tokens and the domains'
    prior probabilities.  Repeated rows are rated like others.
    """
    classifier = fit_classifier(labelled, tuple(targets))
    source = docs["source"] if "source" in docs.columns else F.lit(None).cast("string")
    weighed = _weighed(docs, classifier, F.struct(docs["doc_id"].alias("doc_id"), source.alias("source")))
    rated = weighed.withColumn("rate", rate(F.col("membership"), fit_rates(weighed, list(targets.values()), most_copies), most_copies))
    domains = F.map_from_arrays(F.array(*map(F.lit, classifier.domains)), "membership")
    return rated.select("kept.*", "n_tokens", domains.alias("domains"), "rate", copies(F.col("rate"), F.col("kept.doc_id")).alias("copies"))


def unmet_targets(rates: DataFrame, targets: Mapping[str, float], tolerance: float = 0.05) -> DataFrame:
    """Domains whose share of the tokens in a mix misses its target by more than ``tolerance`` of it: ``domain, target, share``.

    ``rates`` is what ``mixing_rates`` gives.
    """
    tokens = F.sum(F.col("rate") * F.col("n_tokens") * F.col("p")).alias("tokens")
    sums = rates.select("rate", "n_tokens", F.explode("domains").alias("domain", "p")).groupBy("domain").agg(tokens)
    wanted = rates.sparkSession.createDataFrame([(d, float(w) / sum(targets.values())) for d, w in targets.items()], "domain string, target double")
    found = wanted.join(sums, "domain", "left").join(sums.agg(F.sum("tokens").alias("all")))
    share = F.coalesce(F.try_divide("tokens", "all"), F.lit(0.0))
    return found.select("domain", "target", share.alias("share")).filter(F.abs(F.col("share") - F.col("target")) > tolerance * F.col("target"))


def mixed(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], most_copies: float = MOST_COPIES) -> DataFrame:
    """The rows of ``docs`` with all their columns, each as often as its rate in ``mixing_rates`` says."""
    weighed = _weighed(docs, fit_classifier(labelled, tuple(targets)), F.struct(*docs.columns))
    drawn = copies(rate(F.col("membership"), fit_rates(weighed, list(targets.values()), most_copies), most_copies), F.col("kept.doc_id"))
    return weighed.select("kept", F.explode(F.array_repeat(F.lit(0), drawn)).alias("copy")).select("kept.*")
