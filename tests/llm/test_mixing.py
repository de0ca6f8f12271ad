"""Mixing rates: expected domain totals meet the targets, and odd input keeps defined results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from steedval.llm.mixing import fit_rates, mixed, mixing_rates, rate, unmet_targets

SAID = {"en": "the cat and the dog of the house", "de": "der hund und die katze im haus", "fr": "le chat et le chien de la maison"}


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, rate string")


def plain_rates(tokens, membership, weights, most):
    """Least squares in plain numpy: small steps for a long time."""
    own = tokens @ membership
    wanted = np.clip(weights * (own / weights).max(), own, most * own)
    rates = np.ones(len(tokens))
    for _ in range(20_000):
        rates = np.clip(rates - 0.3 * membership @ (((rates * tokens) @ membership - wanted) / own), 1, most)
    return rates, (((rates * tokens) @ membership - wanted) ** 2 / own).sum()


def test_rates_equal_a_plain_least_squares_fit(spark):
    rng = np.random.default_rng(2)
    for scale, most in ((0.05, 4.0), (1.0, 4.0), (1.0, 1.5)):  # nearly certain and vague memberships
        membership = rng.dirichlet([scale * 6, scale * 2, scale], 300)
        tokens, weights = rng.integers(0, 500, 300), np.array([0.4, 0.4, 0.2])
        weighed = spark.createDataFrame([(int(n), p.tolist()) for n, p in zip(tokens, membership)], "n_tokens long, membership array<double>")
        steps = fit_rates(weighed, weights.tolist(), most)
        found = np.array([r[0] for r in weighed.select(rate(F.col("membership"), steps, most)).collect()])
        plain, loss = plain_rates(tokens, membership, weights, most)
        own = tokens @ membership
        wanted = np.clip(weights * (own / weights).max(), own, most * own)
        assert found.min() >= 1 and found.max() <= most
        assert (((found * tokens) @ membership - wanted) ** 2 / own).sum() <= loss + 5e-3 * own.sum()  # the steps end a little early
        assert (found * tokens) @ membership == pytest.approx((plain * tokens) @ membership, rel=0.03)


def test_expected_tokens_meet_the_targets(spark):
    share = {"en": 600, "de": 200, "fr": 100}
    rows = [(i, f"{SAID[d]} {i}" * (1 + i % 3), d if i % 4 else None, "s", "x") for i, d in enumerate(d for d, n in share.items() for _ in range(n))]
    docs = table(spark, rows)
    targets = {"en": 0.5, "de": 0.3, "fr": 0.2}
    labelled = docs.selectExpr("text", "lang as domain")
    rates = mixing_rates(docs, labelled, targets)
    found = rates.collect()
    assert len(found) == len(rows)
    sums = {d: sum(r["rate"] * r["n_tokens"] * r["domains"][d] for r in found) for d in targets}
    for domain, weight in targets.items():
        assert sums[domain] / sum(sums.values()) == pytest.approx(weight, abs=0.002)
    assert all(1 <= r["rate"] <= 4 and abs(r["copies"] - r["rate"]) < 1 for r in found)
    assert unmet_targets(rates, targets).count() == 0
    drawn = Counter(r["doc_id"] for r in mixed(docs, labelled, targets).collect())
    assert mixed(docs, labelled, targets).columns == docs.columns
    assert drawn == {r["doc_id"]: r["copies"] for r in found}


def test_targets_out_of_reach_are_reported_and_do_not_inflate_the_mix(spark):
    # One document in a thousand holds a Spanish word, and one is more likely Spanish than not.
    rows = [(i, SAID["en"] + (" perro" if i % 1000 == 0 else ""), "en", None, None) for i in range(3000)] + [(3000, "el perro y la casa", "es", None, None)]
    docs = table(spark, rows)
    targets = {"en": 0.84, "es": 0.16}
    rates = mixing_rates(docs, docs.selectExpr("text", "lang as domain"), targets)
    found = {r["doc_id"]: r["copies"] for r in rates.collect()}
    assert found[3000] in (3, 4) and sum(found.values()) <= 3100
    assert {r["domain"] for r in unmet_targets(rates, targets).collect()} == {"en", "es"}


def test_odd_rows_and_no_labels(spark):
    docs = table(spark, [(1, None, None, None, None), (1, None, None, None, None), (2, "", "en", "s", "r"), (3, "word", "xx", "s", "r")])
    found = mixing_rates(docs, docs.selectExpr("text", "cast(null as string) as domain"), {"en": 1, "de": 1}).collect()
    assert len(found) == 4 and all(r["domains"] == {"en": 0.5, "de": 0.5} for r in found)
    assert mixing_rates(docs.limit(0), docs.selectExpr("text", "lang as domain"), {"en": 1}).count() == 0


def test_scarce_domains_are_repeated_and_no_document_is_left_out(spark):
    share = {"en": 700, "de": 290, "fr": 10}
    docs = table(spark, [(i, f"{SAID[d]} {i}", d, "s", "x") for i, d in enumerate(d for d, n in share.items() for _ in range(n))])
    targets = {"en": 0.5, "de": 0.2, "fr": 0.1, "es": 0.2}  # no document is Spanish
    kept = Counter((r["doc_id"], r["lang"], len(r["text"].split())) for r in mixed(docs, docs.selectExpr("text", "lang as domain"), targets, 40.0).collect())
    assert len(kept) == 1000
    tokens = {d: sum(n * size for (_, lang, size), n in kept.items() if lang == d) for d in share}
    for domain in share:
        assert tokens[domain] / sum(tokens.values()) == pytest.approx(targets[domain] / 0.8, abs=0.02)


def test_rare_words_and_capitals_tell_the_domain(spark):
    made_up = {"en": "ab", "de": "xy"}  # every document has its own few words out of 400 per language
    rows = [(i, " ".join(f"{made_up[d]}{(7 * i + k * k) % 400}" for k in range(6)), d, None, None) for i, d in enumerate(["en", "de"] * 1000)]
    docs = table(spark, [(i, t.upper() if i % 3 == 0 else t, d, s, r) for i, t, d, s, r in rows])
    labelled = table(spark, rows).selectExpr("text", "lang as domain")
    found = mixing_rates(docs, labelled, {"en": 1, "de": 1}).collect()
    assert all(r["domains"][rows[r["doc_id"]][2]] > 0.9 for r in found)
