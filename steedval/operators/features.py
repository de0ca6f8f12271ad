"""Feature jobs: flattened skills, description text, keyword and skill flags,
category codes, TF-IDF weights and chi-squared term selection.

Flags are computed against a vocabulary that a scalar subquery hands to every
task as one array value, so a listing row is flagged without a join or a
shuffle, whatever the vocabulary's size.  TF-IDF tokenises and counts with
Spark ML stages; the only shuffles are the small global aggregates for the
vocabulary itself and the document frequencies.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import CountVectorizerModel, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steedval.functions import fields
from steedval.operators.lookups import MAX_INLINE_TERMS, bounded_rows, vocab_of
from steedval.operators.stats import rank_within

CATEGORY_COLUMNS = ("breed", "color", "gender", "breed_group")

# Tokens: maximal runs of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def terms_of(vocab: DataFrame, kind: str, max_terms: int = MAX_INLINE_TERMS) -> list[str]:
    """Distinct terms of one vocabulary kind in priority order, for jobs that make one column per term.

    More terms than a table can have columns for are refused.
    """
    rows = bounded_rows(vocab_of(vocab, kind).select("term", "priority").orderBy("priority", "term"), max_terms)
    if rows is None:
        raise ValueError(f"vocabulary '{kind}' has more than {max_terms} terms")
    return [r["term"] for r in rows if r["term"] is not None]


def term_array(vocab: DataFrame, kind: str) -> Column:
    """The distinct terms of one vocabulary kind in priority order, as one array found when the query runs."""
    entries = F.sort_array(F.collect_list(F.struct("priority", "term")))
    return vocab_of(vocab, kind).filter("term is not null").agg(F.transform(entries, lambda e: e["term"])).scalar()


def flag_column_name(prefix: str, term: str) -> str:
    """``kw_`` / ``skill_`` plus the term in lower case with non-alphanumerics as ``_``."""
    return prefix + re.sub(r"[^0-9a-z]+", "_", term.lower()).strip("_")


def flag_names(prefix: str, terms: Sequence[str]) -> list[str]:
    """Column names for flags; two terms that would share a name are refused."""
    names = [flag_column_name(prefix, t) for t in terms]
    seen: dict[str, str] = {}
    for term, name in zip(terms, names):
        if name in seen and seen[name] != term:
            raise ValueError(f"flag columns clash: {seen[name]!r} and {term!r} both give {name!r}")
        seen[name] = term
    return names


def contains_flag(text: Column, term: str | Column) -> Column:
    t = F.lit(term) if isinstance(term, str) else term
    return (F.instr(text, t) > 0).cast("int")


def flags_long(df: DataFrame, key: Sequence[str], text: Column, terms: Column, name: str) -> DataFrame:
    """One row per input row and term: ``(key..., name, flag)`` with flag 1 when text contains the term."""
    texts = df.select(*key, text.alias("__text"))  # built once per row, before it is paired with every term
    paired = texts.select(*key, "__text", F.explode(terms).alias(name))
    return paired.select(*key, name, contains_flag(F.col("__text"), F.col(name)).alias("flag"))


def keyword_flags(df: DataFrame, vocab: DataFrame, key: Sequence[str] = ("source", "row_no")) -> DataFrame:
    """Per row and distinct keyword stem: does the lower-cased description contain it."""
    return flags_long(df, list(key), fields.description_lower("description"), term_array(vocab, "keyword"), "keyword")


def skill_flags(df: DataFrame, vocab: DataFrame, key: Sequence[str] = ("source", "row_no")) -> DataFrame:
    """Per row and vocabulary skill: does the flattened skills text contain it (case-sensitive)."""
    return flags_long(df, list(key), fields.skills_text("skills"), term_array(vocab, "skill"), "skill")


def with_skill_flags(df: DataFrame, vocab: DataFrame) -> DataFrame:
    """Adds ``skill_flags``: 0/1 per vocabulary skill in priority order, as one array column."""
    once = F.array(fields.skills_text("skills"))  # the text is built once, not per term
    flags = F.transform(once, lambda text: F.transform("__terms", lambda term: contains_flag(text, term)))
    return df.withColumn("__terms", term_array(vocab, "skill")).withColumn("skill_flags", F.get(flags, 0)).drop("__terms")


def wide_flags(df: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add one 0/1 column per keyword (``kw_``) and per skill (``skill_``) in one projection."""
    keywords = sorted(set(terms_of(vocab, "keyword")))
    skills = terms_of(vocab, "skill")
    kw_names = flag_names("kw_", keywords)
    sk_names = flag_names("skill_", skills)
    clash = (set(kw_names) | set(sk_names)) & set(df.columns)
    if clash or set(kw_names) & set(sk_names):
        raise ValueError(f"flag columns clash with existing columns: {sorted(clash)}")
    desc = fields.description_lower("description")
    text = fields.skills_text("skills")
    cols = {n: contains_flag(desc, t) for n, t in zip(kw_names, keywords)}
    cols.update({n: contains_flag(text, t) for n, t in zip(sk_names, skills)})
    return df.withColumns(cols)


# ---------------------------------------------------------------- category codes


def category_codes(df: DataFrame, columns: Iterable[str] = CATEGORY_COLUMNS) -> DataFrame:
    """``(column_name, value, code)``: each distinct non-null value's rank by code point, from 0.

    Spark orders strings by their UTF-8 bytes, which is code-point order.  The values of a column are ranked by
    several tasks, so free text can have any number of them.
    """
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    distinct = df.select(F.inline(F.array(*pairs))).filter(F.col("value").isNotNull()).distinct()
    ranked = rank_within(distinct, ["column_name"], "value", out="code")
    return ranked.withColumn("code", (F.col("code") - 1).cast("int"))


def labels_by_column(codes: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Code tables as label lists (index = code).  A fitted encoder holds every label, so all of them are read."""
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in codes.select("column_name", "code", "value").orderBy("column_name", "code").collect():
        out[r["column_name"]].append(r["value"])
    return out


def encode_values(values: DataFrame, codes: DataFrame) -> DataFrame:
    """``values (column_name, value, ...)`` with ``code`` for ``value``; null stays null, an unlisted value is an error."""
    found = values.join(codes.select("column_name", "value", "code"), ["column_name", "value"], "left")
    unseen = F.raise_error(F.concat(F.lit("unseen label: "), F.col("value"))).cast("int")
    return found.withColumn("code", F.when(F.col("value").isNotNull() & F.col("code").isNull(), unseen).otherwise(F.col("code"))).drop("value")


def decode_values(coded: DataFrame, codes: DataFrame) -> DataFrame:
    """``coded (column_name, code, ...)`` with the ``value`` of ``code``; null stays null, a code out of range is an error."""
    found = coded.join(codes.select("column_name", "code", "value"), ["column_name", "code"], "left")
    unknown = F.raise_error(F.concat(F.lit("code out of range: "), F.col("code").cast("string"))).cast("string")
    return found.withColumn("value", F.when(F.col("code").isNotNull() & F.col("value").isNull(), unknown).otherwise(F.col("value"))).drop("code")


# ---------------------------------------------------------------- text features


class TermRarity(NamedTuple):
    """A vocabulary of description terms and how rare each is among the rows it was learned from."""

    terms: list[str]
    idf: list[float]


def _tokens(df: DataFrame, key: str, text: str) -> DataFrame:
    tokenizer = RegexTokenizer(
        inputCol=text, outputCol="__tokens", pattern=TOKEN_PATTERN, gaps=False, toLowercase=False, minTokenLength=2
    )
    return tokenizer.transform(df.select(key, text)).select(key, "__tokens")


def _term_counts(tokens: DataFrame, key: str, terms: list[str]) -> DataFrame:
    counter = CountVectorizerModel.from_vocabulary(terms, inputCol="__tokens", outputCol="__cv")
    return counter.transform(tokens).select(key, vector_to_array("__cv").alias("__counts"))


def learn_rarity(df: DataFrame, vocab: DataFrame, key: str = "id", text: str = "description_lower", k: int = 20) -> TermRarity:
    """The ``k`` most frequent terms of ``df`` that are no stop words, ties by term, and their inverse frequency.

    ``idf = ln((1 + n) / (1 + df)) + 1``.  Only ``k`` terms and their numbers reach the driver.
    """
    tokens = _tokens(df, key, text).persist()
    try:
        counts = tokens.select(F.explode("__tokens").alias("term")).groupBy("term").count()
        kept = counts.join(vocab_of(vocab, "stopword").select("term"), "term", "left_anti")
        terms = [r["term"] for r in kept.orderBy(F.desc("count"), "term").limit(k).collect()]
        if not terms:
            return TermRarity([], [])
        found = [F.count_if(F.get("__counts", i) > 0) for i in range(len(terms))]
        n, *rows = _term_counts(tokens, key, terms).agg(F.count("*"), *found).first()
    finally:
        tokens.unpersist()
    return TermRarity(terms, [math.log((1.0 + n) / (1.0 + having)) + 1.0 for having in rows])


def weigh_terms(df: DataFrame, rarity: TermRarity, key: str = "id", text: str = "description_lower") -> DataFrame:
    """``(key, term, term_count, idf, weight)`` per row and term it contains; squared weights of a row sum to one.

    A weight is ``(1 + ln(term_count)) * idf`` before scaling.  Rows without a term of the vocabulary give none.
    """
    if not rarity.terms:
        return df.select(key, F.inline(F.array().cast("array<struct<term:string,term_count:int,idf:double,weight:double>>")))
    terms, idf = F.array(*map(F.lit, rarity.terms)), F.array(*map(F.lit, rarity.idf))
    raw = F.transform("__counts", lambda c, i: F.when(c > 0, (F.log(c) + 1.0) * F.get(idf, i)).otherwise(F.lit(0.0)))
    weighed = _term_counts(_tokens(df, key, text), key, rarity.terms).select(key, "__counts", raw.alias("__w"))
    norm = F.sqrt(F.aggregate("__w", F.lit(0.0), lambda total, w: total + w * w))
    rows = F.transform(
        "__w",
        lambda w, i: F.struct(
            F.get(terms, i).alias("term"), F.get("__counts", i).cast("int").alias("term_count"), F.get(idf, i).alias("idf"), (w / norm).alias("weight")
        ),
    )
    return weighed.filter(norm > 0).select(key, F.inline(F.filter(rows, lambda r: r["term_count"] > 0)))


def chi2_terms(weights: DataFrame, rows: DataFrame, key: str = "id", label: str = "log_price", k: int = 10) -> DataFrame:
    """Terms most associated with half-decade price bands by chi-squared on TF-IDF weights.

    With ``O`` a term's summed weight in a class, ``T`` its total and ``s`` a
    class's share of rows, ``E = T * s`` and the statistic
    ``sum (O - E)^2 / E = sum O^2 / E - T`` over classes (absent weights are
    0), so no term-by-class grid is ever built.
    """
    classed = rows.select(key, F.floor(F.col(label) * 2).alias("__class"))
    shares = classed.groupBy("__class").count().withColumn(
        "__share", F.col("count") / F.sum("count").over(Window.partitionBy())
    )
    observed = (
        weights.join(classed, key)
        .groupBy("term", "__class")
        .agg(F.sum("weight").alias("__o"))
    )
    per_term = (
        observed.join(F.broadcast(shares.select("__class", "__share")), "__class")
        .groupBy("term")
        .agg(F.sum("__o").alias("__t"), F.sum(F.col("__o") * F.col("__o") / F.col("__share")).alias("__q"))
    )
    scored = per_term.select("term", (F.col("__q") / F.col("__t") - F.col("__t")).alias("chi2"))
    top = scored.orderBy(F.desc("chi2"), "term").limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("chi2"), "term")).cast("int"))
