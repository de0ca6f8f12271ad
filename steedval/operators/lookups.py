"""Vocabulary lookups: canonical breed, gender and group, and the inverted taxonomy.

Vocabularies are small, fixed tables.  A lookup whose table is proven small
(counted against a bound) is inlined into the plan as a literal map or array,
so the listing table is never shuffled for it.  Beyond the bound the same
lookup runs as an ordinary join that Spark plans and AQE can re-plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest vocabulary that is inlined into an expression; larger ones are joined.
MAX_INLINE_TERMS = 10_000
# Largest vocabulary matched by a generated CASE chain (beyond it, an array filter).
MAX_CASE_TERMS = 200
UNKNOWN_BREED = "Unknown"
OTHER_GROUP = "Other"


def bounded_rows(df: DataFrame, max_rows: int) -> list | None:
    """All rows of ``df`` when it has at most ``max_rows``; None when it has more."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def vocab_of(vocab: DataFrame, kind: str) -> DataFrame:
    """Distinct terms of one kind, each at its smallest priority, with its canonical value."""
    return (
        vocab.filter(F.col("kind") == kind)
        .groupBy("term")
        .agg(
            F.min("priority").alias("priority"),
            F.min_by("canonical", "priority").alias("canonical"),
        )
    )


def _map_literal(pairs: list[tuple[str, str]]) -> Column:
    if not pairs:
        return F.create_map().cast("map<string,string>")
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k, _ in pairs]),
        F.array(*[F.lit(v) for _, v in pairs]).cast("array<string>"),
    )


def lookup(
    df: DataFrame,
    dim: DataFrame,
    key: str | Column,
    dim_key: str,
    dim_value: str,
    out: str,
    default: str | None = None,
    max_inline: int = MAX_INLINE_TERMS,
) -> DataFrame:
    """Add ``out`` = the ``dim_value`` whose ``dim_key`` equals ``key`` exactly, else ``default``.

    ``dim`` must hold each key once.  Small dimensions become a literal map;
    larger ones are left-joined.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    pairs = bounded_rows(dim.select(dim_key, dim_value).filter(F.col(dim_key).isNotNull()), max_inline)
    if pairs is not None:
        value = _map_literal([(r[0], r[1]) for r in pairs])[key_col]
        return df.withColumn(out, F.coalesce(value, F.lit(default)) if default is not None else value)
    right = dim.select(F.col(dim_key).alias("__lk_key"), F.col(dim_value).alias("__lk_val"))
    joined = df.join(right, key_col == F.col("__lk_key"), "left")
    value = F.coalesce(F.col("__lk_val"), F.lit(default)) if default is not None else F.col("__lk_val")
    return joined.withColumn(out, value).drop("__lk_key", "__lk_val")


def canonical_gender(df: DataFrame, vocab: DataFrame, gender: str = "gender", out: str = "gender_canonical") -> DataFrame:
    """Gelding, Mare or Stallion through the alias vocabulary (exact, case-sensitive); else ``""``."""
    genders = vocab_of(vocab, "gender")
    return lookup(df, genders, gender, "term", "canonical", out, default="")


def breed_group(df: DataFrame, group_map: DataFrame, breed: str = "breed_canonical", out: str = "breed_group") -> DataFrame:
    """Group of the canonical breed from the breed-to-group lookup; ``Other`` by default."""
    groups = group_map.groupBy("breed").agg(F.min("group_name").alias("group_name"))
    return lookup(df, groups, breed, "breed", "group_name", out, default=OTHER_GROUP)


def canonical_breed(
    df: DataFrame,
    vocab: DataFrame,
    breed: str = "breed",
    text: str = "breed_text",
    out: str = "breed_canonical",
    max_inline: int = MAX_INLINE_TERMS,
) -> DataFrame:
    """One vocabulary breed per row.

    The breed itself when it is exactly a vocabulary term; otherwise the
    term of smallest priority found in the raw text as a case-sensitive
    substring (list order beats specificity); otherwise ``Unknown``.
    """
    breeds = vocab_of(vocab, "breed").select("term", "priority")
    rows = bounded_rows(breeds.orderBy("priority", "term"), max_inline)
    if rows is None:
        return _canonical_breed_joined(df, breeds, breed, text, out)
    terms = [r["term"] for r in rows]
    if not terms:
        return df.withColumn(out, F.lit(UNKNOWN_BREED))
    if len(terms) <= MAX_CASE_TERMS:
        # a CASE chain in priority order compiles into the stage's generated code
        found = F.when(F.instr(F.col(text), F.lit(terms[0])) > 0, F.lit(terms[0]))
        for t in terms[1:]:
            found = found.when(F.instr(F.col(text), F.lit(t)) > 0, F.lit(t))
    else:
        ordered = F.array(*[F.lit(t) for t in terms])
        found = F.get(F.filter(ordered, lambda t: F.instr(F.col(text), t) > 0), 0)
    exact = F.col(breed).isin(terms)
    return df.withColumn(out, F.when(exact, F.col(breed)).otherwise(F.coalesce(found, F.lit(UNKNOWN_BREED))))


# Length of the character grams used to index large breed vocabularies.
GRAM = 3


def _canonical_breed_joined(df: DataFrame, breeds: DataFrame, breed: str, text: str, out: str) -> DataFrame:
    """Exact substring matching against a vocabulary too large to inline.

    The match depends only on the text, so each distinct text is matched
    once.  Each term is indexed by its first ``GRAM`` characters (shorter
    terms by themselves); each text is cut into every substring of length 1
    to ``GRAM`` with its offset.  An equi-join on (substring, length) finds
    candidate (text, term, offset) triples, which are then verified exactly;
    the best term per text is an aggregate.  Rows get it back by a join on
    the text (AQE splits a hot text).
    """
    texts = df.select(F.col(text).alias("__text")).filter(F.length("__text") > 0).distinct()
    grams = (
        texts.select("__text", F.explode(F.sequence(F.lit(1), F.length("__text"))).alias("__pos"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(GRAM))).alias("__len"))
        .withColumn("__gram", F.substring("__text", F.col("__pos"), F.col("__len")))
    )
    index = breeds.filter(F.length("term") > 0).select(
        "term",
        "priority",
        F.substring("term", 1, GRAM).alias("__gram"),
        F.least(F.length("term"), F.lit(GRAM)).alias("__len"),
    )
    verify = F.substring(F.col("__text"), F.col("__pos"), F.length("term")) == F.col("term")
    matches = grams.join(index, ["__gram", "__len"]).filter(verify)
    best = matches.groupBy("__text").agg(F.min_by("term", F.struct("priority", "term")).alias("__found"))
    exact = breeds.select(F.col("term").alias("__exact")).distinct()
    result = (
        df.join(best, F.col(text) == F.col("__text"), "left")
        .join(exact, F.col(breed) == F.col("__exact"), "left")
        .withColumn(
            out,
            F.when(F.col("__exact").isNotNull(), F.col(breed)).otherwise(F.coalesce("__found", F.lit(UNKNOWN_BREED))),
        )
    )
    return result.drop("__text", "__found", "__exact")


def invert_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """Member breed to group: the group of smallest priority wins; ``n_groups`` counts distinct groups."""
    members = taxonomy.select("group_name", "priority", F.explode_outer("members").alias("breed")).filter(
        F.col("breed").isNotNull()
    )
    return members.groupBy("breed").agg(
        F.min_by("group_name", F.struct("priority", "group_name")).alias("group_name"),
        F.count_distinct("group_name").cast("int").alias("n_groups"),
    )
