"""Listing filters and deduplication, from stored batches to the training population.

Copies of a stored row share ``(source, row_no)``; one ad may be stored under
several sources.  "First per key" choices are aggregates of ``min(struct)``
rather than windows: Spark combines them map-side, so a key holding a third
of the table never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steedval.functions import fields
from steedval.operators import lookups

LISTING_KEY = ["source", "row_no"]

# Training filter bounds: asking price in whole dollars, height in inches.
MIN_TRAIN_PRICE = 1_000
MAX_TRAIN_PRICE = 100_000
MIN_TRAIN_INCHES = 50

# Constant per column for missing listing values; absent columns are ignored.
DEFAULT_FILLS: dict[str, object] = {
    "color": "",
    "gender": "",
    "height": "",
    "description": "",
    "temperament": 11,
    "warmblood": False,
    "registered": False,
    "for_lease": False,
    "for_sale": True,
    "mileage": 0,
}


def distinct_listings(raw: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per ``(source, row_no)``.

    Rows sharing ``(source, row_no)`` are identical copies, so a plain
    ``distinct`` of the projected columns keeps exactly one; it plans as a
    hash aggregate that removes repeats map-side, before the shuffle.
    """
    df = raw if columns is None else raw.select(*dict.fromkeys([*LISTING_KEY, *columns]))
    return df.distinct()


def is_valid() -> Column:
    """An ad id, a known positive price and a real non-negative age."""
    return (
        F.col("id").isNotNull()
        & (F.col("id") >= 0)
        & F.col("price").isNotNull()
        & (F.col("price") > 0)
        & F.col("age").isNotNull()
        & ~F.isnan("age")
        & (F.col("age") >= 0)
    )


def valid_listings(raw: DataFrame, columns: Iterable[str] = ("id", "price", "age")) -> DataFrame:
    """Valid rows, one per ``(source, row_no)``; the filter runs before the shuffle."""
    cols = list(dict.fromkeys([*LISTING_KEY, "id", "price", "age", *columns]))
    return raw.select(*cols).filter(is_valid()).distinct()


def first_per_key(df: DataFrame, key: str | list[str], order: list[str], columns: Iterable[str]) -> DataFrame:
    """The row of smallest ``order`` per ``key``, as one map-side-combinable aggregate."""
    keys = [key] if isinstance(key, str) else list(key)
    carried = [c for c in dict.fromkeys([*order, *columns]) if c not in keys]
    best = F.min(F.struct(*[F.col(c) for c in carried])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in carried])


def dedup_listings(raw: DataFrame, columns: Iterable[str] = ("price",)) -> DataFrame:
    """One row per valid id: the copy with the smallest source, then row number.

    Validity is checked first, so an invalid copy never competes.  Exact
    repeated rows need no separate pass: they tie on every column.
    """
    cols = list(dict.fromkeys(["id", "source", "row_no", *columns]))
    valid = raw.select(*dict.fromkeys([*cols, "price", "age"])).filter(is_valid())
    return first_per_key(valid, "id", LISTING_KEY, [c for c in cols if c not in ("id",)])


TRAINING_RAW_COLUMNS = ("price", "age", "height", "gender", "breed", "breed_text", "color")


def with_canonical_fields(df: DataFrame, vocab: DataFrame, group_map: DataFrame | None = None) -> DataFrame:
    """Add inches, canonical gender and breed (and breed group when a map is given)."""
    out = df.withColumn("inches", fields.height_to_inches("height"))
    out = lookups.canonical_gender(out, vocab, "gender", "gender_canonical")
    out = lookups.canonical_breed(out, vocab, "breed", "breed_text", "breed_canonical")
    if group_map is not None:
        out = lookups.breed_group(out, group_map, "breed_canonical", "breed_group")
    return out


def is_trainable() -> Column:
    return (
        (F.col("age") > 0)
        & F.col("price").between(MIN_TRAIN_PRICE, MAX_TRAIN_PRICE)
        & (F.col("inches") > MIN_TRAIN_INCHES)
        & (F.col("gender_canonical") != "")
        & (F.col("breed_canonical") != lookups.UNKNOWN_BREED)
    )


TRAINING_COLUMNS = [
    "id",
    "source",
    "row_no",
    "age",
    "gender",
    "inches",
    "color",
    "breed",
    "breed_group",
    "price",
    "log_price",
]


def training_population(
    raw: DataFrame, vocab: DataFrame, group_map: DataFrame, extra: Iterable[str] = ()
) -> DataFrame:
    """Deduplicated listings a price model may learn from, with readable features and label."""
    return trainable_rows(dedup_listings(raw, [*TRAINING_RAW_COLUMNS, *extra]), vocab, group_map, extra)


def trainable_rows(kept: DataFrame, vocab: DataFrame, group_map: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """The training columns of those valid rows, one per ad, that a price model may learn from."""
    canon = with_canonical_fields(kept, vocab, group_map)
    trainable = canon.filter(is_trainable())
    return trainable.select(
        "id",
        "source",
        "row_no",
        "age",
        F.col("gender_canonical").alias("gender"),
        "inches",
        "color",
        F.col("breed_canonical").alias("breed"),
        "breed_group",
        "price",
        fields.log10_price("price").alias("log_price"),
        *extra,
    )


def price_outliers(raw: DataFrame, lower: int = 0, upper: int = 100_000) -> DataFrame:
    """Flag rows priced above ``upper`` or below ``lower``; a null price is not an outlier."""
    rows = distinct_listings(raw.filter(F.col("id").isNotNull()), ["id", "price"])
    outlier = F.coalesce((F.col("price") > upper) | (F.col("price") < lower), F.lit(False))
    return rows.select("source", "row_no", "id", "price", outlier.alias("outlier"))


def union_listings(*tables: DataFrame) -> DataFrame:
    """Append listing tables by column name, keeping repeats; absent columns become null."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


def fill_defaults(df: DataFrame, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Replace nulls with one constant per column; columns the table lacks are ignored."""
    defaults = DEFAULT_FILLS if defaults is None else defaults
    present = {k: v for k, v in defaults.items() if k in df.columns}
    return df.withColumns({k: F.coalesce(F.col(k), F.lit(v).cast(df.schema[k].dataType)) for k, v in present.items()})
