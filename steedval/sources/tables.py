"""Declared schemas of the stored tables, and a loader that uses them.

Reading with a declared schema keeps every job's types stable whatever files
a folder holds, and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_LISTINGS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("batch", T.IntegerType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("breed", T.StringType()),
        T.StructField("breed_text", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("color", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("zip", T.StringType()),
        T.StructField("height", T.StringType()),
        T.StructField("temperament", T.IntegerType()),
        T.StructField("warmblood", T.BooleanType()),
        T.StructField("sold", T.BooleanType()),
        T.StructField("sold_here", T.BooleanType()),
        T.StructField("gender", T.StringType()),
        T.StructField("for_sale", T.BooleanType()),
        T.StructField("for_lease", T.BooleanType()),
        T.StructField("registered", T.BooleanType()),
        T.StructField("skills", T.ArrayType(T.StringType())),
        T.StructField("description", T.StringType()),
        T.StructField("scraped_at", T.TimestampType()),
    ]
)

AD_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

RESULT_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

SEEN_ADS = T.StructType(
    [
        T.StructField("ad_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("seen_at", T.TimestampType()),
    ]
)

REJECT_LINES = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("batch", T.IntegerType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

VALUATION_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("breed", T.StringType()),
        T.StructField("inches", T.DoubleType()),
        T.StructField("gender", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

VOCAB_TERMS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("canonical", T.StringType()),
    ]
)

BREED_TAXONOMY = T.StructType(
    [
        T.StructField("group_name", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("members", T.ArrayType(T.StringType())),
    ]
)

BREED_GROUP_MAP = T.StructType(
    [
        T.StructField("breed", T.StringType()),
        T.StructField("group_name", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "raw_listings": RAW_LISTINGS,
    "ad_pages": AD_PAGES,
    "result_pages": RESULT_PAGES,
    "seen_ads": SEEN_ADS,
    "reject_lines": REJECT_LINES,
    "valuation_requests": VALUATION_REQUESTS,
    "vocab_terms": VOCAB_TERMS,
    "breed_taxonomy": BREED_TAXONOMY,
    "breed_group_map": BREED_GROUP_MAP,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table (a Parquet file or folder, or a glob of batches)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_batches(spark: SparkSession, pattern: str, name: str = "raw_listings") -> DataFrame:
    """Read every stored batch matching a path glob as one table."""
    return spark.read.schema(SCHEMAS[name]).parquet(pattern)


class Tables:
    """Lazy access to the tables of one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.base_dir, name)
        return self._cache[name]
