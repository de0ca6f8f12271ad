"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame that is stored as Parquet and read back as the
documents of the next stage.  A null text counts as an empty one, long texts are handled whole, repeated rows are handled
like any others, further columns are kept, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steedval.llm import mixing, packing, personal_data, quality, queries, simhash
from steedval.session import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: fingerprints of three-word shingles within three bits."""
    return simhash.keep_representatives(docs, shingle_words=3, max_bits=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; the stored length follows."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents of scarce languages, up to four times, to bring languages near their wanted shares of all tokens."""
    return mixing.mixed(docs, docs.select("text", F.col("lang").alias("domain")), queries.LANGUAGE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Give every document its place in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, queries.vocabulary("word_bpe_49k.json", exact_text=False), length=2048)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return what the last one makes."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
