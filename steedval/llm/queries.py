"""The corpus jobs over stored tables, one function per job, taking ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steedval.llm import embeddings, language, mixing, packing, quality, records, search, simhash, toxicity, url_filter, warc
from steedval.llm import personal_data as pii
from steedval.llm.tokens import Vocabulary
from steedval.session import checkpoint_dir, new_run_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def vocabulary(name: str, exact_text: bool, kept: int = 300_000) -> Vocabulary:
    """A tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name), exact_text, kept)


def simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and its group of documents within three bits."""
    return simhash.near_duplicates(_table(spark, base_dir, "documents"), shingle_words=3, max_bits=3)


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's length, symbol, stop-word and repetition measures, and whether the quality rules keep it."""
    return quality.quality_report(_table(spark, base_dir, "documents"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: strict spans counted per kind and hashed, and all spans with their places."""
    found = pii.find_personal_data(_table(spark, base_dir, "documents"))
    counts = [f"n_{kind}" for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.written(F.col("strict")), 256).alias("base_sha256"), pii.written(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), vocabulary("word_bpe_49k.json", exact_text=False, kept=800_000), length=2048)


#: Shares of all tokens that a multilingual corpus should hold.
LANGUAGE_WEIGHTS = {"en": 0.56, "de": 0.17, "fr": 0.16, "es": 0.11}


def source_mixing(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often to take every document so that the corpus holds its languages in the wanted shares.

    Documents whose language is stored serve as the labelled ones; all documents are weighed by what their text says.
    Every document is taken at least once, and those of scarce languages up to four times.
    """
    docs = _table(spark, base_dir, "documents")
    return mixing.mixing_rates(docs, docs.select("text", F.col("lang").alias("domain")), LANGUAGE_WEIGHTS)


def token_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every document's token ids as binary records, read them back, and return where each document lies."""
    docs = _table(spark, base_dir, "documents")
    files = records.write_records(docs, vocabulary("byte_bpe_50k.json", exact_text=True, kept=800_000), new_run_dir(spark, "token-records"))
    return records.read_records(spark, files)


URL_RULES = (
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's host, path and whether to fetch it, by rules or by the worth of similar pages.

    The first number in a URL's path is the id of the document that the page shows, so the quality labels of
    documents tell which pages are good.
    """
    pages = _table(spark, base_dir, "pages").select("page_id", "url")
    labels = _table(spark, base_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    shown = F.expr("try_cast(regexp_extract(url, '://[^/?#]*/(?:[^?#]*/)?([0-9]+)', 1) as bigint)")
    labelled = pages.select("url", shown.alias("doc_id")).join(labels, "doc_id").select("url", "good")
    return url_filter.judge_urls(pages, labelled, URL_RULES)


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's number of near-duplicates, its group, and whether it stands for the group."""
    return embeddings.near_duplicate_vectors(_table(spark, base_dir, "embeddings"), least_cosine=0.9)


def _remainder(n: int) -> Column:
    """The remainder of a checksum of ``doc_id``, by which held-out documents are chosen."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic every document is, as learned from the labels of four in five documents."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    scored = toxicity.toxicity_scores(docs, labels.filter(_remainder(5) != 0))
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, as learned from the stored languages of three in four documents."""
    docs = _table(spark, base_dir, "documents")
    network = language.fit(docs.filter(_remainder(4) != 2))
    return language.predict(docs, network).select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match the text of each benchmark item best."""
    return search.ranked(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), k=50)


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and return what each page's record holds.

    Revisits take size and digest of their payload from the record that they refer to.
    """
    checkpoint_dir(spark)
    pages = _table(spark, base_dir, "pages")
    stored = warc.read_archives(warc.write_archives(pages, new_run_dir(spark, "archives")))
    page_id = F.col("page_id").cast(pages.schema["page_id"].dataType).alias("page_id")
    digests = (F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"))
    read = stored.select("record_id", page_id, F.col("type").alias("record_type"), "refers_to", *digests).checkpoint()
    responses = read.filter("record_type = 'response'")
    shown = responses.select("page_id", "payload_bytes", "payload_digest", "record_type", F.lit(None).cast(pages.schema["page_id"].dataType).alias("refers_to"))
    origin = responses.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("origin_id"), "payload_bytes", "payload_digest")
    revisits = read.filter("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(origin, "refers_to", "left")
    return shown.unionByName(revisits.select("page_id", "payload_bytes", "payload_digest", "record_type", F.col("origin_id").alias("refers_to")))
