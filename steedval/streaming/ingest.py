"""Incremental ingestion of stored ad pages with Structured Streaming.

Pages arrive as Parquet files in a folder, in any order.  The result is one listing per ad that was not seen before
the ingestion began: that of its readable page with the smallest page id, whenever that page arrives.

A micro-batch touches no earlier output.  It writes its own listings, one per ad, as a run
``listings/level=0/batch_id=N``, and unreadable pages with their reasons as ``rejects/batch_id=N``.  Every
``MERGED`` runs of a level are merged into one run of the next level, in which the better page of an ad replaces the
others and ads seen before are gone.  So a row is rewritten once per level, and a reader opens a few runs per level
however many micro-batches there were.

Which runs a micro-batch writes follows from its number alone.  One that is replayed after a failure overwrites its own
runs.  The checkpoint records finished input, so a restarted job resumes where it stopped.  Nothing is dropped for
arriving late: there is no watermark.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from steedval.operators import listings, pages
from steedval.sources.stores import stored_rows
from steedval.sources.tables import AD_PAGES, RAW_LISTINGS, SEEN_ADS

#: Runs of one level that are merged into one of the next.
MERGED = 8

_LISTING_TYPES = {f.name: f.dataType for f in RAW_LISTINGS.fields}
RUN = T.StructType(
    [
        *(T.StructField(name, T.LongType()) for name in ("ad_id", "page_id")),
        T.StructField("source", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        *(T.StructField(name, _LISTING_TYPES[name]) for name in pages.LISTING_FIELDS),
    ]
)


def _run_path(out_dir: str, level: int, last: int) -> str:
    """The run of ``level`` whose last micro-batch is ``last``; it holds ``MERGED ** level`` of them."""
    return f"{out_dir}/listings/level={level}/batch_id={last}"


def _best_pages(rows: DataFrame) -> DataFrame:
    """One row per ad: its page with the smallest id."""
    return listings.first_per_key(rows, "ad_id", ["page_id"], RUN.names)


def _unseen(spark: SparkSession, out_dir: str, rows: DataFrame) -> DataFrame:
    """``rows`` of ads that were not seen before the ingestion began."""
    return rows.join(spark.read.schema(SEEN_ADS).parquet(f"{out_dir}/seen_start").select("ad_id"), "ad_id", "left_anti")


def merge_runs(spark: SparkSession, out_dir: str, batch_id: int) -> None:
    """Merge each level that ``batch_id`` completes into the next one."""
    level, size = 1, MERGED
    while (batch_id + 1) % size == 0:
        parts = [_run_path(out_dir, level - 1, batch_id - i * size // MERGED) for i in range(MERGED)]
        found = _unseen(spark, out_dir, spark.read.schema(RUN).parquet(*parts))
        _best_pages(found).write.mode("overwrite").parquet(_run_path(out_dir, level, batch_id))
        level, size = level + 1, size * MERGED


def start_ingest(
    spark: SparkSession,
    pages_dir: str,
    seen_start: DataFrame,
    out_dir: str,
    checkpoint: str,
    files_per_trigger: int = 256,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingestion stream; returns the running query."""
    out_dir = out_dir.rstrip("/")
    start_path = f"{out_dir}/seen_start"
    if stored_rows(spark, f"{start_path}/_SUCCESS", "value string") is None:
        # First run, or one that was cut short: keep the starting seen set beside the output.
        seen_start.select(*SEEN_ADS.names).distinct().write.mode("overwrite").parquet(start_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = pages.parsed_listings(batch, with_reason=True).persist()
        _best_pages(parsed.filter("accepted")).write.mode("overwrite").parquet(_run_path(out_dir, 0, batch_id))
        rejects = parsed.filter(~F.col("accepted")).select("page_id", "ad_id", "source", "reason")
        rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects/batch_id={batch_id}")
        parsed.unpersist()
        merge_runs(batch.sparkSession, out_dir, batch_id)

    stream = spark.readStream.schema(AD_PAGES).option("maxFilesPerTrigger", files_per_trigger).parquet(pages_dir)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_runs(stored: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The fewest of the runs ``(level, last micro-batch)`` that together hold every micro-batch once."""
    left, found = set(stored), []
    first, end = 0, max((last for _, last in left), default=-1)
    top = max((level for level, _ in left), default=0)
    while first <= end:
        level = next((n for n in range(top, -1, -1) if first % MERGED**n == 0 and (n, first + MERGED**n - 1) in left), None)
        if level is not None:
            found.append((level, first + MERGED**level - 1))
        first += MERGED ** (level or 0)  # a micro-batch without readable pages has no run
    return found


def listings_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """All fields of the listings ingested so far, one row per new ad."""
    out_dir = out_dir.rstrip("/")
    places = T.StructType([T.StructField("level", T.IntegerType()), T.StructField("batch_id", T.LongType())])
    stored = stored_rows(spark, f"{out_dir}/listings", T.StructType([*RUN.fields, *places.fields]))
    runs = [] if stored is None else current_runs(map(tuple, stored.select(*places.names).distinct().collect()))
    if not runs:
        return spark.createDataFrame([], RUN)
    rows = spark.read.schema(RUN).parquet(*(_run_path(out_dir, *run) for run in runs))
    return _best_pages(_unseen(spark, out_dir, rows))


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ads ingested so far, each with the page that its listing came from."""
    return listings_so_far(spark, out_dir).select("ad_id", "page_id", "source", "fetched_at")


def seen_ads(spark: SparkSession, out_dir: str) -> DataFrame:
    """The seen set as it is now: the one that the ingestion began with and every ad ingested since."""
    start = spark.read.schema(SEEN_ADS).parquet(f"{out_dir.rstrip('/')}/seen_start")
    return start.unionByName(ingested(spark, out_dir).select("ad_id", "source", F.col("fetched_at").alias("seen_at")))


def run_ingest(spark: SparkSession, pages_dir: str, seen_start: DataFrame, out_dir: str, checkpoint: str, files_per_trigger: int = 256) -> DataFrame:
    """Process all available pages (resuming from the checkpoint) and return the ingested ads."""
    start_ingest(spark, pages_dir, seen_start, out_dir, checkpoint, files_per_trigger).awaitTermination()
    return ingested(spark, out_dir)
