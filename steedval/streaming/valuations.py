"""Streaming valuations: price requests as they arrive, with the stored model.

Requests are read from a folder of Parquet files.  Each micro-batch is scored
with a model loaded once when the stream starts, and written to the partition
of its batch id, so a replayed micro-batch overwrites its own output.  A
request that was submitted again gets the same advice again, so copies are
dropped when the advice is read, however late they arrive, and the stream
keeps no state.  The advice equals that of the batch job over the same
requests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from steedval.operators.listings import first_per_key
from steedval.sources.stores import write_partitioned
from steedval.sources.tables import VALUATION_REQUESTS

OUTPUT_COLUMNS = ["request_id", "scored", "estimate", "verdict", "difference"]


def start_valuations(
    spark: SparkSession,
    requests_dir: str,
    model: PipelineModel,
    score: Callable[[PipelineModel, DataFrame], DataFrame],
    out_dir: str,
    checkpoint: str,
    files_per_trigger: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the valuation stream; ``score(model, requests)`` adds the advice columns."""
    out_dir = out_dir.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        scored = score(model, batch.dropDuplicates(["request_id"])).select(*OUTPUT_COLUMNS).withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_partitioned(scored, f"{out_dir}/advice", ["batch_id"])

    stream = spark.readStream.schema(VALUATION_REQUESTS).option("maxFilesPerTrigger", files_per_trigger).parquet(requests_dir)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def advice(spark: SparkSession, out_dir: str) -> DataFrame:
    """The advice written so far, once per request; the first advice stands."""
    written = spark.read.parquet(f"{out_dir.rstrip('/')}/advice")
    return first_per_key(written, "request_id", ["batch_id"], OUTPUT_COLUMNS[1:]).select(*OUTPUT_COLUMNS)
