"""Stored tables the jobs maintain: the seen-ad set, listing batches and reject ledgers.

The seen set is a Parquet table partitioned by ``version`` and ``kind``.  A
merge writes the whole new set as the next version and growing the set
writes only the added rows; Spark's output committer publishes a partition
only when its job commits, so readers see either the old set or the new
one, never a mix.  Batches and ledgers are partitioned by
``(source, batch)`` and written with dynamic partition overwrite, so
rewriting a batch replaces exactly that partition.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steedval.sources.tables import SEEN_ADS


def stored_rows(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` if nothing was written there yet; any other read error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


SEEN_VERSIONS = T.StructType([*SEEN_ADS.fields, T.StructField("version", T.IntegerType()), T.StructField("kind", T.StringType())])


class SeenSet:
    """Versioned seen-ad set ``(ad_id, source, seen_at)`` under one folder.

    Each commit is a partition ``version=N/kind=K``.  A ``snapshot`` holds the
    whole set; a ``delta`` holds rows added since.  The current set is the
    latest snapshot (or the read-only ``base`` table when there is none) plus
    every later delta, so growing the set writes only the new rows.
    """

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base

    def _stored(self) -> DataFrame | None:
        return stored_rows(self.spark, self.path, SEEN_VERSIONS)

    def _versions(self) -> list[tuple[int, str]]:
        df = self._stored()
        if df is None:
            return []
        return sorted((r["version"], r["kind"]) for r in df.select("version", "kind").distinct().collect())

    def version(self) -> int | None:
        versions = self._versions()
        return versions[-1][0] if versions else None

    def current(self) -> DataFrame:
        versions = self._versions()
        empty = self.spark.createDataFrame([], SEEN_ADS)
        snapshots = [v for v, k in versions if k == "snapshot"]
        start = snapshots[-1] if snapshots else None
        stored = self._stored()
        if stored is None:
            return (self.base if self.base is not None else empty).select("ad_id", "source", "seen_at")
        if start is None:
            head = self.base if self.base is not None else empty
            tail = stored.filter(F.col("kind") == "delta")
        else:
            head = stored.filter(F.col("version") == start)
            tail = stored.filter((F.col("version") > start) & (F.col("kind") == "delta"))
        return head.select("ad_id", "source", "seen_at").unionByName(tail.select("ad_id", "source", "seen_at"))

    def next_version(self) -> int:
        v = self.version()
        return 0 if v is None else v + 1

    def _write(self, rows: DataFrame, kind: str) -> int:
        nxt = self.next_version()
        (
            rows.select("ad_id", "source", "seen_at")
            .withColumns({"version": F.lit(nxt), "kind": F.lit(kind)})
            .write.mode("append")
            .partitionBy("version", "kind")
            .parquet(self.path)
        )
        return nxt

    def commit(self, rows: DataFrame) -> int:
        """Replace the whole set with ``rows`` as the next version, in one job commit."""
        return self._write(rows, "snapshot")

    def add(self, new_rows: DataFrame) -> int:
        """Append rows for ids not yet in the set, as the next (delta) version."""
        fresh = new_rows.select("ad_id", "source", "seen_at").join(self.current().select("ad_id"), "ad_id", "left_anti")
        return self._write(fresh, "delta")


class VersionedTable:
    """A table that is replaced as a whole: readers see all old rows or all new ones.

    Every version has a folder of its own and counts once it is noted, which adds a single file.  Older versions stay.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _latest(self) -> tuple[int, str] | None:
        noted = stored_rows(self.spark, f"{self.path}/versions", "version long, folder string")
        return None if noted is None else noted.agg(F.max(F.struct("version", "folder"))).first()[0]

    def current(self) -> DataFrame | None:
        """The rows of the latest version, or ``None`` before the first one."""
        latest = self._latest()
        return None if latest is None else self.spark.read.parquet(f"{self.path}/{latest[1]}")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` as the next version and return them as stored."""
        latest, folder = self._latest(), f"rows-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}")
        note = self.spark.createDataFrame([(latest[0] + 1 if latest else 0, folder)], "version long, folder string")
        note.coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
        return self.spark.read.parquet(f"{self.path}/{folder}")


def write_partitioned(df: DataFrame, path: str, partitions: list[str], fmt: str = "parquet") -> None:
    """Write with dynamic partition overwrite: only the partitions present in ``df`` are replaced."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partitions).format(fmt).save(path)
