"""Session helpers: a tuned local session, and where jobs keep their files.

Jobs that write (batches, ledgers, models, stream checkpoints) put their
output under a work folder.  On a cluster that folder is the shared
``spark.checkpoint.dir`` (or ``steedval.work.dir`` when set); a fresh local
folder is created only when the session runs in local mode and names none.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_KEY = "steedval.work.dir"


def local_session(cores: int = 8, app: str = "steedval", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.locality.wait", "0")
        .config("spark.driver.memory", os.environ.get("STEEDVAL_DRIVER_MEMORY", "16g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``.  When it is unset and the session is
    local (tests, a laptop), a folder under the system temporary directory is
    registered; on a cluster an unset setting is an error, since executors
    cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    # Local mode only: one stable folder per user, so fitted models stored by
    # content hash are found again by later local runs.
    folder = os.path.join(tempfile.gettempdir(), f"steedval-local-{os.getuid()}", "checkpoints")
    os.makedirs(folder, exist_ok=True)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession) -> str:
    """Root folder for files the jobs write (models, batches, ledgers, streams)."""
    explicit = spark.conf.get(WORK_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    current = checkpoint_dir(spark).rstrip("/")
    # Spark adds a per-application folder under the checkpoint folder; the
    # work folder sits beside those, so it outlives one application.
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    base = configured.rstrip("/") if configured else current.rsplit("/", 1)[0]
    root = f"{base}/steedval"
    spark.conf.set(WORK_DIR_KEY, root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run used, under the work folder."""
    return f"{work_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
