"""Stored tables: missing ones are empty, broken ones are errors; ranks exceed 32 bits; ingestion with nothing new."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from steedval.operators import models, stats
from steedval.plans import queries
from steedval.session import new_run_dir
from steedval.sources.stores import stored_rows
from steedval.sources.tables import AD_PAGES
from steedval.streaming.ingest import run_ingest


def test_only_a_missing_table_counts_as_empty(spark):
    assert stored_rows(spark, new_run_dir(spark, "absent"), "a long") is None
    broken = new_run_dir(spark, "broken")
    spark.createDataFrame([("not parquet",)], "value string").write.text(broken)
    with pytest.raises(Exception):
        stored_rows(spark, broken, "a long").collect()


def test_ranks_are_long(spark):
    rows = spark.range(20).select(F.col("id"), F.lit("s").alias("source"))
    assert stats.rank_within(rows, ["source"], "id", out="r").schema["r"].dataType.simpleString() == "bigint"
    assert stats.rank_within(rows, [], "id", out="r").schema["r"].dataType.simpleString() == "bigint"


def test_ingestion_without_new_ads_returns_no_rows(spark, sf0001):
    run = new_run_dir(spark, "nothing-new")
    spark.read.schema(AD_PAGES).parquet(f"{sf0001}/ad_pages.parquet").write.parquet(f"{run}/pages")
    seen = spark.read.parquet(f"{run}/pages").select("ad_id", "source", F.col("fetched_at").alias("seen_at"))
    assert run_ingest(spark, f"{run}/pages", seen, f"{run}/out", f"{run}/checkpoint").count() == 0


def test_each_batch_is_one_file(spark, sf001, monkeypatch, tmp_path):
    monkeypatch.setattr(queries, "new_run_dir", lambda session, name: str(tmp_path / name))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        queries.parse_ad_pages(spark, sf001, batch_size=10)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for table in ("listings", "rejects"):
        files = Counter(f.parent for f in (tmp_path / "parse" / table).rglob("*.parquet"))
        assert len(files) > 5 and set(files.values()) == {1}


def test_changed_rows_at_the_same_path_need_a_new_fit(spark, tmp_path):
    rows = spark.createDataFrame([(1, 2.0, "Mare", 60.0, "Bay", "Arabian", 900, 2.95)], "id long, age double, gender string, inches double, color string, breed string, price long, log_price double")
    keys = []
    for price in (900, 901):
        rows.withColumn("price", F.lit(price)).write.mode("overwrite").parquet(str(tmp_path / "rows"))
        keys.append(models.fingerprint(spark.read.parquet(str(tmp_path / "rows")), models.TRAIN_HASH_COLUMNS))
    assert keys[0] != keys[1]
