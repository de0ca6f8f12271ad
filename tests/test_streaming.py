"""Streaming jobs equal their batch counterparts across stops, restarts and replays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from steedval.operators import listings, models, pages
from steedval.plans import queries
from steedval.sources.tables import load_table
from steedval.streaming import ingest, valuations
from tests.test_models import SMALL, planted_rows


def _stage(df, folder, column, pieces):
    ordered = sorted(r[0] for r in df.select(column).collect())
    cuts = [ordered[len(ordered) * i // pieces] for i in range(1, pieces)]
    edges = [None, *cuts, None]
    parts = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(column) >= lo)
        if hi is not None:
            cond = cond & (F.col(column) < hi)
        parts.append(df.filter(cond))
    return parts


def test_ingest_resumes_and_matches_batch(spark, sf0001, tmp_path):
    pages_df = load_table(spark, sf0001, "ad_pages")
    seen = load_table(spark, sf0001, "seen_ads")
    parts = _stage(pages_df, str(tmp_path / "in"), "page_id", 4)
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for p in parts[:2]:
        p.coalesce(1).write.mode("append").parquet(src)
    ingest.run_ingest(spark, src, seen, out, ckpt)
    for p in parts[2:]:
        p.coalesce(1).write.mode("append").parquet(src)
    got = ingest.run_ingest(spark, src, seen, out, ckpt)
    # a further restart with no new input adds nothing
    again = ingest.run_ingest(spark, src, seen, out, ckpt)
    parsed = pages.parsed_listings(pages_df).join(seen.select("ad_id").distinct(), "ad_id", "left_anti")
    want = listings.first_per_key(parsed, "ad_id", ["page_id"], ["source", "fetched_at"])
    cols = ["ad_id", "page_id", "source", "fetched_at"]
    assert got.count() == got.select("ad_id").distinct().count()
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))
    assert again.count() == got.count()


def test_better_pages_replace_earlier_ones_over_many_micro_batches(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "MERGED", 3)
    pages_df = load_table(spark, sf0001, "ad_pages")
    again = pages_df.withColumns({"page_id": F.col("page_id") + 1_000_000, "source": F.lit("later")})  # every ad once more
    seen = load_table(spark, sf0001, "seen_ads")
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    parts = _stage(pages_df.union(again), src, "page_id", 11)[::-1]  # the best pages come last
    for some in (parts[:7], parts[7:]):
        for p in some:
            p.coalesce(1).write.mode("append").parquet(src)
        got = ingest.run_ingest(spark, src, seen, out, ckpt, files_per_trigger=1)
    parsed = pages.parsed_listings(pages_df).join(seen.select("ad_id").distinct(), "ad_id", "left_anti")
    want = listings.first_per_key(parsed, "ad_id", ["page_id"], ["source", "fetched_at"]).select(got.columns)
    assert want.count() > 10 and sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    runs = {tuple(int(part.split("=")[1]) for part in f.relative_to(f"{out}/listings").parts) for f in (tmp_path / "out" / "listings").glob("*/*")}
    assert {(0, 10), (1, 8), (2, 8)} <= runs and len(ingest.current_runs(runs)) == 3
    grown = ingest.seen_ads(spark, out)
    assert grown.select("ad_id").distinct().count() == seen.select("ad_id").distinct().count() + want.count()


def test_current_runs_hold_every_micro_batch_once(monkeypatch):
    monkeypatch.setattr(ingest, "MERGED", 2)
    runs = [(0, i) for i in range(7)] + [(1, 1), (1, 3), (1, 5), (2, 3)]
    assert ingest.current_runs(runs) == [(2, 3), (1, 5), (0, 6)]
    assert ingest.current_runs([r for r in runs if r != (0, 2) and r[0] == 0]) == [(0, i) for i in (0, 1, 3, 4, 5, 6)]
    assert ingest.current_runs([]) == []


def test_valuation_stream_equals_batch_advice(spark, tmp_path):
    model = models.fit_price_model(planted_rows(spark, 150), SMALL)
    # made-up requests, with repeated submissions and unscorable rows
    reqs = [
        (1, dt.datetime(2016, 1, 1), 5.0, "Pony", 60.0, "Mare", "Bay", 2000.0),
        (2, dt.datetime(2016, 1, 2), 7.0, "Zebra", 60.0, "Mare", "Bay", 2000.0),
        (3, dt.datetime(2016, 1, 3), None, "Arab", 60.0, "Mare", "Bay", 2000.0),
        (4, dt.datetime(2016, 1, 4), 9.0, "Arab", 64.0, "Gelding", "Grey", None),
        (1, dt.datetime(2016, 1, 1), 5.0, "Pony", 60.0, "Mare", "Bay", 2000.0),
    ]
    schema = "request_id long, requested_at timestamp, age double, breed string, inches double, gender string, color string, price double"
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    spark.createDataFrame(reqs[:3], schema).coalesce(1).write.mode("append").parquet(src)
    valuations.start_valuations(spark, src, model, queries.score_requests, out, ckpt).awaitTermination()
    spark.createDataFrame(reqs[3:], schema).coalesce(1).write.mode("append").parquet(src)
    valuations.start_valuations(spark, src, model, queries.score_requests, out, ckpt).awaitTermination()
    got = valuations.advice(spark, out)
    batch = queries.score_requests(model, spark.createDataFrame(reqs, schema).dropDuplicates(["request_id"]))
    want = batch.select(*valuations.OUTPUT_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    by_id = {r["request_id"]: r for r in got.collect()}
    assert by_id[1]["scored"] and not by_id[2]["scored"] and not by_id[3]["scored"]
    assert by_id[4]["scored"] and by_id[4]["verdict"] is None
