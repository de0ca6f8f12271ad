"""Laws of queries whose results are open or partly open, checked on stored tables."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from steedval.operators import lookups, listings, pages
from steedval.plans import queries
from steedval.session import new_run_dir
from steedval.sources.stores import SeenSet, write_partitioned
from steedval.sources.tables import load_table


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    got = {(r["breed"], r["source"]): r for r in queries.approx_price_quantiles(spark, sf001).collect()}
    t = queries._tables(spark, sf001)
    kept = lookups.canonical_breed(listings.dedup_listings(t.raw_listings, ["breed", "breed_text", "price"]), t.vocab_terms)
    groups = collections.defaultdict(list)
    for r in kept.select("breed_canonical", "source", "price").collect():
        groups[(r[0], r[1])].append(r[2])
    assert set(got) == set(groups)
    for key, prices in groups.items():
        xs = sorted(prices)
        n = len(xs)
        row = got[key]
        assert row["listings"] == n
        assert xs[0] <= row["p25"] <= row["p50"] <= row["p75"] <= xs[-1]
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = row[name]
            lo = sum(x < v for x in xs)
            hi = sum(x <= v for x in xs)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_batches_are_full_contiguous_and_rewritable(spark, sf001):
    out = queries.assign_batches(spark, sf001).collect()
    by_source = collections.defaultdict(list)
    for r in out:
        by_source[r["source"]].append(r)
    seen = load_table(spark, sf001, "seen_ads").select("source", "ad_id").distinct().collect()
    assert len(out) == len(seen)
    for rows in by_source.values():
        rows.sort(key=lambda r: r["ad_id"])
        assert [(r["batch"], r["position"]) for r in rows] == [(i // 1000, i % 1000) for i in range(len(rows))]
    path = f"{new_run_dir(spark, 'rewrite')}/ids"
    df = spark.createDataFrame([(s, i, b) for s in ("a", "b") for b in (0, 1) for i in range(3)], "source string, ad_id long, batch int")
    write_partitioned(df, path, ["source", "batch"])
    write_partitioned(spark.createDataFrame([("a", 99, 1)], "source string, ad_id long, batch int"), path, ["source", "batch"])
    stored = spark.read.parquet(path)
    assert sorted(r["ad_id"] for r in stored.filter("source = 'a' AND batch = 1").collect()) == [99]
    assert stored.count() == 3 * 3 + 1


def test_parse_outcomes_cover_every_page(spark, sf001):
    out = queries.parse_ad_pages(spark, sf001).collect()
    pages_in = load_table(spark, sf001, "ad_pages").count()
    assert len(out) == pages_in
    assert all((r["reason"] is None) == r["accepted"] for r in out)
    readable = queries.ad_cells(spark, sf001).count()
    assert sum(r["accepted"] for r in out) <= readable


def test_discovery_reruns_find_nothing_and_merge_is_idempotent(spark, sf001):
    t = queries._tables(spark, sf001)
    store = SeenSet(spark, f"{new_run_dir(spark, 'seen-law')}/seen", base=t.seen_ads)
    new = pages.discover_new_ads(t.result_pages, store.current())
    assert new.count() > 0
    store.add(new.select("ad_id", "source", F.col("first_seen_at").alias("seen_at")))
    assert pages.discover_new_ads(t.result_pages, store.current()).count() == 0
    # a snapshot replaces the set; later deltas add to it
    store.commit(t.seen_ads.limit(5))
    assert store.current().count() == 5
    store.add(new.select("ad_id", "source", F.col("first_seen_at").alias("seen_at")).limit(3))
    assert store.current().count() == 8
    once = pages.merge_seen_ids(t.seen_ads, t.result_pages)
    twice = pages.merge_seen_ids(once, t.result_pages)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    ids = t.seen_ads.select("ad_id").union(pages.listed_ids(t.result_pages).select("ad_id")).distinct().count()
    assert once.count() == ids


def test_stage_counts_never_grow(spark, sf001):
    rows = queries.stage_row_counts(spark, sf001).collect()
    order = ["input", "id", "price", "age", "dedup", "training"]
    by_source = collections.defaultdict(dict)
    for r in rows:
        by_source[r["source"]][r["stage"]] = r["rows"]
    for counts in by_source.values():
        seq = [counts[s] for s in order]
        assert seq == sorted(seq, reverse=True)
    total = by_source[None]
    for stage in order:
        assert total[stage] == sum(c[stage] for s, c in by_source.items() if s is not None)
