"""Splits, folds, the model store, scoring rules and exact statistics.

Model mechanics are checked with a ten-tree preset so the suite stays quick;
the jobs themselves use the presets in ``steedval.operators.models.PRESETS``.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from steedval.operators import models, stats
from steedval.operators.models import ModelStore, Preset

SMALL = Preset("small", "gbt", {"maxIter": 10, "maxDepth": 2, "minInstancesPerNode": 2, "stepSize": 0.05})


def planted_rows(spark, n=400, seed=3):
    """Training-like rows where price follows breed and age (made up for the test)."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        breed = rnd.choice(["Arab", "Draft", "Pony"])
        age = rnd.uniform(1, 20)
        inches = rnd.uniform(52, 70)
        base = {"Arab": 3.9, "Draft": 3.5, "Pony": 3.1}[breed]
        log_price = base + 0.01 * age + rnd.gauss(0, 0.05)
        rows.append((i, age, rnd.choice(["Mare", "Gelding"]), inches, rnd.choice(["Bay", "Grey", None]), breed, int(10**log_price), log_price))
    return spark.createDataFrame(rows, "id long, age double, gender string, inches double, color string, breed string, price long, log_price double")


def test_split_is_reproducible_and_partition_independent(spark):
    ids = spark.range(5000).withColumnRenamed("id", "id")
    a = {r["id"]: r["split"] for r in models.train_test_split(ids).collect()}
    b = {r["id"]: r["split"] for r in models.train_test_split(ids.repartition(7)).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.1) <= 3 * math.sqrt(0.1 * 0.9 / 5000) + 1 / 5000
    c = {r["id"]: r["split"] for r in models.train_test_split(ids, seed=2).collect()}
    assert c != a


def test_folds_are_disjoint_complete_and_balanced(spark):
    ids = spark.range(1001).withColumnRenamed("id", "id")
    folds = models.assign_folds(ids, 3).collect()
    assert sorted(r["id"] for r in folds) == list(range(1001))
    sizes = [sum(r["fold"] == k for r in folds) for k in range(3)]
    assert sizes == [334, 334, 333]
    again = {r["id"]: r["fold"] for r in models.assign_folds(ids.repartition(5), 3).collect()}
    assert again == {r["id"]: r["fold"] for r in folds}


def test_fit_beats_the_mean_and_round_trips(spark, tmp_path):
    rows = planted_rows(spark).persist()
    model = models.fit_price_model(rows, SMALL)
    scored = models.predict_log(model, rows, SMALL)
    m = models.regression_metrics(scored).first()
    assert m["r2_log"] > 0.5
    path = str(tmp_path / "m")
    model.write().overwrite().save(path)
    from pyspark.ml import PipelineModel

    again = models.predict_log(PipelineModel.load(path), rows, SMALL, out="again")
    diff = scored.join(again.select("id", "again"), "id").filter(F.col("log_prediction") != F.col("again")).count()
    assert diff == 0
    imp = models.tree_model(model).featureImportances.toArray()
    assert abs(imp.sum() - 1) < 1e-9 and (imp >= 0).all()


def test_codes_are_ordered_numbers_and_unseen_labels_are_flagged(spark):
    rows = planted_rows(spark, 100)
    model = models.fit_price_model(rows, SMALL)
    labels = models.labels_of(model)
    assert labels["breed"] == ["Arab", "Draft", "Pony"]
    probe = spark.createDataFrame(
        [(5.0, 60.0, "Pony", "Mare", "Bay"), (5.0, 60.0, "Zebra", "Mare", "Bay"), (5.0, 60.0, "Pony", None, "Bay")],
        "age double, inches double, breed string, gender string, color string",
    )
    assert [r["known_labels"] for r in models.predict_log(model, probe).collect()] == [True, False, False]
    models.predict_log(model, probe.filter("breed = 'Pony'"), refuse_unseen=True).collect()
    with pytest.raises(Exception, match="unseen breed: Zebra"):
        models.predict_log(model, probe, refuse_unseen=True).collect()
    assert "features" in models.feature_pipeline(models.encoder_of(model)).transform(rows.limit(1)).columns


def test_store_fits_once(spark, tmp_path):
    rows = planted_rows(spark, 60)
    store = ModelStore(str(tmp_path / "store"))
    calls = []

    def fit():
        calls.append(1)
        return models.fit_price_model(rows, SMALL)

    def stored():
        ModelStore._memo.clear()
        return store.get_or_fit(spark, "k", fit, lambda: ("small", "all", "hash", 60))

    stored()
    stored()
    assert len(calls) == 1 and [tuple(r)[:4] for r in store.fits(spark).collect()] == [("small", "all", "hash", 60)]
    # A fit whose trees can't be read is an error, not a reason to fit again; one that was never noted is replaced.
    (tmp_path / "store" / "k").rename(tmp_path / "moved")
    with pytest.raises(Exception):
        stored()
    assert len(calls) == 1
    (tmp_path / "store" / "fits").rename(tmp_path / "notes")
    stored()
    assert len(calls) == 2


def test_out_of_fold_rows_come_from_other_folds(spark, tmp_path):
    rows = planted_rows(spark, 120)
    folds = models.assign_folds(rows.select("id"), 3)
    data = rows.join(folds, "id")
    oof = models.out_of_fold(ModelStore(str(tmp_path / "s")), data, 3, SMALL)
    assert oof.count() == 120 and oof.select("id").distinct().count() == 120
    per_fold = models.with_mean_row(models.regression_metrics(oof, ["fold"])).collect()
    mean = [r for r in per_fold if r["fold"] == "mean"][0]
    assert mean["n_rows"] == 120
    assert mean["rmse"] == pytest.approx(sum(r["rmse"] for r in per_fold if r["fold"] != "mean") / 3)


def test_exact_percentiles_match_sorting(spark):
    rnd = random.Random(5)
    values = [(g, float(rnd.choice([1, 2, 2, 3]) if g == "tied" else round(rnd.gauss(0, 1), 3))) for g in ("a", "tied") for _ in range(3000)]
    df = spark.createDataFrame(values, "g string, v double")
    got = {r["g"]: r for r in stats.exact_percentiles(df, ["g"], "v", [0.5, 0.05, 0.95], ["m", "lo", "hi"]).collect()}
    for g in ("a", "tied"):
        xs = [v for gg, v in values if gg == g]
        for name, q in (("m", 0.5), ("lo", 0.05), ("hi", 0.95)):
            assert got[g][name] == pytest.approx(stats.percentile_expected(xs, q))


def test_rank_within_matches_window(spark):
    rnd = random.Random(9)
    df = spark.createDataFrame([(rnd.choice("ab"), rnd.randint(0, 40), i) for i in range(2000)], "g string, v long, i long")
    got = stats.rank_within(df, ["g"], "v", ascending=False, tiebreak=["i"])
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(F.desc("v"), "i")))
    assert got.exceptAll(want.select(*got.columns)).count() == 0


@pytest.mark.parametrize("value", ["id + 10000000000", "concat('same beginning ', id)"])
def test_close_values_are_ranked_by_several_tasks(spark, value, monkeypatch):
    seen, frames = [], type(spark.range(1))
    stored = frames.checkpoint

    def counted(self, *args):
        found = stored(self, *args)
        seen.append(sorted(r["count"] for r in found.groupBy("__range").count().collect()))
        return found

    monkeypatch.setattr(frames, "checkpoint", counted)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(40_000).selectExpr("'one' as g", f"{value} as v")
        got = stats.rank_within(rows, ["g"], "v").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r["v"] for r in sorted(got, key=lambda r: r["rank"])] == sorted(r["v"] for r in got)
    assert {r["rank"] for r in got} == set(range(1, 40_001))
    assert len(seen[0]) >= 4 and seen[0][-1] <= 20_000


def test_value_ranges_keep_order_and_split_large_groups(spark):
    values = [-1e12, -3.5, -1e-3, 0.0, 1e-6, 0.5, 1.0, 1.002, 7.0, 1e9, 1e300]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ranges = [r[0] for r in df.select(stats.value_range(F.col("v"))).collect()]
    assert ranges == sorted(ranges)
    # ids 1..10^6 of one source: no range holds more than about a thousandth of them
    widest = spark.range(1, 1_000_001).groupBy(stats.value_range(F.col("id"))).count().agg(F.max("count")).first()[0]
    assert widest <= 1_100


def test_whole_number_summary_matches_sorting_in_three_shuffles(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice("abc"), rnd.choice([None, *range(1, 30)])) for _ in range(1000)] + [("one", 5)]
    found = stats.whole_number_summary(spark.createDataFrame(rows, "g string, v long"), ["g"], "v")
    for r in found.collect():
        xs = [v for g, v in rows if g == r["g"] and v is not None]
        assert (r["n"], r["min"], r["max"]) == (len(xs), min(xs), max(xs))
        assert r["median"] == stats.percentile_expected(xs, 0.5) and r["mean"] == pytest.approx(sum(xs) / len(xs))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("Exchange ") <= 2 and "Join" not in plan
