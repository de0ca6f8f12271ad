"""Boosted trees equal those that Spark fits, in one task or several, with few Spark jobs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from steedval.operators import boosting


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(2)
    made = [(rnd.uniform(0, 9), float(rnd.randint(0, 5)), rnd.uniform(50, 70)) for _ in range(600)]
    data = spark.createDataFrame([(i, a, b, c, a * b + c / 9 + rnd.gauss(0, 1)) for i, (a, b, c) in enumerate(made)], "id long, a double, b double, c double, y double")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(data).persist()


def trees(**options) -> GBTRegressor:
    return GBTRegressor(labelCol="y", maxBins=256, seed=1, stepSize=0.05, **{"maxIter": 12, "maxDepth": 2, "minInstancesPerNode": 2, **options})


def predicted(model, rows) -> np.ndarray:
    return np.array([r["prediction"] for r in model.transform(rows).orderBy("id").collect()])


@pytest.mark.parametrize("in_one_task", [True, False])
def test_trees_equal_those_of_spark(spark, rows, monkeypatch, in_one_task):
    if not in_one_task:
        monkeypatch.setattr(boosting, "ROWS_PER_TASK", 200)
    found = boosting.fit_boosted(rows, ["a", "b", "c"], "y", trees())
    wanted = trees().fit(rows)
    assert np.allclose(predicted(found, rows), predicted(wanted, rows))
    assert np.allclose(found.featureImportances.toArray(), wanted.featureImportances.toArray())


def test_deep_trees_of_random_rows_keep_their_least_rows(spark, rows):
    found = boosting.fit_boosted(rows, ["a", "b", "c"], "y", trees(maxDepth=6, minInstancesPerNode=13, subsamplingRate=0.7))
    off = predicted(found, rows) - np.array([r["y"] for r in rows.orderBy("id").collect()])
    assert off.var() < rows.agg(F.var_pop("y")).first()[0] / 2
    leaves = [n for t in found.trees for n in t.toDebugString.splitlines() if "Predict" in n]
    assert 12 * 2 < len(leaves) <= 12 * 600 * 0.8 / 13


def test_jobs_do_not_follow_the_number_of_trees(spark, rows):
    spark.sparkContext.setJobGroup("many trees", "300 trees")
    try:
        boosting.fit_boosted(rows, ["a", "b", "c"], "y", trees(maxIter=300))
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("many trees")) < 50
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_a_loaded_model_wraps_its_trees_only_when_asked(spark, rows):
    found = boosting.fit_boosted(rows, ["a", "b", "c"], "y", trees())
    assert "trees" not in vars(found)
    assert len(found.trees) == 12


def test_unknown_features_are_refused(spark, rows):
    with pytest.raises(ValueError, match="1 training rows"):
        boosting.fit_boosted(rows.withColumn("b", F.when(F.col("id") > 0, F.col("b"))), ["a", "b", "c"], "y", trees())


@pytest.mark.parametrize("in_one_task", [True, False])
def test_sums_in_groups_give_the_same_trees(spark, rows, monkeypatch, in_one_task):
    wanted = predicted(boosting.fit_boosted(rows, ["a", "b", "c"], "y", trees(maxIter=25, maxDepth=4)), rows)
    monkeypatch.setattr(boosting, "FEW_ROWS", 0)
    if not in_one_task:
        monkeypatch.setattr(boosting, "ROWS_PER_TASK", 200)
    found = boosting.fit_boosted(rows, ["a", "b", "c"], "y", trees(maxIter=25, maxDepth=4))
    assert np.allclose(predicted(found, rows), wanted)


def test_rows_are_summed_up_by_groups_of_features():
    widths, rnd = [2, 40, 3, 2, 2, 200], np.random.default_rng(1)
    groups = boosting.bundled(widths, 500)
    assert sorted(f for g in groups for f in g) == list(range(6)) and len(groups) < 4
    bins, left = np.stack([rnd.integers(0, w, 900) for w in widths]).astype(np.uint8), rnd.normal(size=900)
    found = boosting.Rows.of(bins, np.ones(900), left, widths, groups).sums(boosting.Tree.seed(1.0, 1.0, 2), [0], 1, (1,))[0]
    for f, of in enumerate(bins):
        assert np.array_equal(found[0, f], np.bincount(of, minlength=boosting.BINS))
        assert np.allclose(found[1, f], np.bincount(of, left, boosting.BINS))


def test_many_rows_are_fitted_alike_each_time(spark):
    data = spark.range(0, 80_000, 1, 4).selectExpr("double(hash(id) % 30000) a", "double(id % 7) b", "double(hash(id) % 30000 + id % 7) y").persist()
    first, second = (boosting.fit_boosted(data, ["a", "b"], "y", trees(maxIter=2)).toDebugString for _ in range(2))
    assert first.split("\n")[1:] == second.split("\n")[1:]
    data.unpersist()


@pytest.fixture(scope="module")
def four_features(spark):
    columns = ["double(hash(id) % 90) a", "double(id % 7) b", "double(hash(id, 1) % 20) c", "double(id % 3) d"]
    return spark.range(0, 3000, 1, 2).selectExpr("id", *columns).selectExpr("*", "a / 9 + b * d + sin(c) + hash(id, 2) % 100 / 50 y").persist()


def test_shallow_trees_of_many_rows_take_few_jobs(spark, four_features, monkeypatch):
    wanted = boosting.fit_boosted(four_features, ["a", "b", "c", "d"], "y", trees(maxIter=60))
    monkeypatch.setattr(boosting, "FEW_ROWS", 0)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 200)
    spark.sparkContext.setJobGroup("many rows", "60 trees")
    try:
        found = boosting.fit_boosted(four_features, ["a", "b", "c", "d"], "y", trees(maxIter=60))
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("many rows")) < 50
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    data = VectorAssembler(inputCols=["a", "b", "c", "d"], outputCol="features").transform(four_features)
    assert np.allclose(predicted(found, data), predicted(wanted, data))


def test_looked_up_predictions_equal_those_of_spark(spark, four_features):
    names = ["a", "b", "c", "d"]
    data = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep").transform(
        four_features.withColumn("a", F.when(F.col("id") != 5, F.col("a")))
    )
    forest = RandomForestRegressor(labelCol="y", numTrees=5, maxDepth=2, seed=1).fit(data.filter("a is not null"))
    for model in (boosting.fit_boosted(four_features, names, "y", trees()), forest):
        found = data.select("id", boosting.predictions(model, names).alias("prediction")).orderBy("id").collect()
        assert np.allclose([r["prediction"] for r in found], predicted(model, data))
    assert boosting.predictions(boosting.fit_boosted(four_features, names, "y", trees(maxDepth=3)), names) is None
