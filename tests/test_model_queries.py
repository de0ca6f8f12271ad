"""Laws of the model and advice queries on stored tables, with the main preset.

One fit of the main model serves every test here (the model store finds it
again), so the module costs about one fit.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from steedval.operators import models
from steedval.plans import queries


@pytest.fixture(scope="module")
def trained(spark, sf0001):
    return queries.train_price_model(spark, sf0001).persist()


def test_train_fits_every_row_and_beats_the_mean(trained):
    rows = trained.collect()
    assert all(math.isfinite(r["fitted_log_price"]) for r in rows)
    ys = [r["log_price"] for r in rows]
    mean = sum(ys) / len(ys)
    sse = sum((r["log_price"] - r["fitted_log_price"]) ** 2 for r in rows)
    sst = sum((y - mean) ** 2 for y in ys)
    assert 1 - sse / sst > 0


def test_importance_and_partial_dependence(spark, sf0001, trained):
    imp = queries.feature_importance(spark, sf0001).collect()
    assert sorted(r["feature"] for r in imp) == sorted(models.FEATURES)
    assert abs(sum(r["importance"] for r in imp) - 1) < 1e-9 and all(r["importance"] >= 0 for r in imp)
    top = {r["feature"] for r in imp if r["rank"] <= 2}
    pdp = queries.partial_dependence(spark, sf0001).collect()
    assert {r["feature"] for r in pdp} == top
    for f in top:
        pts = sorted((r["point"], r["x"]) for r in pdp if r["feature"] == f)
        assert 0 < len(pts) <= 100 and [p for p, _ in pts] == list(range(len(pts)))
        assert [x for _, x in pts] == sorted(x for _, x in pts)


def test_round_trip_scores_are_unchanged(spark, sf0001, trained):
    rows = queries.model_round_trip(spark, sf0001).collect()
    assert len(rows) == trained.count()
    assert all(r["score_before"] == r["score_after"] for r in rows)


def test_requests_verdicts_and_what_if(spark, sf0001, trained):
    advice = {r["request_id"]: r for r in queries.value_requests(spark, sf0001).collect()}
    reqs = queries._distinct_requests(spark, sf0001).collect()
    assert len(advice) == len(reqs)
    for r in advice.values():
        if r["scored"] and r["verdict"] is not None:
            assert r["verdict"] == ("good" if r["estimate"] >= [q for q in reqs if q["request_id"] == r["request_id"]][0]["price"] else "bad")
        if not r["scored"]:
            assert r["estimate"] is None and r["verdict"] is None
    curves = queries.what_if_curves(spark, sf0001)
    per = curves.groupBy("request_id").count().collect()
    scored = [k for k, r in advice.items() if r["scored"]]
    assert sorted(r["request_id"] for r in per) == sorted(scored)
    assert all(r["count"] == 23 for r in per)
    base = {r["request_id"]: r["estimate"] for r in curves.filter(F.col("axis") == "base").collect()}
    for k in scored:
        assert base[k] == pytest.approx(advice[k]["estimate"], rel=1e-12)


def test_best_deals_are_the_largest_savings(spark, sf0001, trained):
    deals = queries.best_deals(spark, sf0001).collect()
    assert 0 < len(deals) <= 20
    savings = [r["saving"] for r in deals]
    assert savings == sorted(savings, reverse=True)
    assert all(abs(r["saving"] - (r["estimate"] - r["price"])) < 1e-6 for r in deals)
    scored = queries.score_listings(spark, sf0001)
    assert scored.filter(F.col("verdict").isNull()).count() == 0
