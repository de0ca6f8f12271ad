"""Model jobs end to end on stored tables, with presets of a few trees so that each fit takes seconds."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from steedval.operators import models
from steedval.plans import queries


@pytest.fixture(autouse=True)
def few_trees(monkeypatch):
    for name, preset in models.PRESETS.items():
        trees = "numTrees" if preset.kind == "forest" else "maxIter"
        monkeypatch.setitem(models.PRESETS, name, replace(preset, params={**preset.params, trees: 3}))


def test_cross_validation_of_forest_and_all_features(spark, sf0001):
    sizes = []
    for job in (queries.cross_validate_forest, queries.cross_validate_all_features):
        rows = {r["fold"]: r for r in job(spark, sf0001).collect()}
        assert set(rows) == {"0", "1", "2", "mean"}
        folds = [rows[k] for k in "012"]
        assert all(0 <= r["rmse"] < math.inf and 0 <= r["median_rel_error"] < math.inf and r["r2_log"] <= 1 for r in folds)
        assert rows["mean"]["rmse"] == pytest.approx(sum(r["rmse"] for r in folds) / 3)
        sizes.append([r["n_rows"] for r in folds])
    assert sizes[0] == sizes[1]


def test_presets_are_compared_on_equal_rows(spark, sf0001):
    rows = queries.compare_model_presets(spark, sf0001).collect()
    assert {r["preset"] for r in rows} == {"main", "exploratory", "defaults", "forest"}
    assert len({r["n_rows"] for r in rows}) == 1 and all(r["rmse"] >= 0 for r in rows)


def test_holdout_and_residuals(spark, sf0001):
    split = {r["split"]: r["count"] for r in queries.train_test_split(spark, sf0001).groupBy("split").count().collect()}
    assert queries.holdout_validate(spark, sf0001).first()["n_test"] == split["test"]
    for mode, n in (("in_sample", sum(split.values())), ("out_of_fold", split["train"])):
        rows = queries.residuals(spark, sf0001, mode).collect()
        assert len(rows) == len({r["id"] for r in rows}) == n
        for r in rows:
            assert r["abs_error"] == pytest.approx(abs(r["predicted_price"] - r["price"]))
            assert r["rel_error"] == pytest.approx(r["abs_error"] / r["price"])


def test_fit_and_score_trains_afresh(spark, sf0001, monkeypatch):
    fits = []
    fit = models.fit_price_model
    monkeypatch.setattr(models, "fit_price_model", lambda *a, **k: fits.append(1) or fit(*a, **k))
    for _ in range(2):
        rows = queries.fit_and_score(spark, sf0001).collect()
    wanted = queries._distinct_requests(spark, sf0001).dropna(subset=["age", "inches", "breed", "gender", "color"])
    assert len(fits) == 2 and len(rows) == wanted.count()


def test_store_report_marks_fits_of_todays_rows(spark, sf0001, sf001):
    report = queries.model_store_report(spark, sf0001)
    current = {r["subset"]: r["n_rows"] for r in report.filter("current and preset = 'main'").collect()}
    assert current["all"] == queries.training_population(spark, sf0001).count()
    assert current["train"] == queries.train_test_split(spark, sf0001).filter("split = 'train'").count()
    assert report.count() == report.select("preset", "subset", "training_hash").distinct().count()
    other = queries.model_store_report(spark, sf001).filter("preset = 'main' and subset = 'all'")
    assert other.filter("current").count() == 1 and other.filter("not current").count() >= 1


def test_advice_pages_match_estimates_and_curves(spark, sf0001):
    advice = {r["request_id"]: r for r in queries.value_requests(spark, sf0001).filter("scored").collect()}
    pages = queries.valuation_reports(spark, sf0001).collect()
    assert sorted(advice) == sorted(r["request_id"] for r in pages)
    for r in pages:
        known = advice[r["request_id"]]
        assert r["estimate"] == pytest.approx(known["estimate"])
        assert (len(r["age_curve"]), len(r["gender_curve"]), len(r["height_curve"])) == (10, 3, 9) and r["heights"] == sorted(r["heights"])
        if r["price"] is None or math.isnan(r["price"]):
            assert r["summary"] is None and r["deal"] is None
        else:
            side, deal = ("more", "Good deal") if known["verdict"] == "good" else ("less", "Bad deal")
            assert r["summary"] == f"Estimated price ${int(r['estimate'])}, ${known['difference']} {side} than asking price"
            assert r["deal"].startswith(f"{deal} ${known['difference']} predicted ") and r["deal"].endswith(f" with a ${int(r['price'])} asking price")
        assert r["details"][0].startswith("Age: ") and len(r["details"]) == 5


def test_new_ads_are_priced_from_their_latest_page(spark, sf001):
    t = queries._tables(spark, sf001)
    found = {r["ad_id"]: r for r in queries.value_new_ads(spark, sf001).collect()}
    stored = {r[0] for r in t.raw_listings.select("id").distinct().collect()}
    latest = {}
    for r in queries.pages.parsed_listings(t.ad_pages).select("ad_id", "fetched_at", "page_id").collect():
        if r["ad_id"] not in stored:
            latest[r["ad_id"]] = max(latest.get(r["ad_id"], ()), (r["fetched_at"], r["page_id"]))
    assert {k: r["page_id"] for k, r in found.items()} == {k: v[1] for k, v in latest.items()}
    assert any(r["age"] is not None and r["age"] < 0 for r in found.values())
    for r in found.values():
        assert not r["scored"] or r["age"] >= 0
        assert (r["verdict"] is None) == (not r["scored"] or not (r["price"] or 0) > 0)


def test_held_out_weights_use_training_vocabulary(spark, sf001):
    rows = queries.holdout_text_weights(spark, sf001)
    test = queries.train_test_split(spark, sf001).filter("split = 'test'")
    assert rows.count() > 0 and rows.join(test, "id", "left_anti").count() == 0
    norms = rows.groupBy("id").agg(F.sum(F.col("weight") * F.col("weight")).alias("n"))
    assert norms.filter("abs(n - 1) > 1e-9").count() == 0
    assert rows.groupBy("term").agg(F.count_distinct("idf").alias("n")).filter("n > 1").count() == 0


def test_jobs_leave_no_cached_tables(spark, sf0001):
    spark.catalog.clearCache()
    for job in (queries.label_decode, queries.residuals, queries.partial_dependence, queries.tfidf_weights, queries.pair_summary, queries.parse_ad_pages):
        job(spark, sf0001).collect()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_discovery_in_one_place_finds_ads_once(spark, sf0001, tmp_path):
    assert queries.discover_new_ads(spark, sf0001, str(tmp_path)).count() > 0
    assert queries.discover_new_ads(spark, sf0001, str(tmp_path)).count() == 0
    merged = queries.merge_seen_ids(spark, sf0001, str(tmp_path))
    assert merged.exceptAll(queries.merge_seen_ids(spark, sf0001, str(tmp_path))).count() == 0


def test_a_fit_and_its_scores_derive_the_training_rows_once(spark, sf0001, monkeypatch):
    derived, training = [], queries._training
    monkeypatch.setattr(queries, "_training", lambda *a: derived.append(1) or training(*a))
    assert queries.train_price_model(spark, sf0001).count() > 0
    assert len(derived) == 1
