"""Up-to-date listings, time to sale, price ranges and model upkeep against plain Python over the same observations."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from steedval.operators import market, models
from steedval.plans import queries
from steedval.sources.stores import VersionedTable


@pytest.fixture
def few_trees(monkeypatch):
    for name, preset in models.PRESETS.items():
        monkeypatch.setitem(models.PRESETS, name, replace(preset, params={**preset.params, "numTrees" if preset.kind == "forest" else "maxIter": 3}))


def observed(spark, base) -> dict[int, list[tuple]]:
    """Per ad, its observations in order: time, from a page, source, number, price, sold, colour, description."""
    t, ads = queries._tables(spark, base), defaultdict(set)
    for r in t.raw_listings.filter("id is not null").collect():
        ads[r.id].add((r.scraped_at, False, r.source, r.row_no, r.price, r.sold, r.color, r.description))
    for r in queries.pages.parsed_listings(t.ad_pages).collect():
        ads[r.ad_id].add((r.fetched_at, True, "", r.page_id, r.price, r.sold, r.color, r.description))
    return {ad: sorted(rows, key=lambda r: r[:4]) for ad, rows in ads.items()}


def test_updated_listings_are_each_ads_last_observation(spark, sf001, tmp_path):
    found = {r.ad_id: r for r in queries.update_listings(spark, sf001, str(tmp_path)).collect()}
    wanted = observed(spark, sf001)
    assert found.keys() == wanted.keys()
    for ad, rows in wanted.items():
        at, from_page, _, number, price, sold, color, _ = rows[-1]
        r = found[ad]
        assert (r.observed_at, r.page_id, r.price, r.sold, r.color) == (at, number if from_page else None, price, sold, color)
    assert any(r.page_id for r in found.values()) and any(r.page_id is None for r in found.values())


def test_updating_again_changes_nothing(spark, sf0001, odd, tmp_path):
    first = queries.update_listings(spark, sf0001, str(tmp_path))
    again = queries.update_listings(spark, sf0001, str(tmp_path))
    assert first.exceptAll(again).count() == again.exceptAll(first).count() == 0
    stored = VersionedTable(spark, f"{tmp_path}/listings").current()
    assert {"id", "source", "batch", "row_no", "scraped_at", *queries.pages.LISTING_FIELDS} <= set(stored.columns)
    rows = queries.update_listings(spark, odd)
    assert rows.count() == rows.select("ad_id").distinct().count()


def test_a_version_counts_once_it_is_noted(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.current() is None
    for n in (3, 5, 0):
        table.replace(spark.range(n))
        assert table.current().count() == n
    spark.range(9).write.parquet(f"{tmp_path}/rows-unfinished")
    assert table.current().count() == 0


def test_days_and_shares_of_a_small_market(spark):
    day = dt.timedelta(days=1)
    start = dt.datetime(2016, 3, 1)
    rows = [  # ad, time, sold, breed
        (1, start, None, "A"), (1, start + 2 * day, True, "B"), (1, start + 5 * day, True, "B"),
        (2, start, False, "A"), (2, start + 3 * day - dt.timedelta(seconds=1), False, "A"),
        (3, start, True, "A"), (3, start + day, False, "A"),  # sold when first seen
        (4, start, False, "A"), (4, start + 4 * day, True, "A"),
        (5, start, False, "A"),
    ]
    stored = spark.createDataFrame([(ad, at, "s", n, sold, breed) for n, (ad, at, sold, breed) in enumerate(rows)], "id long, scraped_at timestamp, source string, row_no long, sold boolean, breed string")
    none = spark.createDataFrame([], "ad_id long, fetched_at timestamp, page_id long, sold boolean, breed string")
    times = market.days_on_market(market.observations(stored, none, ["sold", "breed"]))
    assert {r.ad_id: (r.day, r.sold, r.breed) for r in times.collect()} == {1: (2, True, "A"), 2: (2, False, "A"), 4: (4, True, "A"), 5: (0, False, "A")}
    shares = {r.day: (r.at_risk, r.sales, r.unsold_share) for r in market.unsold_shares(times, "breed").collect()}
    assert shares == {2: (3, 1, pytest.approx(2 / 3)), 4: (1, 1, 0.0)}


def test_time_to_sale_counts_all_ads(spark, sf001):
    sold_after, left = Counter(), []
    for rows in observed(spark, sf001).values():
        if not rows[0][5]:
            sale = next((r[0] for r in rows if r[5]), None)
            days = ((sale or rows[-1][0]) - rows[0][0]).days
            left.append(days)
            sold_after[days] += sale is not None
    found = queries.time_to_sale(spark, sf001).collect()
    by_day, groups = Counter(), defaultdict(list)
    for r in sorted(found, key=lambda r: r.day):
        by_day[r.day] += r.sales
        groups[r.breed_group].append(r)
    assert by_day == +sold_after and sum(g[0].at_risk for g in groups.values()) <= len(left)
    for rows in groups.values():
        share = 1.0
        for r in rows:
            share *= 1 - r.sales / r.at_risk
            assert r.unsold_share == pytest.approx(share)


def test_bounds_hold_four_in_five_ratios(spark):
    ratios = {"few": [1.0] * 8, "nine": [float(i) for i in range(9)], "ties": [1.0, 1.0, 1.0] + [2.0] * 26, None: [3.0] * 10}
    rows = spark.createDataFrame([(g, v) for g, values in ratios.items() for v in values], "breed string, ratio double")
    found = {r.breed: (r.n, r.low_ratio, r.high_ratio) for r in market.ratio_bounds(rows.filter("breed is not null"), "breed").collect()}
    assert found == {"few": (8, None, None), "nine": (9, 0.0, 8.0), "ties": (29, 1.0, 2.0)}


def test_price_ranges_match_out_of_fold_ratios(spark, sf001, few_trees):
    ratios = defaultdict(list)
    for r in queries.out_of_fold_predictions(spark, sf001).collect():
        ratios[r.breed].append(r.price / r.predicted_price)
    asked = {r.request_id: r for r in queries._distinct_requests(spark, sf001).collect()}
    advice = {r.request_id: r for r in queries.value_requests(spark, sf001).collect()}
    found = queries.valuation_ranges(spark, sf001).collect()
    assert sorted(r.request_id for r in found) == sorted(asked)
    for r in found:
        request, known = asked[r.request_id], advice[r.request_id]
        assert r.estimate == (pytest.approx(known.estimate) if known.scored else None)
        values = sorted(ratios[request.breed]) if known.scored else []
        k = (len(values) + 1) // 10
        assert r.n == (len(values) if known.scored else None)
        if not k:
            assert (r.low, r.high, r.position) == (None, None, None)
            continue
        assert (r.low, r.high) == (pytest.approx(r.estimate * values[k - 1]), pytest.approx(r.estimate * values[-k]))
        if request.price is None or math.isnan(request.price):
            assert r.position is None
        else:
            assert r.position == ("below" if request.price < r.low else "above" if request.price > r.high else "within")
    assert {r.position for r in found} == {"below", "within", "above", None}


def test_backtest_learns_from_earlier_quarters(spark, sf001, few_trees):
    at = {(r.source, r.row_no): r.scraped_at for r in queries._tables(spark, sf001).raw_listings.select("source", "row_no", "scraped_at").collect()}
    sizes = Counter()
    for r in queries.training_population(spark, sf001).collect():
        time = at[r.source, r.row_no]
        sizes[f"{time.year}Q{(time.month + 2) // 3}"] += 1
    rows = {r.quarter: r for r in queries.backtest_price_model(spark, sf001).collect()}
    assert sorted(rows) == sorted(sizes)[1:]
    for quarter, r in rows.items():
        assert (r.n_train, r.n_test) == (sum(n for q, n in sizes.items() if q < quarter), sizes[quarter])
        assert r.rmse > 0 and r.r2_log <= 1 and abs(r.bias) < 1


def test_the_better_model_is_put_to_use(spark, sf001, few_trees, tmp_path):
    rows = {r.model: r for r in queries.refresh_price_model(spark, sf001, str(tmp_path)).collect()}
    assert set(rows) == {"current", "refreshed"} and rows["current"].n_test == rows["refreshed"].n_test > 0
    best = max(rows.values(), key=lambda r: (r.r2_log, r.model == "current"))
    assert [r.model for r in rows.values() if r.promoted] == [best.model]
    assert rows["current"].n_train == queries.train_test_split(spark, sf001).filter("split = 'train'").count()
    model = queries.promoted_model(spark, str(tmp_path))
    scored = models.predict_log(model, queries.training_population(spark, sf001))
    assert scored.filter("log_prediction is null").count() == 0
