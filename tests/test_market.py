"""Price periods and term premiums against plain computations on small and stored rows."""

import math

import pytest
from pyspark.sql import functions as F

from steedval.operators.market import excess_over_breed, price_periods, term_premiums
from steedval.plans import queries


def test_periods_follow_time_and_ties(spark):
    rows = [
        (1, 3, 900, False, False, "a", 5),
        (1, 1, 1000, False, False, "a", 1),
        (1, 2, 1000, False, True, "", 7),
        (1, 3, None, False, True, "", 2),  # same time: the listing comes first
        (1, 4, None, False, False, "b", 1),
        (1, 5, 800, True, False, "b", 2),
        (2, 1, None, None, False, "a", 9),
    ]
    seen = spark.createDataFrame(rows, "ad_id long, at long, price long, sold boolean, from_page boolean, source string, number long")
    assert [tuple(r) for r in price_periods(seen).orderBy("ad_id", "period").collect()] == [
        (1, 0, 1, 3, 1000, False, 2, None),
        (1, 1, 3, 3, 900, False, 1, -100),
        (1, 2, 3, 5, None, False, 2, None),
        (1, 3, 5, None, 800, True, 1, None),
        (2, 0, 1, None, None, None, 1, None),
    ]


def test_history_counts_every_observation(spark, sf0001):
    found = queries.ad_price_history(spark, sf0001)
    listed = spark.read.parquet(f"{sf0001}/raw_listings.parquet").filter("id is not null").select("source", "row_no").distinct().count()
    accepted = queries.parse_ad_pages(spark, sf0001).filter("accepted").count()
    assert found.agg(F.sum("observations")).first()[0] == listed + accepted


def test_premium_compares_within_breeds(spark):
    rows = spark.createDataFrame([("A", 4.0, 1), ("A", 3.0, 0), ("B", 2.0, 0), (None, 1.0, 0)], "breed string, log_price double, flag int")
    flags = excess_over_breed(rows).select(F.lit("skill").alias("kind"), F.lit("Reining").alias("term"), "flag", "excess")
    terms = spark.createDataFrame([("skill", "Reining"), ("skill", "Unused")], "kind string, term string")
    found = {r["term"]: (r["listings"], r["premium"]) for r in term_premiums(flags, terms).collect()}
    assert found["Unused"] == (0, None)
    assert found["Reining"][0] == 1 and found["Reining"][1] == pytest.approx(math.pow(10, 0.5 + 0.5 / 3) - 1)


def test_stored_terms_all_have_a_row(spark, sf001):
    found = queries.term_premiums(spark, sf001).toPandas()
    terms = spark.read.parquet(f"{sf001}/vocab_terms.parquet").filter("kind in ('skill', 'keyword')").select("kind", "term").distinct().count()
    assert len(found) == terms and found["listings"].max() > 0 and found["premium"].notna().any()
