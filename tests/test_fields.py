"""Worked cases for the field parsers, lookups and listing filters."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from steedval.functions import fields
from steedval.operators import features, listings, lookups, models

NB = "\u00a0"


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_height_to_inches(spark):
    got = one_col(spark, ["16.2 hh", "14.25 hh", "38 Inches", "0 Inches", "16 hh", "", None, "tall", "15.x hh"], fields.height_to_inches)
    assert got == [66.0, 58.0, 38.0, None, None, None, None, None, None]


def test_zip_and_location(spark):
    cell = "\nSpringfield Massachusetts 01101"
    df = spark.createDataFrame([(cell,), ("only line",)], "c string")
    loc = fields.line("c", 1)
    rows = df.select(loc.alias("loc"), fields.zip_from_location(loc).alias("zip")).collect()
    assert (rows[0]["loc"], rows[0]["zip"]) == ("Springfield Massachusetts 01101", "01101")
    assert (rows[1]["loc"], rows[1]["zip"]) == (None, None)


def test_breed_from_cell(spark):
    cells = [
        "\nDraft Horse CrossRelated Searches by Breed\n",
        "\nPony\n",
        f"\n{NB}Highland Pony{NB}\n",
        "\nDraft\n",
        None,
    ]
    assert one_col(spark, cells, fields.breed_from_cell) == ["Draft Horse", "", "Highland Pony", "", ""]


def test_foaled_and_age(spark):
    df = spark.createDataFrame([("Jan 2015",), ("2015",), ("Apr 2016",), ("soon",), ("DEC 2011",), ("Spring 2009",), ("",)], "f string")
    rows = df.select(fields.foaled_date("f").alias("d")).withColumn(
        "age", fields.age_in_years(F.col("d"), F.lit(dt.date(2016, 1, 15)))
    ).collect()
    assert [r["d"] for r in rows] == [dt.date(2015, 1, 1), dt.date(2015, 1, 1), dt.date(2016, 4, 1), None, dt.date(2011, 12, 1), None, None]
    assert rows[0]["age"] == pytest.approx(379 / 365)
    assert rows[2]["age"] == pytest.approx(-77 / 365)


def test_price_and_temperament(spark):
    prices = ["$8,500 (USD)", "$8,500.50", "Private Treaty", "$1,200 (CAD)", "900 USD", "", None]
    assert one_col(spark, prices, fields.price_from_text) == [8500, 0, 0, 0, 900, 0, 0]
    temps = ["4", " 7 ", "n/a", "", "4-5", None]
    assert one_col(spark, temps, fields.temperament_from_text) == [4, 7, 11, 11, 11, 11]


def test_flags(spark):
    cells = ["", "Yes", f"{NB}Yes", "No\nmore", "yes", None]
    assert one_col(spark, cells, fields.yes_flag) == [False, True, True, False, False, False]
    assert one_col(spark, cells, fields.not_no_flag) == [True, True, True, False, True, True]


def test_skills_from_cell(spark):
    cell = "Dressage\nAny\n Trail Riding, Recreational \n"
    assert one_col(spark, [cell, "\n\nAny\n"], fields.skills_from_cell) == [["Dressage", "Trail Riding, Recreational"], []]


def test_skills_text_and_description(spark):
    df = spark.createDataFrame([(["a, b", None, "c"], "An IMPORTANT Ride 🐴"), (None, None), ([], "")], "s array<string>, d string")
    rows = df.select(fields.skills_text("s").alias("t"), fields.description_lower("d").alias("l")).collect()
    assert [r["t"] for r in rows] == ["a, b, c", "", ""]
    assert [r["l"] for r in rows] == ["an important ride 🐴", "", ""]


def vocab(spark, rows):
    return spark.createDataFrame(rows, "kind string, term string, priority int, canonical string")


def test_canonical_breed_priority(spark):
    v = vocab(spark, [("breed", "Pony", 0, None), ("breed", "Welsh Pony", 1, None)])
    df = spark.createDataFrame(
        [(1, "Welsh Pony", None), (2, "", "Welsh Pony mix"), (3, "", "Llama"), (4, None, None), (5, "", "welsh pony")],
        "k int, breed string, breed_text string",
    )
    got = {r["k"]: r["breed_canonical"] for r in lookups.canonical_breed(df, v).collect()}
    assert got == {1: "Welsh Pony", 2: "Pony", 3: "Unknown", 4: "Unknown", 5: "Unknown"}


def test_canonical_breed_large_vocabulary_path_agrees(spark):
    v = vocab(spark, [("breed", "Pony", 0, None), ("breed", "Welsh Pony", 1, None), ("breed", "Ab", 2, None), ("breed", "X", 3, None)])
    df = spark.createDataFrame(
        [(1, "Welsh Pony", None), (2, "", "Welsh Pony mix"), (3, "", "Llama"), (4, None, None), (5, "", "Abby"), (6, "", "aXe")],
        "k int, breed string, breed_text string",
    )
    inline = {r["k"]: r["breed_canonical"] for r in lookups.canonical_breed(df, v).collect()}
    joined = {r["k"]: r["breed_canonical"] for r in lookups.canonical_breed(df, v, max_inline=1).collect()}
    assert inline == joined == {1: "Welsh Pony", 2: "Pony", 3: "Unknown", 4: "Unknown", 5: "Ab", 6: "X"}


def test_canonical_gender_and_group(spark):
    v = vocab(
        spark,
        [("gender", "Gelding", 0, "Gelding"), ("gender", "Mare", 1, "Mare"), ("gender", "Stallion", 2, "Stallion"),
         ("gender", "Filly", 3, "Mare"), ("gender", "Colt", 4, "Stallion")],
    )
    df = spark.createDataFrame([("Filly",), ("Colt",), ("Mare",), ("Ridgling",), (None,), ("mare",), ("",)], "gender string")
    assert [r["gender_canonical"] for r in lookups.canonical_gender(df, v).collect()] == ["Mare", "Stallion", "Mare", "", "", "", ""]
    gm = spark.createDataFrame([("Pony", "Small")], "breed string, group_name string")
    b = spark.createDataFrame([("Pony",), ("Unknown",), (None,)], "breed_canonical string")
    for max_inline in (100, 0):
        got = [r["breed_group"] for r in lookups.lookup(b, gm, "breed_canonical", "breed", "group_name", "breed_group", "Other", max_inline).collect()]
        assert sorted(got) == ["Other", "Other", "Small"]


def test_invert_taxonomy_first_group_wins(spark):
    tax = spark.createDataFrame(
        [("B", 1, ["x", "y", "y"]), ("A", 0, ["y", "z"]), ("C", 2, [])], "group_name string, priority int, members array<string>"
    )
    got = {r["breed"]: (r["group_name"], r["n_groups"]) for r in lookups.invert_taxonomy(tax).collect()}
    assert got == {"x": ("B", 1), "y": ("A", 2), "z": ("A", 1)}


RAW_COLS = "id long, source string, row_no long, price long, age double, height string, gender string, breed string, breed_text string, color string"


def test_dedup_first_copy_wins_then_filters(spark):
    raw = spark.createDataFrame(
        [
            (7, "a", 1, 500, 5.0, "16.2 hh", "Mare", "Pony", None, "Bay"),
            (7, "b", 1, 5000, 5.0, "16.2 hh", "Mare", "Pony", None, "Bay"),
            (8, "a", 2, 0, 5.0, "16.2 hh", "Mare", "Pony", None, "Bay"),  # invalid copy never competes
            (8, "b", 2, 5000, 5.0, "16.2 hh", "Mare", "Pony", None, "Bay"),
            (8, "b", 2, 5000, 5.0, "16.2 hh", "Mare", "Pony", None, "Bay"),  # exact repeat
            (None, "c", 3, 900, 1.0, None, None, None, None, None),
            (9, "c", 4, 3000, float("nan"), "16.2 hh", "Mare", "Pony", None, "Bay"),
        ],
        RAW_COLS,
    )
    kept = {r["id"]: (r["source"], r["row_no"], r["price"]) for r in listings.dedup_listings(raw).collect()}
    assert kept == {7: ("a", 1, 500), 8: ("b", 2, 5000)}
    v = vocab(spark, [("breed", "Pony", 0, None), ("gender", "Mare", 0, "Mare")])
    gm = spark.createDataFrame([("Pony", "P")], "breed string, group_name string")
    train = listings.training_population(raw, v, gm).collect()
    assert [r["id"] for r in train] == [8]


def test_training_filter_bounds(spark):
    base = (5.0, "16.2 hh", "Mare", "Pony", None, "Bay")
    raw = spark.createDataFrame(
        [
            (1, "a", 1, 1000, *base),
            (2, "a", 2, 100000, *base),
            (3, "a", 3, 5000, 5.0, "12.2 hh", "Mare", "Pony", None, "Bay"),  # 50 inches: dropped
            (4, "a", 4, 5000, 0.0, "16.2 hh", "Mare", "Pony", None, "Bay"),  # age 0: dropped
            (5, "a", 5, 999, *base),
        ],
        RAW_COLS,
    )
    v = vocab(spark, [("breed", "Pony", 0, None), ("gender", "Mare", 0, "Mare")])
    gm = spark.createDataFrame([("Pony", "P")], "breed string, group_name string")
    assert sorted(r["id"] for r in listings.training_population(raw, v, gm).collect()) == [1, 2]


def test_keyword_and_skill_flags(spark):
    v = vocab(
        spark,
        [("keyword", "import", 0, None), ("keyword", "ride", 1, None), ("keyword", "rider", 2, None), ("keyword", "ride", 3, None),
         ("skill", "Dressage", 0, None), ("skill", "Western Dressage", 1, None), ("skill", "Hunter", 2, None)],
    )
    df = spark.createDataFrame([("a", 1, "An IMPORTANT override", ["Western Dressage (Prospect)"])], "source string, row_no long, description string, skills array<string>")
    kw = {r["keyword"]: r["flag"] for r in features.keyword_flags(df, v).collect()}
    assert kw == {"import": 1, "ride": 1, "rider": 0}
    sk = {r["skill"]: r["flag"] for r in features.skill_flags(df, v).collect()}
    assert sk == {"Dressage": 1, "Western Dressage": 1, "Hunter": 0}
    wide = features.wide_flags(df, v).first()
    assert (wide["kw_import"], wide["skill_dressage"], wide["skill_western_dressage"]) == (1, 1, 1)


def test_flag_name_clash_is_refused():
    with pytest.raises(ValueError):
        features.flag_names("kw_", ["trail ride", "trail-ride"])


def test_category_codes_and_round_trip(spark):
    df = spark.createDataFrame([("Stallion",), ("Gelding",), ("Mare",), (None,), ("Mare",)], "gender string")
    codes = {r["value"]: r["code"] for r in features.category_codes(df, ["gender"]).collect()}
    assert codes == {"Gelding": 0, "Mare": 1, "Stallion": 2}
    table = features.category_codes(df, ["gender"])
    values = df.select(F.lit("gender").alias("column_name"), F.col("gender").alias("value"), "gender")
    coded = features.encode_values(values, table)
    back = features.decode_values(coded, table).collect()
    assert len(back) == 5 and all(r["value"] == r["gender"] for r in back)
    with pytest.raises(Exception, match="code out of range: 7"):
        features.decode_values(coded.withColumn("code", F.lit(7)), table).collect()
    with pytest.raises(Exception, match="unseen label: Mule"):
        features.encode_values(values.withColumn("value", F.lit("Mule")), table).collect()


def test_flags_and_stop_words_work_with_large_vocabularies(spark):
    terms = [("skill", f"Trick {i:05}", i, None) for i in range(10_001)] + [("stopword", f"w{i}", i, None) for i in range(10_001)]
    v = spark.createDataFrame(terms, "kind string, term string, priority int, canonical string")
    df = spark.createDataFrame([(1, ["Trick 10000"], "w5 horse w10000")], "id long, skills array<string>, description string")
    flagged = features.skill_flags(df, v, ["id"])
    assert flagged.count() == 10_001 and [r["skill"] for r in flagged.filter("flag = 1").collect()] == ["Trick 10000"]
    flags = features.with_skill_flags(df, v).first()["skill_flags"]
    assert len(flags) == 10_001 and flags[-1] == 1 and sum(flags) == 1
    assert features.learn_rarity(df, v, text="description").terms == ["horse"]


def test_regression_metrics_worked_case(spark):
    import math

    df = spark.createDataFrame([(1000, 3.0, math.log10(2000)), (10000, 4.0, math.log10(5000))], "price long, log_price double, log_prediction double")
    m = models.regression_metrics(df).first()
    assert m["median_abs_error"] == pytest.approx(3000)
    assert m["median_rel_error"] == pytest.approx(0.75)
    assert m["rmse"] == pytest.approx(3605.55, abs=0.01)


def test_verdict_and_what_if(spark):
    df = spark.createDataFrame([(7000.0, 7000.0), (6499.5, 7000.0), (None, 7000.0)], "estimate double, price double")
    rows = df.withColumns(models.verdict_columns(F.col("estimate"), F.col("price"))).collect()
    assert [(r["verdict"], r["difference"]) for r in rows] == [("good", 0), ("bad", 500), (None, None)]
    req = spark.createDataFrame([(1, 5.0, "Mare", 66.7)], "request_id long, age double, gender string, inches double")
    sc = models.what_if_scenarios(req).collect()
    assert len(sc) == 23
    assert sorted(r["inches"] for r in sc if r["axis"] == "inches") == [58.0 + 2 * i for i in range(9)]
    assert sorted(r["age"] for r in sc if r["axis"] == "age") == [float(a) for a in range(1, 20, 2)]
    assert sorted(r["gender"] for r in sc if r["axis"] == "gender") == ["Gelding", "Mare", "Stallion"]


def test_both_breed_paths_agree_on_stored_listings(spark, sf0001):
    from steedval.sources.tables import load_table

    raw = load_table(spark, sf0001, "raw_listings").select("source", "row_no", "breed", "breed_text").distinct()
    v = load_table(spark, sf0001, "vocab_terms")
    inline = lookups.canonical_breed(raw, v).select("source", "row_no", "breed_canonical")
    joined = lookups.canonical_breed(raw, v, max_inline=1).select("source", "row_no", "breed_canonical")
    assert inline.exceptAll(joined).count() == 0 and joined.exceptAll(inline).count() == 0
