"""Listing batches survive a CSV round trip in both layouts."""

from __future__ import annotations

import datetime as dt

from steedval.sources import csv_layouts
from steedval.sources.tables import RAW_LISTINGS, load_table


def rows_by_key(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[1] or "", r[3] or 0, repr(r)))


def test_round_trip_keeps_values_and_types(spark, tmp_path):
    # made-up rows with the awkward values stored listings carry
    odd = [
        (1, "a", 0, 1, "", "\nPony\u00a0Cross\n", 1200, "Bay ", "Town ST 01234", 0.1 + 0.2, "01234", "16.2 hh", 11, True, False, None,
         "Mare", None, False, True, ['Trail Riding, Casual', 'say "hi"', "two\nlines"], 'A "quoted", tabbed\ttext 🐴\nnew line', dt.datetime(2016, 3, 1, 12, 30, 15, 123456)),
        (2, "a", 0, 2, "", None, 0, "", "", -1.5e-7, "0", None, None, None, None, None, None, None, None, None, None, None, dt.datetime(2016, 3, 2)),
        (2, "a", 0, 2, "", None, 0, "", "", -1.5e-7, "0", None, None, None, None, None, None, None, None, None, None, None, dt.datetime(2016, 3, 2)),
        (None, "b", 1, 3, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, [], None, dt.datetime(2016, 3, 3)),
    ]
    df = spark.createDataFrame(odd, RAW_LISTINGS)
    path = str(tmp_path / "csv")
    csv_layouts.write_by_layout(df, path)
    back = csv_layouts.read_listing_csv(spark, f"{path}/*/*.csv")
    assert back.schema == RAW_LISTINGS
    got, want = rows_by_key(back), rows_by_key(df)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            assert a == b or (b == "" and a is None), (a, b)


def test_round_trip_of_stored_batches(spark, sf0001, tmp_path):
    raw = load_table(spark, sf0001, "raw_listings")
    path = str(tmp_path / "csv")
    csv_layouts.write_by_layout(raw, path)
    back = csv_layouts.read_listing_csv(spark, f"{path}/*/*.csv")
    assert back.count() == raw.count()
    norm = [c for c in raw.columns if c not in ("breed", "color", "location", "zip", "gender", "description", "height", "breed_text")]
    assert back.select(norm).exceptAll(raw.select(norm)).count() == 0


def test_read_batches_by_glob(spark, sf0001, tmp_path):
    from steedval.sources.tables import read_batches

    raw = load_table(spark, sf0001, "raw_listings")
    for src in ("east_ridge", "great_plains"):
        raw.filter(f"source = '{src}'").write.parquet(str(tmp_path / f"batch_{src}"))
    back = read_batches(spark, str(tmp_path / "batch_*"))
    assert back.schema == RAW_LISTINGS
    assert back.count() == raw.filter("source IN ('east_ridge', 'great_plains')").count()


def test_layouts_are_told_by_the_first_line_alone(spark, tmp_path):
    old, new = (csv_layouts.header_line(csv_layouts.LAYOUTS[name]) for name in ("old", "new"))
    texts = {"old": f"{old}\r\n{new}\n", "new": f'""{new}\n1,x\n', "bare": f" {new}", "other": f"id{new}\n{new}\n", "empty": "", "short": "\n"}
    for name, text in texts.items():
        (tmp_path / f"a {name}.csv").write_text(text)
    found = csv_layouts.files_by_layout(spark, str(tmp_path))
    names = {layout: sorted(f.rsplit("/", 1)[1].replace("%20", " ") for f in files) for layout, files in found.items()}
    assert names == {"old": ["a old.csv"], "new": ["a bare.csv", "a new.csv"]}
