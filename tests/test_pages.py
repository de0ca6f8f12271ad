"""Ad pages rendered from known fields parse back to them; result pages yield their ids.

All pages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from steedval.functions import html
from steedval.functions.html import page_cells_of
from steedval.operators import pages

LABELS = {2: "Location:", 4: "Breed:", 6: "Foaled:", 8: "Gender:", 10: "Height:", 14: "Color:", 20: "Warmblood:",
          22: "Temperament:", 26: "Registered:", 32: "For Lease:", 34: "For Sale:", 36: "Price:", 38: "Skills:", 40: "Description:"}


def render_ad(values: dict[int, str], banner: str, sold_cell: bool, n_cells: int = 42, nested: bool = False) -> str:
    cells = ["Ad details"]
    for pos in range(1, n_cells):
        if pos in values:
            cells.append(values[pos])
        elif pos + 1 in LABELS:
            cells.append(LABELS[pos + 1])
        else:
            cells.append("filler")
    if sold_cell:
        cells = ["SOLD", *cells]
    tds = "".join(f"<td>{c}</td>" for c in cells)
    extra = "<table class='inner'><tr><td>x</td></tr></table>" if nested else ""
    return (
        "<html><body>"
        '<table class="top"><tr><td class="navy">Horse ID 1</td></tr></table>'
        f"<table>{extra}<tr><td>menu</td></tr></table>"
        f'<table class="status"><tr><td class="navy x">{banner}</td></tr></table>'
        f'<table class="ad"><tr>{tds}</tr></table>'
        "</body></html>"
    )


VALUES = {
    2: "\nSpringfield MA 01101",
    4: "\nWelsh Pony Cross\n<a href='/b'>Related Searches by Breed</a>\n",
    6: "Apr 2010\n(6 yrs)",
    8: "Mare\n",
    10: "\n15.2 hh\n",
    14: "Bay &amp; white\n",
    20: "Yes",
    22: " 7 ",
    26: "&nbsp;Yes",
    32: "No",
    34: "No",
    36: "$8,500 (USD)",
    38: "\n Dressage (Prospect) \nAny\n Trail Riding, Casual \n",
    40: "A <b>quiet</b> horse.\nCall now",
}


def test_tokenizer_counts_nested_tables():
    html = render_ad(VALUES, "For Sale", False, nested=True)
    got = page_cells_of(html)
    assert got["n_tables"] == 5
    # the nested table is the third in document order, so the fourth is the status table
    assert got["cells"] == ["For Sale"]
    plain = page_cells_of(render_ad(VALUES, "For Sale", False))
    assert plain["n_tables"] == 4 and len(plain["cells"]) == 42 and plain["navy"] == ["Horse ID 1", "For Sale"]
    assert page_cells_of(None) == {"navy": [], "n_tables": 0, "cells": None}


def ad_frame(spark, rows):
    return spark.createDataFrame(
        [(i, 100 + i, "src", dt.datetime(2016, 4, 15, 12, 0), f"u{i}", h) for i, h in rows],
        "page_id long, ad_id long, source string, fetched_at timestamp, url string, html string",
    )


def test_rendered_page_parses_back(spark):
    df = ad_frame(
        spark,
        [
            (1, render_ad(VALUES, "For Sale", False)),
            (2, render_ad(VALUES, "SOLD HERE", True)),  # one extra leading cell
            (3, render_ad(VALUES, "For Sale", False, n_cells=30)),  # cut short
            (4, ""),
            (5, None),
            (6, render_ad({**VALUES, 6: "Spring 2009"}, "For Sale", False)),
            (7, render_ad({**VALUES, 10: "\ntall\n"}, "For Sale", False)),
        ],
    )
    parsed = {r["page_id"]: r for r in pages.parsed_listings(df, with_reason=True).collect()}
    assert [pid for pid, r in sorted(parsed.items()) if r["accepted"]] == [1, 2]
    for pid in (3, 4, 5, 6, 7):
        assert parsed[pid]["reason"]
    one, two = parsed[1], parsed[2]
    for r in (one, two):
        assert r["location"] == "Springfield MA 01101" and r["zip"] == "01101"
        assert r["breed"] == "Welsh Pony"
        assert r["height"] == "15.2 hh"
        assert r["color"] == "Bay & white"
        assert r["gender"] == "Mare"
        assert r["temperament"] == 7
        assert (r["warmblood"], r["registered"], r["for_lease"], r["for_sale"]) == (True, True, False, False)
        assert r["price"] == 8500
        assert r["skills"] == ["Dressage (Prospect)", "Trail Riding, Casual"]
        assert r["description"] == "A quiet horse.\nCall now"
        assert r["age"] == (dt.date(2016, 4, 15) - dt.date(2010, 4, 1)).days / 365
    assert (one["sold"], one["sold_here"], two["sold"], two["sold_here"]) == (False, False, True, True)


def test_sale_status_banner(spark):
    df = ad_frame(spark, [(1, render_ad(VALUES, "SALE PENDING", False)), (2, render_ad(VALUES, "Sold", False)), (3, "<html>no banner</html>")])
    got = {r["page_id"]: (r["banner"], r["sold"], r["sold_here"]) for r in pages.sale_status(pages.with_page_cells(df)).collect()}
    assert got == {1: ("SALE PENDING", True, False), 2: ("Sold", False, False)}


RESULT_PAGE = """<html><body>
<input type="hidden" name="form_search_key" value="x">
<INPUT TYPE="hidden" NAME="form_horse_id" VALUE="101">
<input value='102' type='hidden' name='form_horse_id'>
<input name="form_horse_id" value="102">
<input name="form_horse_id" value="">
<input name="form_horse_id" value="new">
<input name="form_horse_id" value="103.0">
<a href="/ad/999.html">999</a>
<form action="https://elsewhere.example/steps" method="post"><input type="submit" value="Next steps"></form>
<form action="https://listings.example/show_list_pages.php" method="post"><input type="submit" value="&lt;&lt; Prev"></form>
%s
</body></html>"""
NEXT_FORM = '<form action="https://listings.example/show_list_pages.php"><input type="submit" value="Next &gt;&gt;"></form>'


def result_frame(spark, rows):
    return spark.createDataFrame(
        [(pid, 1, src, no, dt.datetime(2016, 5, 1, 0, pid), html) for pid, src, no, html in rows],
        "page_id long, crawl_id long, source string, page_no int, fetched_at timestamp, html string",
    )


def test_listed_ids_and_pager(spark):
    df = result_frame(spark, [(1, "a", 0, RESULT_PAGE % NEXT_FORM), (2, "a", 1, RESULT_PAGE % ""), (3, "b", 0, RESULT_PAGE % NEXT_FORM)])
    ids = pages.listed_ids(df).filter("page_id = 1").orderBy("position").collect()
    assert [(r["position"], r["ad_id"]) for r in ids] == [(0, 101), (1, 102), (2, 102)]
    nxt = {r["page_id"]: r["n"] for r in df.select("page_id", pages.has_next_page(F.col("html")).alias("n")).collect()}
    assert nxt == {1: True, 2: False, 3: True}
    comp = {(r["source"]): (r["pages"], r["last_page_no"], r["complete"], r["listed_ids"]) for r in pages.search_completeness(df).collect()}
    assert comp == {"a": (2, 1, True, 2), "b": (1, 0, False, 2)}


def test_discover_and_merge_seen(spark):
    df = result_frame(spark, [(1, "b", 0, RESULT_PAGE % ""), (2, "a", 0, RESULT_PAGE % "")])
    seen = spark.createDataFrame([(101, "z", dt.datetime(2016, 1, 1)), (101, "y", dt.datetime(2016, 1, 1))], "ad_id long, source string, seen_at timestamp")
    new = pages.discover_new_ads(df, seen).collect()
    assert [(r["ad_id"], r["source"], r["url"]) for r in new] == [(102, "b", "https://listings.example/ad/102.html")]
    merged = {r["ad_id"]: r["source"] for r in pages.merge_seen_ids(seen, df).collect()}
    assert merged == {101: "y", 102: "b"}
    again = pages.merge_seen_ids(pages.merge_seen_ids(seen, df), df)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, pages.merge_seen_ids(seen, df).collect()))
    grown = seen.unionByName(pages.merge_seen_ids(seen, df))
    assert pages.discover_new_ads(df, grown).count() == 0


def test_cells_of_many_pages_are_not_all_held_as_objects():
    page = "<table></table>" * 3 + "<table>" + "".join(f"<tr><td>cell {i}</td></tr>" for i in range(20)) + "</table>"
    many = pa.array([page, None, *[page] * 1000])
    tracemalloc.start()
    try:
        found = html._page_cells_udf.func(many)
        assert tracemalloc.get_traced_memory()[1] < 700_000  # of all pages: 1.4 MB
    finally:
        tracemalloc.stop()
    assert len(found) == 1002
    assert [found[i].as_py() for i in (0, 1, 1001)] == [html.page_cells_of(h) for h in (page, None, page)]
