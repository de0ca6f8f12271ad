"""Ad-page queries on stored pages equal a plain-Python parse written from the field rules.

The stored pages have no nested tables, so cells can be found with regular
expressions here; that makes this an independent check of the tokenizer,
the positions and every field parser.
"""

from __future__ import annotations

import datetime as dt
import html as htmllib
import re

import pytest

from steedval.plans import queries
from steedval.sources.tables import load_table

POS = {"location": 2, "breed": 4, "foaled": 6, "gender": 8, "height": 10, "color": 14, "warmblood": 20, "temperament": 22,
       "registered": 26, "lease": 32, "sale": 34, "price": 36, "skills": 38, "description": 40}
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def text_of(fragment: str) -> str:
    return htmllib.unescape(re.sub(r"<[^>]*>", "", fragment))


def cells_of(page: str):
    if not page:
        return None
    navy = [text_of(m) for m in re.findall(r'<td class="navy"[^>]*>(.*?)</td>', page, re.S)]
    starts = [m.start() for m in re.finditer(r"<table\b", page)]
    if not navy or len(starts) < 4:
        return None
    body = page[starts[3]:]
    end = body.find("</table>")
    body = body if end < 0 else body[:end]
    cells = [text_of(m) for m in re.findall(r"<td[^>]*>(.*?)(?:</td>|$)", body, re.S)]
    banner = navy[1] if len(navy) >= 2 else navy[0]
    sold = "SOLD" in banner or "SALE PEND" in banner
    if len(cells) < 41 + sold:
        return None
    return sold, banner, {k: cells[p + sold] for k, p in POS.items()}


def read_int(t):
    m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", t)
    return int(m.group(1)) if m else None


def expected_fields(cells, fetched: dt.datetime):
    c = {k: v for k, v in cells.items()}
    lines = lambda s: s.split("\n")
    loc = lines(c["location"])[1] if len(lines(c["location"])) > 1 else None
    breed_lines = [ln.replace("\xa0", "").replace("Related Searches by Breed", "").replace(" Cross", "").strip() for ln in lines(c["breed"])]
    long = [ln for ln in breed_lines if len(ln) > 5]
    f = lines(c["foaled"])[0]
    foaled = None
    m = re.fullmatch(r"([A-Za-z]{3}) ([0-9]{4})", f)
    if m and m.group(1).lower() in MONTHS:
        foaled = dt.date(int(m.group(2)), MONTHS.index(m.group(1).lower()) + 1, 1)
    elif re.fullmatch(r"[0-9]{4}", f):
        foaled = dt.date(int(f), 1, 1)
    price = read_int(lines(c["price"])[0].translate(str.maketrans("", "", "(),USD$")))
    temp = read_int(lines(c["temperament"])[0])
    flag = lambda k: lines(c[k])[0].replace("\xa0", "")
    skills = [s.replace("\xa0", "").strip() for s in lines(c["skills"])]
    return {
        "location": loc,
        "zip": None if loc is None else loc.rsplit(" ", 1)[-1],
        "breed": long[-1] if long else "",
        "foaled": foaled,
        "age": None if foaled is None else (fetched.date() - foaled).days / 365,
        "price": price if price is not None else 0,
        "temperament": temp if temp is not None and -(2**31) <= temp < 2**31 else 11,
        "warmblood": flag("warmblood") == "Yes",
        "registered": flag("registered") == "Yes",
        "for_lease": flag("lease") == "Yes",
        "for_sale": flag("sale") != "No",
        "gender": lines(c["gender"])[0],
        "color": lines(c["color"])[0],
        "description": c["description"],
        "skills": [s for s in skills if len(s) > 3],
    }


@pytest.fixture(scope="module")
def stored_pages(spark, sf001):
    return load_table(spark, sf001, "ad_pages").collect()


def test_cells_and_status_match(spark, sf001, stored_pages):
    want = {r["page_id"]: cells_of(r["html"]) for r in stored_pages}
    got = {r["page_id"]: r for r in queries.ad_cells(spark, sf001).collect()}
    assert set(got) == {k for k, v in want.items() if v is not None}
    for pid, row in got.items():
        sold, _, cells = want[pid]
        assert row["sold"] == sold
        for k, v in cells.items():
            assert row[f"{k}_cell"] == v, (pid, k)
    status = {r["page_id"]: r for r in queries.ad_sale_status(spark, sf001).collect()}
    for pid, row in status.items():
        if want[pid] is not None:
            assert row["banner"] == want[pid][1]


def test_fields_match(spark, sf001, stored_pages):
    by_id = {r["page_id"]: r for r in stored_pages}
    parts = {
        "loc": queries.ad_location_zip(spark, sf001),
        "breed": queries.ad_breed_text(spark, sf001),
        "age": queries.ad_age_years(spark, sf001),
        "price": queries.ad_price(spark, sf001),
        "flags": queries.ad_flags(spark, sf001),
        "text": queries.ad_text_fields(spark, sf001),
        "skills": queries.ad_skills(spark, sf001),
    }
    rows = {name: {r["page_id"]: r.asDict() for r in df.collect()} for name, df in parts.items()}
    checked = 0
    for pid, page in by_id.items():
        parsed = cells_of(page["html"])
        if parsed is None:
            continue
        exp = expected_fields(parsed[2], page["fetched_at"])
        merged = {}
        for name in parts:
            merged.update(rows[name][pid])
        for k, v in exp.items():
            if isinstance(v, float):
                assert merged[k] == pytest.approx(v), (pid, k)
            else:
                assert merged[k] == v, (pid, k, merged[k], v)
        checked += 1
    assert checked > 100
