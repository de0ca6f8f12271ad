"""Personal data spans against plain regular expressions, and masking.  All numbers and addresses are made up."""

import re

from steedval.llm.personal_data import KINDS, find_personal_data, label_probabilities, mask_personal_data, written

TEXTS = [
    None,
    "",
    "nothing here",
    "a.b@mail.example.com,c@d.e_f@g.h and x@y",
    "@@ a@b@c.de a@-.-. q%w@e-1.x..y",
    "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 010.0.0.001 9999999999999999999999.1.1.1",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 4111111111111111 4111111111111111",
    "+1 (301) 555-0346. +49 30 123456, +12 +1-2 ++1 22 33 44 55 66 77 88 99",
    "ünï \U0001f600 mail é@a.bc z@a.bc \U0001f600 +1 (301) 555-0346",
    "x" * 30000 + " " + "1" * 30000 + " a@b" + ".c" * 5000,
    "call me: (301) 555-0346 now, version 301.555.0346",
    "phone 301-555-0199 or write to jo (at) example (dot) org",
]


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    digits = lambda v: re.sub("[^0-9]", "", v)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
    }
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, ok) in rules.items() for m in re.finditer(pattern, text) if ok(m[0])]


def test_strict_spans_equal_plain_patterns(spark):
    # The plain e-mail pattern takes quadratic time on long words, so the long text is checked by hand.
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    found = find_personal_data(docs).withColumns({"strict": written("strict"), "spans": written("spans")})
    rows = {r["doc_id"]: r for r in found.collect()}
    for i, text in enumerate(TEXTS):
        wanted = [f"email:60002:{60002 + 3 + 10000}"] if text and len(text) > 50000 else plain_spans(text or "")
        assert rows[i]["strict"] == ",".join(wanted), text
        assert set(wanted) <= set(rows[i]["spans"].split(",")), text
        assert [rows[i][f"n_{k}"] for k in KINDS] == [sum(w.startswith(k) for w in wanted) for k in KINDS]


def test_classifier_adds_likely_candidates_only(spark):
    likely = [f"Please phone 301-555-{i:04d} today" for i in range(60)]
    unlikely = [f"order 77 10 {i:04d} 22 3 = sum" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(likely + unlikely)), "doc_id long, text string")
    added = {r["doc_id"] for r in find_personal_data(docs).filter("size(spans) > 0").collect()}
    assert added == set(range(60))


def test_votes_that_agree_are_trusted():
    truth = label_probabilities({(1, 1, 1, 0): 50, (-1, -1, 0, 0): 50, (1, 1, 0, 0): 20})
    assert truth[1, 1, 1, 0] > 0.9 and truth[1, 1, 0, 0] > 0.5 and truth[-1, -1, 0, 0] < 0.1


def test_masking_replaces_spans_in_place(spark):
    docs = spark.createDataFrame(
        [(1, "é \U0001f600 a@b.cd, 1.2.3.4!", "en"), (1, "clean", None), (2, None, "de"), (3, "+1.2.3.4567 8", "en")],
        "doc_id long, text string, found string",
    )
    assert [tuple(r) for r in mask_personal_data(docs).collect()] == [
        (1, "é \U0001f600 [EMAIL], [IP]!", "en"),
        (1, "clean", None),
        (2, None, "de"),
        (3, "[PHONE]", "en"),
    ]


def test_no_documents(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
