"""URL verdicts: rules by host and path, and templates judged by labelled pages."""

import random

import pytest

from steedval.llm.url_filter import Rule, judge_urls

RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))


def judged(spark, urls, labelled=()):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' as host", "1 as verdict")
    known = spark.createDataFrame(list(labelled), "url string, good boolean")
    return [(r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, known, RULES).orderBy("page_id").collect()]


def test_longest_rule_wins(spark):
    cases = {
        "http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/EN/1": ("a.example.net", "/EN/1", "net/", "block"),
        "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "https://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "x://org/fr/#/a": ("org", "/fr/", "org/fr/", "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?b/c://d": ("a.net", "", None, "allow"),
        "http://Ä.net/é\U0001f600#": ("Ä.net", "/é\U0001f600", "net/", "block"),
        "a.net/x": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert judged(spark, list(cases)) == list(cases.values())


def test_bad_templates_are_blocked_on_their_host_only(spark):
    good = [(f"http://a.com/news/{i}", True) for i in range(60)] + [(f"http://b.com/tag/x/{i}", True) for i in range(60)]
    bad = [(f"http://a.com/tag/x/{i}", False) for i in range(40)]
    urls = ["http://a.com/tag/x/999", "http://a.com/news/999", "http://b.com/tag/x/1", "http://c.com/tag/x/1", "http://a.net/tag/x/9"]
    assert [v[3] for v in judged(spark, urls, good + bad)] == ["block", "allow", "allow", "allow", "block"]


def test_branches_at_any_depth_are_judged_by_themselves(spark):
    deep = "http://a.com/" + "/".join("abcdefghijk")
    labelled = [(f"{deep}/good/{i}", True) for i in range(50)] + [(f"{deep}/bad/{i}", False) for i in range(50)]
    urls = [f"{deep}/good/x", f"{deep}/bad/x", f"{deep}/bad", "http://a.com/" + "y/" * 3000]
    assert [v[3] for v in judged(spark, urls * 2, labelled)] == ["allow", "block", "block", "allow"] * 2


def plain_purity(labelled, host, segments):
    """The smoothed share of good pages on the way down to a template without variable segments."""
    known = (sum(good for _, _, good in labelled) + 1) / (len(labelled) + 2)
    for depth in range(len(segments) + 1):
        here = [good for h, s, good in labelled if h == host and s[:depth] == segments[:depth]]
        if abs(sum(here) - known * len(here)) > 2 * (len(here) * known * (1 - known)) ** 0.5:
            known = (sum(here) + 5 * known) / (len(here) + 5)
    return known


def test_purity_equals_counting_every_branch(spark):
    rng = random.Random(3)
    labelled = []
    for _ in range(1500):
        segments = tuple(rng.choice("abc") for _ in range(rng.randrange(8)))
        labelled.append((rng.choice(["x.com", "y.com", "y.com"]), segments, rng.random() < (0.2 if segments[:2] == ("a", "b") else 0.8)))
    known = spark.createDataFrame([(f"http://{h}/{'/'.join(s)}", good) for h, s, good in labelled], "url string, good boolean")
    places = sorted({(h, s) for h, s, _ in labelled})
    pages = spark.createDataFrame([(i, f"http://{h}/{'/'.join(s)}") for i, (h, s) in enumerate(places)], "page_id long, url string")
    for r in judge_urls(pages, known, ()).collect():
        assert r["purity"] == pytest.approx(plain_purity(labelled, *places[r["page_id"]]))
        assert (r["verdict"] == "block") == (r["purity"] < 0.5)


def test_no_pages(spark):
    assert judged(spark, []) == []
