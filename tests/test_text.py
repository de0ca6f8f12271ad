"""TF-IDF weights and chi-squared terms equal a plain-Python computation on stored listings."""

from __future__ import annotations

import collections
import math
import re

import pytest

from steedval.plans import queries
from steedval.sources.tables import load_table


def brute_tfidf(rows, stop, k=20):
    docs = {}
    for r in rows:
        text = (r["description"] or "").lower()
        docs[r["id"]] = collections.Counter(t for t in re.findall(r"(?:[^\W]|_){2,}", text) if t not in stop)
    total = collections.Counter()
    for c in docs.values():
        total.update(c)
    vocab = [t for t, _ in sorted(total.items(), key=lambda kv: (-kv[1], kv[0]))[:k]]
    n = len(docs)
    dfc = {t: sum(1 for c in docs.values() if c[t] > 0) for t in vocab}
    out = {}
    for i, c in docs.items():
        w = {t: (1 + math.log(c[t])) * (math.log((1 + n) / (1 + dfc[t])) + 1) for t in vocab if c[t] > 0}
        norm = math.sqrt(sum(v * v for v in w.values()))
        out.update({(i, t): v / norm for t, v in w.items()})
    return out


def brute_chi2(weights, classes, k=10):
    share = collections.Counter(classes.values())
    n = len(classes)
    terms = {t for _, t in weights}
    scores = {}
    for t in terms:
        total = sum(v for (i, tt), v in weights.items() if tt == t)
        chi = 0.0
        for c, cnt in share.items():
            e = total * cnt / n
            o = sum(v for (i, tt), v in weights.items() if tt == t and classes[i] == c)
            chi += (o - e) ** 2 / e
        scores[t] = chi
    return sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:k]


@pytest.fixture(scope="module")
def stored(spark, sf0001):
    train = queries._training(spark, sf0001, ("description",)).select("id", "description", "log_price").collect()
    stop = {r["term"] for r in load_table(spark, sf0001, "vocab_terms").filter("kind = 'stopword'").collect()}
    return train, stop


def test_tfidf_matches_plain_python(spark, sf0001, stored):
    train, stop = stored
    got = {(r["id"], r["term"]): r["weight"] for r in queries.tfidf_weights(spark, sf0001).collect()}
    want = brute_tfidf(train, stop)
    assert set(got) == set(want)
    assert max(abs(got[key] - want[key]) for key in got) < 1e-9
    norms = collections.defaultdict(float)
    for (i, _), v in got.items():
        norms[i] += v * v
    assert all(abs(v - 1) < 1e-9 for v in norms.values())


def test_chi2_terms_match_plain_python(spark, sf0001, stored):
    train, stop = stored
    weights = brute_tfidf(train, stop)
    classes = {r["id"]: math.floor(2 * r["log_price"]) for r in train}
    want = brute_chi2(weights, classes)
    got = queries.text_price_terms(spark, sf0001).orderBy("rank").collect()
    assert [r["term"] for r in got] == [t for t, _ in want]
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r, (_, v) in zip(got, want):
        assert r["chi2"] == pytest.approx(v, rel=1e-9, abs=1e-9)
