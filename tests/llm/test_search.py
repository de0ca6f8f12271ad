"""Ranked search against scoring every document for every query in plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from steedval.llm import search
from steedval.llm.search import Hits, Vectors, ball_tree, ranked

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, queries, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, length = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    for item, text in queries:
        found = []
        for doc, own in counts:
            m = 100 - 50 + (50 * own.total() * n_docs) // max(length, 1)
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) for t in set(terms(text))}
            score = sum(w * (1_000_000_000 * own[t] // (1000 * own[t] + 20 * m)) for t, w in weight.items() if t in own)
            if score > 0:
                found.append((-score, doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1))


@pytest.fixture
def small_trees(monkeypatch):
    monkeypatch.setattr(search, "TREE", 120)
    monkeypatch.setattr(search, "LEAF", 7)


def test_ranking_equals_scoring_everything(spark, small_trees):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(80)] + ["Ärger", "ärger", "ÉTÉ", "x2", "\U0001f600"]
    texts = [" ".join(rng.choice(words[: rng.choice([5, 30, 85])]) for _ in range(rng.choice([1, 5, 40]))) for _ in range(400)]
    texts += [None, "", " .,;-_ ", "W1.w1-w1", texts[3], texts[3], "w2 " * 300_000]
    docs = [(5 * i - 900, t) for i, t in enumerate(texts)][::-1]
    queries = [(i, " ".join(rng.choice(words) for _ in range(6))) for i in range(12)] + [(50, None), (51, "--"), (52, "nowhere"), (53, "W1 w1 ärger")]
    table = spark.createDataFrame([(i, t, 0, 0) for i, t in docs], "doc_id long, text string, length int, score int").repartition(3)
    asked = spark.createDataFrame([(i, t, 0) for i, t in queries], "item_id long, text string, query int")
    found = ranked(table, asked, k=9)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranking(docs, queries, 9))


def test_queries_in_several_blocks_and_with_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BYTES", 10)
    docs = [(1, "red fox"), (2, "red red"), (3, "blue fox"), (3, "blue fox"), (None, "red fox")]
    found = ranked(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, "red"), (1, "fox"), (2, "blue")], "item_id long, text string"))
    rows = {(r["item_id"], r["rank"]): r["doc_id"] for r in found.collect()}
    assert rows[1, 1] == 1 and {i for (item, _), i in rows.items() if item == 1} == {1, 2, 3}
    assert (rows[2, 1], rows[2, 2], len(rows)) == (3, 3, 6)  # the repeated row is listed twice


def test_no_row_scores_more_than_its_ball_allows(small_trees):
    rng = np.random.default_rng(1)
    dense = rng.integers(0, 10**10, (90, 12)) * (rng.random((90, 12)) < 0.3)
    dense[40:60] = dense[40]  # equal rows: the ball has no extent but for rounding
    row, term = np.nonzero(dense)
    vectors = Vectors(np.arange(90), np.append(0, np.cumsum((dense > 0).sum(axis=1))), term, dense[row, term])

    def visit(ball):
        rows = [i for inner in ball.inner for i in visit(inner)] if ball.rows is None else ball.rows.ids.tolist()
        for size in (1, 4, 12):
            query = np.sort(rng.choice(12, size, replace=False))
            assert dense[rows][:, query].sum(axis=1).max() <= ball.most(query)
        return rows

    tree = ball_tree(vectors, 12)
    assert sorted(visit(tree)) == list(range(90))
    hits, mask = Hits(5), np.ones(12, bool)
    search.search(tree, np.arange(12), mask, hits)
    assert hits.scores.tolist() == sorted(dense.sum(axis=1).tolist(), reverse=True)[:5]


def test_no_documents_and_no_queries(spark):
    docs, asked = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked(docs.limit(0), asked).count() == 0
    assert ranked(docs, asked.limit(0)).count() == 0
    assert ranked(docs, asked).count() == 1
