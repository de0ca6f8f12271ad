"""Toxicity scores on held-out texts.  The insults and sentences are made up for the test."""

import random

from steedval.llm.toxicity import toxicity_scores

WORDS = "river stone light morning paper garden window letter copper velvet winter branch".split()


def texts(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        words = [rng.choice(WORDS) for _ in range(rng.choice([8, 30, 120]))]
        toxic = i % 4 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["Blorkhead", "snivelgrub"])
        yield i, " ".join(words), toxic


def test_held_out_texts_are_told_apart(spark):
    rows = list(texts(600, 1))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows if i % 3], "doc_id long, toxic int")
    found = {r["doc_id"]: r["score"] for r in toxicity_scores(docs, labels).collect()}
    held = [(y, found[i]) for i, _, y in rows if i % 3 == 0]
    assert sum((s >= 0.5) == y for y, s in held) / len(held) > 0.97


def test_odd_texts_and_missing_labels(spark):
    odd = [(1, None), (1, None), (2, ""), (3, "a"), (4, "é" * 3), (5, "word " * 300_000)]
    docs = spark.createDataFrame(odd, "doc_id long, text string")
    one_kind = spark.createDataFrame([(2, 0), (3, 0), (4, None)], "doc_id long, toxic int")
    for labels in (one_kind, one_kind.limit(0)):
        found = toxicity_scores(docs, labels).collect()
        assert len(found) == 6 and all(0 <= r["score"] <= 0.5 for r in found)
    assert toxicity_scores(docs.limit(0), one_kind).count() == 0
