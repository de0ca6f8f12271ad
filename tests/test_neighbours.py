"""Nearest items against sorting all items for every query."""

import random

from steedval.operators import neighbours


def plain_nearest(queries, items, k):
    found = set()
    for g, x, y in {q for q in queries if None not in q and q[1] == q[1]}:
        near = sorted((round(abs(x - a) + abs(y - b), 6), i) for h, a, b, i in items if h == g and a is not None and a == a)
        found |= {(g, x, y, rank, d, i) for rank, (d, i) in enumerate(near[:k], 1)}
    return found


def searched(spark, queries, items, k):
    asked = spark.createDataFrame(queries, "g string, x double, y double")
    there = spark.createDataFrame(items, "g string, x double, y double, id long")
    rows = neighbours.nearest_items(asked, there, ["g"], ["x", "y"], "id", k).collect()
    return [(r["g"], r["x"], r["y"], r["rank"], r["distance"], r["item"]["id"]) for r in rows]


def test_nearest_items_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SMALL", 4)
    rng = random.Random(6)
    places = [(rng.choice("aab"), round(rng.gauss(10, 4), 1), rng.choice([55.0, 60.25, 61.0, 1e5])) for _ in range(250)]
    items = [(*rng.choice(places), i) for i in range(900)] + [("a", 10.0, 60.0, 2000 + i) for i in range(300)]  # many in one place
    items += [("a", None, 60.0, 1), ("a", float("nan"), 60.0, 2), ("b", -500.0, 3.0, 3), ("few", 1.0, 1.0, 4)]
    queries = rng.sample(places, 80) + [("a", 10.0, 60.0), ("a", -1e6, 2e6), ("few", 9.0, 9.0), ("none", 1.0, 1.0), (None, 1.0, 1.0), ("a", float("nan"), 1.0), ("a", None, 1.0)]
    for k in (1, 5):
        found = searched(spark, queries + queries[:9], items, k)
        assert len(found) == len(set(found)) and set(found) == plain_nearest(queries, items, k)
    assert searched(spark, queries, [], 5) == []


def test_far_queries_are_not_paired_with_all_items(spark, monkeypatch):
    rng = random.Random(7)
    items = [("a", rng.uniform(0, 30), rng.uniform(51, 70), i) for i in range(20_000)]
    queries = [("a", rng.uniform(0, 30), rng.uniform(30, 40)) for _ in range(500)]  # all of them lie outside
    frames = type(spark.range(1))
    joined, join = [], frames.join
    monkeypatch.setattr(frames, "join", lambda self, *args: joined.append(join(self, *args)) or joined[-1])
    assert len(searched(spark, queries, items, 5)) == 2500
    assert max(j.count() for j in joined) < 500 * 400
