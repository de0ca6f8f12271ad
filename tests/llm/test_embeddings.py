"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np

from steedval.llm import embeddings
from steedval.llm.embeddings import near_duplicate_vectors
from tests.llm.test_simhash import groups_of

SCHEMA = "vec_id long, embedding array<float>, kept int"


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL", 60)  # several cells and blocks for a few hundred vectors
    monkeypatch.setattr(embeddings, "BLOCK", 16)
    monkeypatch.setattr(embeddings, "BLOCKS", 2)  # and several tasks for a cell
    monkeypatch.setattr(embeddings, "COSINES", 100)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 8))
    near = np.repeat(base, 5, axis=0) + rng.normal(scale=0.22, size=(300, 8))
    rows = np.concatenate([near, near[:20], near[:5] * 3, base[:1] + rng.normal(scale=0.05, size=(40, 8))]).astype(np.float32)
    ids = rng.permutation(len(rows)) * 2 + 1
    odd = [(5000, None), (5001, []), (5002, [0.0] * 8), (5003, [1.0, None] * 4), (5004, [float("nan")] * 8), (5005, [float("inf")] + [0.0] * 7), (5006, [1.0, 2.0]), (5007, [2.0, 4.0])]
    table = [(int(i), [float(x) for x in v], 7) for i, v in zip(ids, rows)] + [(i, v, None) for i, v in odd]
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    at = {int(i): k for k, i in enumerate(ids)}
    groups = groups_of(sorted(at), lambda a, b: close[at[a], at[b]])
    found = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(table, SCHEMA)).collect()}
    assert {i: found[i]["n_links"] for i in at} == {i: int(close[k].sum()) - 1 for i, k in at.items()}
    assert {i: found[i]["component_id"] for i in at} == groups
    assert all(r["kept"] == (i == r["component_id"]) for i, r in found.items())
    assert [(found[i]["n_links"], found[i]["component_id"]) for i, _ in odd] == [(0, i) for i in range(5000, 5006)] + [(1, 5006)] * 2


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([(3, None, 1)], SCHEMA)).first()["component_id"] == 3
