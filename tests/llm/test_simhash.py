"""SimHash fingerprints and groups against a brute-force comparison of all pairs."""

import random
import re

import xxhash

from steedval.llm.simhash import keep_representatives, near_duplicates
from steedval.operators.components import linked_components


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if group[b] < group[a] and linked(a, b):
                    group[a], changed = group[b], True
    return group


def varied_texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "  \n", "One", "one", "ONE two", "Ünïcode Ärger ÄRGER", "a b c", "A\tB\x0bc"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([4, 60, 400]))]
        texts += [" ".join(base)] * 2
        for _ in range(3):  # near copies: one word replaced
            base = list(base)
            base[rng.randrange(len(base))] = "new"
            texts.append(" ".join(base))
    return texts


def test_groups_equal_brute_force(spark):
    texts = varied_texts()
    ids = [3 * i + 7 for i in range(len(texts))][::-1]
    docs = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts)], "doc_id long, text string, fingerprint int")
    prints = {i: plain_fingerprint(t) for i, t in zip(ids, texts)}
    group = groups_of(sorted(ids), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    found = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert {i: int(r["fingerprint"], 16) for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == group
    kept = keep_representatives(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(group.values())


def test_long_chains_and_stars_become_one_component(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(900, n) for n in range(1, 60)] + [(5, 5), (2, 900)]
    links = spark.createDataFrame(chain + star, "a long, b long")
    found = {r["node"]: r["component"] for r in linked_components(links).collect()}
    assert found == {n: 100 for n in range(101, 161)} | {n: 1 for n in [*range(2, 60), 900]}


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
