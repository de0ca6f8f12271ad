"""Spelling variants against comparing all pairs of words.  The texts and misspellings are made up for the test."""

import random
import re
from collections import Counter

from steedval.llm.spelling import near_words, spelling_variants


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def plain_variants(texts, shortest, fewest, times):
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in Counter(w for w in runs if len(w) >= shortest).items() if n >= fewest}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= times * n else None for (w, n), v in zip(counts.items(), form.values())}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def varied_texts():
    rng = random.Random(8)
    base = ["".join(rng.choice("abcé") for _ in range(rng.choice([6, 7, 8, 11, 20]))) for _ in range(40)] + ["straße", "aaaaaaa", "aaaaaaaa", "ababab", "bababa", "Ärger÷x"]
    words = [w for w in base for _ in range(rng.choice([6, 40, 200]))]
    for word in base:
        for _ in range(12):
            at, edit = rng.randrange(len(word)), rng.choice(["", "x", word[:1], "é" + word[:1]])
            words += [word[:at] + edit + word[at + 1 :]] * rng.choice([1, 5, 7, 30])
    rng.shuffle(words)
    return [rng.choice([" ", "-", "\n", "1", "ж"]).join(words[i::50]) for i in range(50)] + [None, "", "1 2", "SHORT", "Word" * 50_000, base[0].upper()]


def test_variants_equal_brute_force(spark):
    texts = varied_texts()
    docs = spark.createDataFrame([(1, t, 0, "x") for t in texts], "doc_id long, text string, n int, word string")
    for shortest, fewest, times in ((6, 5, 5), (4, 1, 2)):
        found = spelling_variants(docs, shortest, fewest, times)
        assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        rows = [tuple(r) for r in found.collect()]
        assert len(rows) == len(set(rows))
        assert set(rows) == plain_variants(texts, shortest, fewest, times)


def test_words_with_a_common_beginning_are_not_all_paired(spark):
    words = spark.createDataFrame([(f"station{a}{b}{c}",) for a in "abcdefghij" for b in "klmnopqrst" for c in "uvwxyzabcd"], "word string")
    assert near_words(words).count() == 1000 * 27


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("a b",)], "text string")
    assert spelling_variants(docs).count() == 0
    assert spelling_variants(docs.limit(0)).count() == 0
