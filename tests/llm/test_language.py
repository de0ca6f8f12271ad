"""Language identification: exact gradients, held-out accuracy and odd texts."""

import random

import numpy as np

from steedval.llm import language as module
from steedval.llm.language import _gradients, _padded, fit, predict

SYLLABLES = {"aa": "ka lo mi tu ra".split(), "bb": "sch ung ich ver ein".split(), "cc": "çao ñez été où gué".split()}


def text(language, rng, words):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.choice([1, 2, 3]))) for _ in range(words))


def test_backpropagation_equals_numeric_gradients():
    rng = np.random.default_rng(1)
    shapes = [(256, 9), (3, 9), (9,)] * 2 + [(6, 2), (2,)]
    weights = [rng.normal(scale=0.5, size=s) for s in shapes]
    x, inside = _padded([b"cabba", b"abc", b"b"])  # longest first
    truth = np.array([1, 0, 1])
    slopes, _ = _gradients(x, inside, truth, weights)
    for which, place in [(0, (97, 4)), (1, (2, 7)), (2, (1,)), (3, (98, 8)), (4, (0, 3)), (5, (6,)), (6, (4, 1)), (7, (0,))]:
        losses = []
        for step in (1e-5, -1e-5):
            moved = [w.copy() for w in weights]
            moved[which][place] += step
            losses.append(_gradients(x, inside, truth, moved)[1])
        assert abs((losses[0] - losses[1]) / 2e-5 - slopes[which][place]) < 1e-6


def test_held_out_documents_and_odd_texts(spark):
    rng = random.Random(2)
    rows = [(i, text(language, rng, rng.choice([3, 20, 200])), language) for i, language in enumerate(list(SYLLABLES) * 100)]
    network = fit(spark.createDataFrame([(t, lang) for _, t, lang in rows[:200]] + [(None, "aa"), ("karalo", None)], "text string, lang string"))
    odd = [(1000, None, None), (1001, "", None), (1002, " 12 :-) \n", None), (1003, "x" * 100_000, None), (1003, "x" * 100_000, None)]
    docs = spark.createDataFrame(rows[200:] + odd, "doc_id long, text string, score string")
    found = [(r["doc_id"], r["lang_pred"], r["score"]) for r in predict(docs, network).collect()]
    assert len(found) == 105
    right = [lang == rows[i][2] for i, lang, _ in found if i < 1000]
    assert sum(right) / len(right) > 0.97
    assert all((lang, score) == ("und", 0.0) for i, lang, score in found if 1000 <= i < 1003)
    assert all(lang in SYLLABLES and 0 <= score <= 1 for i, lang, score in found if i not in (1000, 1001, 1002))


def test_rare_languages_are_learned_beside_many_copies(spark, monkeypatch):
    monkeypatch.setattr(module, "TRAINING_ROWS", 60)
    monkeypatch.setattr(module, "TRAINING_WORDS", 1_500)
    rng = random.Random(3)
    rows = [(text(lang, rng, 20), lang) for lang, n in {"aa": 2000, "bb": 2000, "cc": 8}.items() for _ in range(n)]
    network = fit(spark.createDataFrame(rows + [(rows[0][0], "aa")] * 3000, "text string, lang string"))
    assert network.languages == ("aa", "bb", "cc")
    asked = [(i, text(lang, rng, 30), lang) for i, lang in enumerate(list(SYLLABLES) * 20)]
    found = predict(spark.createDataFrame(asked, "doc_id long, text string, lang string"), network).collect()
    assert sum(r["lang_pred"] == asked[r["doc_id"]][2] for r in found) >= 57


def test_texts_without_spaces_are_learned_whole(spark, monkeypatch):
    monkeypatch.setattr(module, "LONGEST", 6)
    rng = random.Random(4)
    rows = [(i, "x" * 30 + text(lang, rng, 40).replace(" ", "") * 3, lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = predict(docs.filter("doc_id >= 100"), fit(docs.filter("doc_id < 100"))).collect()
    assert sum(r["lang_pred"] == rows[r["doc_id"]][2] for r in found) >= 19


def test_marks_alone_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "\u2764\ufe0f"), (2, "\u0301"), (3, "\u2764\ufe0f é"), (4, "7")], "doc_id long, text string")
    network = fit(spark.createDataFrame([("kalo mira", "aa"), ("schung ver", "bb")], "text string, lang string"))
    found = {r["doc_id"]: (r["lang_pred"] == "und", r["score"] == 0) for r in predict(docs, network).collect()}
    assert found == {1: (True, True), 2: (True, True), 3: (False, False), 4: (True, True)}


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert fit(empty) is None
    assert predict(spark.createDataFrame([(1, "word")], "doc_id long, text string"), None).first()["lang_pred"] == "und"
    assert predict(empty, None).count() == 0
