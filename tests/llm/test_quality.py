"""Quality measures against a plain Python version, on prose, junk and odd rows."""

import re
from collections import Counter

from steedval.llm.quality import keep_good, quality_report

PROSE = "The cat sat on the mat and the dog lay by the door. " * 2 + "It was warm in the house, as it had been for days."
TEXTS = [
    None,
    "",
    " \t\n",
    "word",
    PROSE,
    PROSE + "\n" + PROSE,
    "a b c d e f g h i " * 5,
    "same line here\n\nother\nsame line here\n \nsame line here",
    "### $$$ " + PROSE,
    "Größe naïve \U0001f600 ok\x0b\x0cend " * 9,
    " ".join(f"w{i % 97}" for i in range(4000)),
    " ".join("xyzxyzxx"[: i % 8 + 1] for i in range(500)),
    "| ".join(["cell"] * 40),
]


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_measures_equal_a_plain_count(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    found = {r["doc_id"]: r for r in quality_report(docs).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == counted(text), text
        assert not (r["base_failed"] and r["kept"])


def test_prose_stays_and_junk_goes(spark):
    prose = "The cat sat on the mat and the dog lay by the door. It was warm in the house, as it had been for days."
    junk = " ".join(f"ab{i}$$$" for i in range(40))
    docs = spark.createDataFrame([(1, prose, "en"), (2, junk, "en"), (2, junk, "en"), (3, None, None)], "doc_id long, text string, kept string")
    assert [tuple(r) for r in keep_good(docs).collect()] == [(1, prose, "en")]


def test_no_documents(spark):
    assert quality_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
