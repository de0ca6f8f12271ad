"""Grouping spelling variants: words of a corpus that differ by one letter, each led to its most frequent form.

Candidates come from asymmetric chunks.  The longer of two words gives its two halves as chunks, the other one its
grams at all places that a half can meet when one letter was inserted, deleted or replaced: the same place, or one
before.  One edit leaves a half whole.  It also leaves half of the other half whole, so that is part of the join key
too, and common beginnings and endings don't bring all their words together.  Every candidate pair is then verified.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steedval.llm import terms as terms_module
from steedval.llm.terms import words_in_parts
from steedval.session import checkpoint_dir

for _module in (sys.modules[__name__], terms_module):  # Python workers need no installed package
    cloudpickle.register_pickle_by_value(_module)

#: ASCII letters in lower case and U+00C0 to U+00FF, as Latin-1 bytes; the rest parts words.
LETTERS = bytes(b if b >= 0xC0 or b < 128 and chr(b).isalpha() else 32 for b in range(256)).lower()
#: Distinct words that a task counts before it hands them on.
COUNTED = 500_000


def word_counts(docs: DataFrame, shortest: int = 6, fewest: int = 5) -> DataFrame:
    """Rows ``(word, n)``: runs of letters in ``docs (text)``, ASCII in lower case, with at least so many letters and occurrences."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def handed_on() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in counts]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                for words in words_in_parts((text or "").encode("latin-1", "replace").translate(LETTERS)):
                    counts.update(w for w in words if len(w) >= shortest)
                    if len(counts) >= COUNTED:
                        yield handed_on()
                        counts.clear()
        yield handed_on()

    rows = docs.select(F.col("text").cast("string")).mapInArrow(counted, "word string, n bigint")
    return rows.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= fewest)


def _keys(word: Column, longer: Column) -> Column:
    """``word`` without each quarter in turn, as places in a word of ``longer`` letters; ``word`` may lack one letter.

    What remains is a whole half and a whole quarter of the longer word.  Parts after the gap are counted from the
    end, which shifts them by one in the shorter word.
    """
    half = F.floor(longer / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((longer - half) / 2), longer]
    parts = []
    for quarter, (start, end) in enumerate(zip(cuts, cuts[1:])):
        kept = F.concat(F.substring(word, F.lit(1), start.cast("int")), F.right(word, (longer - end).cast("int")))
        parts.append(F.struct(longer.cast("int").alias("longer"), F.lit(quarter).alias("quarter"), kept.alias("kept")))
    return F.array(*parts)


def near_words(words: DataFrame) -> DataFrame:
    """Rows ``(a, b)`` in both directions for ``words (word)`` of at least four letters that differ by exactly one edit."""
    size = F.length("word")
    chunks = words.select(F.col("word").alias("a"), F.explode(_keys(F.col("word"), size)).alias("key"))
    grams = words.select(F.col("word").alias("b"), F.explode(F.concat(_keys(F.col("word"), size), _keys(F.col("word"), size + 1))).alias("key"))
    # Words of the same length meet twice; one meeting is enough.
    met = chunks.join(grams, "key").filter((F.length("a") > F.length("b")) | (F.col("a") > F.col("b")))
    found = met.filter(F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct()
    return found.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def spelling_variants(docs: DataFrame, shortest: int = 6, fewest: int = 5, times: int = 5) -> DataFrame:
    """One row per word of ``docs (text)``: ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent word that differs by one letter (of equals, the first in code-point order), if it
    occurs at least ``times`` as often as the word; else it is null.  ``root`` follows forms to the last.  ``n_near``
    counts all words that differ by one letter.  Null and empty texts hold no words; ``shortest`` must be 4 or more.
    """
    checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, shortest, fewest).checkpoint()
    best = F.min(F.struct((-F.col("n")).alias("rarity"), F.col("b").alias("form")))
    near = near_words(words.select("word")).join(words.withColumnRenamed("word", "b"), "b")
    near = near.groupBy("a").agg(F.count("*").alias("n_near"), best.alias("best")).withColumnRenamed("a", "word")
    leads = -F.col("best.rarity") >= times * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word",
        F.when(leads, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(leads, -F.col("best.rarity")).alias("form_n"),
    )
    judged = judged.checkpoint()
    return judged.join(roots(judged.filter("form is not null").select("word", F.col("form").alias("root"))), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def roots(steps: DataFrame) -> DataFrame:
    """``steps (word, root)`` with ``root`` followed to the end; each round doubles how far every word has come."""
    steps = steps.checkpoint()
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        steps = moved.select("word", "root")
        if not moved.filter("moved").limit(1).count():
            return steps
