"""Quality rules: keep documents whose length, symbol, stop-word and line ratios lie inside a threshold table.

The whole judgement is one column expression over the text.  It needs no user function and no shuffle, so it runs
in the scan at any size.  Null text counts as an empty text and fails on length.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steedval.llm.columns import SPACES, let, words_of

SYMBOLS = "#*$%&|<>"

#: Words that nearly all running prose in English, German, French or Spanish contains.
STOP_WORDS = (
    "the of and to that in is on as with for was be are by it from at this have not "
    "der die das und ist mit den ein eine nicht von zu auf im sich des dem "
    "le la les de un une et est dans que qui pour pas sur du au avec "
    "el los las en se por su con es y del al una lo para"
).split()

#: A text that falls short of this many words is rejected.
MIN_WORDS = 20
#: A text is rejected when more than this percentage of its words lies in repeated windows.
MAX_REPEATED_PERCENT = 30
#: Words in a window; equal windows count as repeated text.
WINDOW = 8


class Threshold(NamedTuple):
    """Bounds of one measure; ``None`` leaves a side open."""

    measure: str
    least: float | None
    most: float | None


THRESHOLDS = (
    Threshold("mean_word_chars", 2.5, 12.0),
    Threshold("symbols_per_word", None, 0.1),
    Threshold("stop_word_share", 0.02, None),
    Threshold("duplicate_line_share", None, 0.5),
)


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in windows of ``window`` words that occur at least twice in the text."""
    hashes = F.when(
        F.size(words) >= window,
        F.transform(F.sequence(F.lit(1), F.size(words) - (window - 1)), lambda at: F.xxhash64(F.slice(words, at, window))),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(windows: Column) -> Column:
        by_hash = F.sort_array(F.transform(windows, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))

        def starts(ranked: Column) -> Column:
            same = lambda one, other: F.coalesce(F.get(ranked, other)["h"] == one["h"], F.lit(False))
            twice = F.filter(ranked, lambda one, i: same(one, i - 1) | same(one, i + 1))
            return F.sort_array(F.transform(twice, lambda one: one["at"]))

        def total(at: Column) -> Column:
            # Each window adds its words up to the start of the next one, so overlaps count once.
            added = F.transform(at, lambda here, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - here, F.lit(window))))
            return F.aggregate(added, F.lit(0).cast("bigint"), lambda so_far, n: so_far + n)

        return let(let(by_hash, starts), total)

    none = F.lit(0).cast("bigint")
    return let(hashes, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), none).otherwise(covered(w)))


def _characters(text: Column, kept_out: str) -> Column:
    return F.length(text) - F.length(F.translate(text, kept_out, ""))


def quality(text: Column, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """A struct of the measures of ``text``, ``base_failed`` (length or repetition) and ``kept``."""
    text = F.coalesce(text, F.lit(""))
    stop_words = [form for w in dict.fromkeys(STOP_WORDS) for form in (w, w.capitalize())]
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "")

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.size(F.filter(words, lambda w: w.isin(stop_words))).cast("bigint").alias("n_stop_words"),
            repeated_words(words).alias("n_repeat_words"),
        )

    def of_lines(rows: Column) -> Column:
        return F.struct(
            F.size(rows).cast("bigint").alias("n_lines"),
            (F.size(rows) - F.size(F.array_distinct(rows))).cast("bigint").alias("n_dup_lines"),
        )

    counts = F.struct(
        let(words_of(text), of_words).alias("w"),
        let(lines, of_lines).alias("l"),
        (F.length(text) - _characters(text, SPACES)).cast("bigint").alias("word_chars"),
        _characters(text, SYMBOLS).cast("bigint").alias("n_symbols"),
    )

    def verdict(c: Column) -> Column:
        n_words, repeated = c["w"]["n_words"], c["w"]["n_repeat_words"]
        per_word = lambda n: n / F.greatest(n_words, F.lit(1))
        measures = {
            "mean_word_chars": per_word(c["word_chars"]),
            "symbols_per_word": per_word(c["n_symbols"]),
            "stop_word_share": per_word(c["w"]["n_stop_words"]),
            "duplicate_line_share": c["l"]["n_dup_lines"] / F.greatest(c["l"]["n_lines"], F.lit(1)),
        }
        failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
        within = F.lit(True)
        for rule in thresholds:
            if rule.least is not None:
                within &= measures[rule.measure] >= rule.least
            if rule.most is not None:
                within &= measures[rule.measure] <= rule.most
        return F.struct(
            n_words.alias("n_words"),
            c["word_chars"].alias("word_chars"),
            c["n_symbols"].alias("n_symbols"),
            c["l"]["n_dup_lines"].alias("n_dup_lines"),
            repeated.alias("n_repeat_words"),
            failed.alias("base_failed"),
            (~failed & within).alias("kept"),
            *(measure.alias(name) for name, measure in measures.items()),
        )

    return let(counts, verdict)


def quality_report(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """One row per document: ``doc_id``, its measures and the verdict.  Other columns of ``docs`` are ignored."""
    return docs.select("doc_id", F.inline(F.array(quality(F.col("text"), thresholds))))


def keep_good(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns."""
    return docs.filter(quality(docs["text"], thresholds)["kept"])
