"""Toxicity scores from a linear classifier over character n-grams, scaled by naive Bayes log-count ratios.

Every text is a set of hashed n-grams of its lower-cased bytes.  An n-gram's feature is the log ratio of how often it
occurs in toxic and in other labelled documents; only n-grams whose shares differ clearly take part.  A logistic
regression weighs the features.  Training uses a bounded sample of labelled rows; scoring reads every whole text.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steedval.llm.samples import drawn_per_label
from steedval.session import new_run_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # Python workers need no installed package

#: Labelled rows that the classifier is fitted on, about: an equal part for each label, chosen by a hash of their id.
TRAINING_ROWS = 20_000
ORDERS = (4, 5, 6)
BITS = 18
#: Standard errors by which an n-gram's shares must differ for it to take part.
DIFFERENCE = 4.5
#: Gradient steps of the regression at most, the slope at which it is done, and its squared penalty on weights.
STEPS, CLOSE = 200, 1e-5
PENALTY = 1e-4
#: Bytes hashed at once, to bound the memory of very long texts.
PART = 1 << 20


def ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Hashes of all n-grams of ``text``, in parts; white space counts as one kind of character."""
    data = np.frombuffer(b" " + text.lower().translate(SPACED) + b" " + bytes(8), np.uint8)
    for at in range(0, len(data) - 8, PART):
        part = data[at : at + PART + 8]
        windows = np.ndarray(len(part) - 7, "<u8", part, strides=(1,))  # eight bytes from every place on
        for n in ORDERS:
            here = windows[: max(0, len(data) - 8 - at - n + 1)] & np.uint64((1 << 8 * n) - 1)
            yield (here + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)


SPACED = bytes(32 if i in (9, 10, 11, 12, 13) else i for i in range(256))


def document_counts(labelled: DataFrame) -> np.ndarray:
    """Of how many toxic (row 1) and other (row 0) documents of ``labelled (text, toxic)`` each n-gram is part."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = np.zeros((2, 1 << BITS), np.int64), np.zeros(1 << BITS, bool)
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                for found in ngrams(text.as_py() or b""):
                    seen[found] = True
                counts[toxic] += seen
                seen[:] = False
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], ["ngram", "other", "toxic"])

    rows = labelled.select(F.col("text").cast("binary"), F.col("toxic").cast("int")).mapInArrow(counted, "ngram bigint, other bigint, toxic bigint")
    sums = rows.groupBy("ngram").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    found = sums.toArrow()  # at most 2 ** BITS rows
    counts = np.zeros((2, 1 << BITS))
    counts[:, found["ngram"].to_numpy()] = found["other"].to_numpy(), found["toxic"].to_numpy()
    return counts


def _sums(numbers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of successive parts of ``numbers``, each with its size."""
    filled, found = sizes > 0, np.zeros(len(sizes))
    if filled.any():
        found[filled] = np.add.reduceat(numbers, (np.cumsum(sizes) - sizes)[filled], dtype=np.float64)
    return found


def fit(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Weights per n-gram and the bias, from ``labelled (text, toxic)``.

    With one kind of label only, every text gets the smoothed share of toxic rows.
    """
    totals = {bool(r["toxic"]): r["count"] for r in labelled.groupBy("toxic").count().collect()}
    size = np.array([totals.get(False, 0), totals.get(True, 0)], float)
    weights, bias = np.zeros(1 << BITS, np.float32), float(np.log((size[1] + 1) / (size[0] + 1)))
    if not size.all():
        return weights, bias
    counts = document_counts(labelled)
    share = (counts + 1) / (size[:, None] + 2)
    ratio = np.log(share[1] / share[0])
    pooled = counts.sum(axis=0) / size.sum()
    strength = np.abs(share[1] - share[0]) / np.sqrt((pooled * (1 - pooled) + 1 / size.sum()) * (1 / size).sum())
    chosen = np.flatnonzero(strength >= DIFFERENCE)
    if not len(chosen):
        return weights, bias

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << BITS, -1, np.int32)
        place[chosen] = np.arange(len(chosen))
        for batch in batches:
            found = []
            for text in batch.column(0):
                at = np.concatenate([place[x] for x in ngrams(text.as_py() or b"")])
                found.append(np.unique(at[at >= 0]))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.int32()))], ["toxic", "features"])

    rows = labelled.select(F.col("text").cast("binary"), F.col("toxic").cast("int")).mapInArrow(present, "toxic int, features array<int>").toArrow()
    lists = rows["features"].combine_chunks()
    feature, truth, values = lists.flatten().to_numpy(), rows["toxic"].to_numpy(), ratio[chosen]
    sizes = np.diff(lists.offsets.to_numpy())
    doc = np.repeat(np.arange(len(rows), dtype=np.int32), sizes)
    by_feature = doc[np.argsort(feature, kind="stable")]
    uses = np.bincount(feature, minlength=len(chosen))
    times = lambda w: _sums((w * values).astype(np.float32)[feature], sizes)
    back = lambda e: _sums(e.astype(np.float32)[by_feature], uses) * values
    direction, curve = np.ones(len(chosen)), 0.0
    for _ in range(20):  # power iterations: the steepest curve of the loss sets the step size
        direction = back(times(direction)) / len(rows)
        curve = float(np.linalg.norm(direction))
        direction /= curve
    rate = 1 / (0.25 * (curve + 1))
    slopes, speed, bias_speed = np.zeros(len(chosen)), np.zeros(len(chosen)), 0.0
    for _ in range(STEPS):  # gradient steps with momentum
        p = 1 / (1 + np.exp(-np.clip(times(slopes) + bias, -30, 30)))
        error = (p - truth) / len(rows)
        slope = back(error) + PENALTY * slopes
        if max(np.abs(slope).max(), abs(error.sum())) < CLOSE:
            break
        speed = 0.95 * speed - rate * slope
        bias_speed = 0.95 * bias_speed - rate * error.sum()
        slopes, bias = slopes + speed, bias + bias_speed
    weights[chosen] = slopes * values
    return weights, float(bias)


def score(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """Rows ``(doc_id, score)``, the probability that each text of ``docs`` is toxic; null text counts as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = weights != 0
        for batch in batches:
            odds = np.full(batch.num_rows, bias)
            for i, text in enumerate(batch.column(1)):
                hits = [x[used[x]] for x in ngrams(text.as_py() or b"")]
                odds[i] += weights[np.unique(np.concatenate(hits))].sum(dtype=float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))], ["doc_id", "score"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(scored, f"doc_id {ids}, score double")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all ``docs (doc_id, text)`` after training on those that ``labels (doc_id, toxic)`` names.

    Labels are sampled down to a bound, so they are small enough to broadcast and texts are not shuffled.
    """
    known = labels.filter("toxic is not null").select("doc_id", F.when(F.col("toxic") != 0, "toxic").otherwise("other").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    sample = drawn_per_label(known, "label", F.xxhash64("doc_id"), sizes, TRAINING_ROWS) if sizes else known
    folder = new_run_dir(docs.sparkSession, "toxicity-sample")
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", (F.col("label") == "toxic").alias("toxic"))
    labelled.write.parquet(folder)
    weights, bias = fit(docs.sparkSession.read.parquet(folder))
    # A label that gave a larger part of its rows seems more common than it is.
    drawn = {label: min(1.0, TRAINING_ROWS / len(sizes) / n) for label, n in sizes.items()}
    return score(docs, weights, bias + float(np.log(drawn.get("other", 1.0) / drawn.get("toxic", 1.0))))
