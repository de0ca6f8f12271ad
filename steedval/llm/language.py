"""Language identification with a small bidirectional gated recurrent network over bytes.

The network reads a word's UTF-8 bytes forwards and backwards and gives every position a probability per language; a
document's probabilities are the means over all its positions.  Equal words get equal results, so each distinct word
of a batch is read once.  Training is plain numpy: backpropagation through time on words of labelled documents.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steedval.llm.samples import drawn_per_label, texts_per_label
from steedval.session import new_run_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # Python workers need no installed package

#: Labelled documents whose words are used for training, about, and words taken from them; chosen by hashes per language.
TRAINING_ROWS = 4_000
TRAINING_WORDS = 60_000
HIDDEN = 16
#: Longer words are read in parts of this many bytes.
LONGEST = 24
BATCH, STEPS, RATE = 512, 700, 0.01
#: Distinct words read at once.
READ = 16_384
UNKNOWN = "und"


class Network(NamedTuple):
    """Languages and weights: per direction the input table, recurrent matrix and bias, then the output layer."""

    languages: tuple[str, ...]
    weights: list[np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _gates(x: np.ndarray, inside: np.ndarray, weights: list[np.ndarray], backwards: bool, trace: list | None = None) -> np.ndarray:
    """Hidden states ``(place, row, unit)`` of one direction over bytes ``x (row, place)``, longest rows first; zero behind a row's end."""
    table, recurrent, bias = weights
    units = len(recurrent)
    state, states = np.zeros((len(x), units), table.dtype), np.zeros((x.shape[1], len(x), units), table.dtype)
    reached = inside.sum(axis=0)  # rows that are long enough for each place
    for t in reversed(range(x.shape[1])) if backwards else range(x.shape[1]):
        n = reached[t]
        before = state[:n].copy()
        given, own = table[x[:n, t]] + bias, before @ recurrent
        update, reset = np.split(_sigmoid(given[:, : 2 * units] + own[:, : 2 * units]), 2, axis=1)
        new = np.tanh(given[:, 2 * units :] + reset * own[:, 2 * units :])
        state[:n] = states[t, :n] = new + update * (before - new)
        if trace is not None:
            trace.append((t, before, update, reset, new, own[:, 2 * units :]))
    return states


def _probabilities(states: np.ndarray, out: np.ndarray, bias: np.ndarray) -> np.ndarray:
    logits = states @ out + bias
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def _gradients(x: np.ndarray, inside: np.ndarray, truth: np.ndarray, weights: list[np.ndarray]) -> tuple[list[np.ndarray], float]:
    """Gradients of the mean cross-entropy over all positions of ``x``, longest rows first, by backpropagation through time, and that mean."""
    traces: tuple[list, list] = ([], [])
    states = np.concatenate([_gates(x, inside, weights[3 * d : 3 * d + 3], bool(d), traces[d]) for d in (0, 1)], axis=2)
    p = _probabilities(states, *weights[6:])
    mask = (inside.T[:, :, None] / inside.sum()).astype(states.dtype)
    loss = -float((np.log(p[:, np.arange(len(x)), truth] + 1e-9) * mask[:, :, 0]).sum())
    error = p.copy()
    error[:, np.arange(len(x)), truth] -= 1
    error *= mask
    found = [np.zeros_like(w) for w in weights]
    found[6] = np.tensordot(states, error, ((0, 1), (0, 1)))
    found[7] = error.sum(axis=(0, 1))
    from_output = error @ weights[6].T
    units = states.shape[2] // 2
    for d in (0, 1):
        _, recurrent, _ = weights[3 * d : 3 * d + 3]
        later = np.zeros((len(x), units), states.dtype)
        read, moved = [], []
        for t, before, update, reset, new, own in reversed(traces[d]):
            n = len(new)
            here = from_output[t, :n, d * units : (d + 1) * units] + later[:n]
            to_new = here * (1 - update) * (1 - new**2)
            to_update = here * (before - new) * update * (1 - update)
            to_reset = to_new * own * reset * (1 - reset)
            recurred = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
            read.append(x[:n, t])
            moved.append(np.concatenate([to_update, to_reset, to_new], axis=1))
            found[3 * d + 1] += before.T @ recurred
            later[:n] = here * update + recurred @ recurrent.T
        data, given = np.concatenate(read), np.concatenate(moved)
        order = np.argsort(data, kind="stable")
        seen, first = np.unique(data[order], return_index=True)
        found[3 * d][seen] = np.add.reduceat(given[order], first)
        found[3 * d + 2] = given.sum(axis=0)
    return found, loss


def train(words: list[bytes], truth: np.ndarray, languages: tuple[str, ...], steps: int = STEPS) -> Network:
    """Train on ``words``, or parts of long ones, of known languages; languages are drawn equally often.  The result is always the same."""
    rng = np.random.default_rng(0)
    width = 3 * HIDDEN
    shapes = [(256, width), (HIDDEN, width), (width,)] * 2 + [(2 * HIDDEN, len(languages)), (len(languages),)]
    weights = [(rng.normal(scale=0.3, size=s) if len(s) > 1 else np.zeros(s)).astype(np.float32) for s in shapes]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    rows = [np.flatnonzero(truth == k) for k in range(len(languages))]
    sizes = np.array([len(w) for w in words])
    for step in range(1, steps + 1):
        drawn = np.concatenate([rng.choice(r, BATCH // len(languages) + 1) for r in rows])
        drawn = drawn[np.argsort(-sizes[drawn], kind="stable")]
        x, inside = _padded([words[i] for i in drawn])
        slopes, _ = _gradients(x, inside, truth[drawn], weights)
        rate = RATE * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(weights, slopes, mean, square):  # Adam
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return Network(languages, weights)


def _padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(w) for w in words])
    width = int(sizes.max(initial=1))
    x = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
    return x, np.arange(width) < sizes[:, None]


def read_words(words: pa.Array, network: Network) -> np.ndarray:
    """Per word, the sums over its positions of each language's probability."""
    data = np.frombuffer(b"".join(words.cast(pa.binary()).to_pylist()) + bytes(LONGEST), np.uint8)
    sizes = pc.binary_length(words).to_numpy().astype(np.int64)
    parts = -(-sizes // LONGEST)
    word = np.repeat(np.arange(len(words)), parts)
    part = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
    start = (np.cumsum(sizes) - sizes)[word] + LONGEST * part
    length = np.minimum(LONGEST, sizes[word] - LONGEST * part)
    order = np.argsort(-length, kind="stable")  # words of like length are read together
    sums = np.zeros((len(words), len(network.languages)))
    for at in range(0, len(order), READ):
        some = order[at : at + READ]
        places = np.arange(length[some].max())
        x, inside = data[start[some, None] + places], places < length[some, None]
        states = np.concatenate([_gates(x, inside, network.weights[3 * d : 3 * d + 3], bool(d)) for d in (0, 1)], axis=2)
        np.add.at(sums, word[some], np.einsum("trk,rt->rk", _probabilities(states, *network.weights[6:]), inside))
    return sums


def letters(texts: pa.Array) -> pa.ListArray:
    """The lower-cased words of each text, letters only."""
    plain = pc.utf8_lower(pc.fill_null(texts.cast(pa.string()), ""))
    return pc.split_pattern(pc.replace_substring_regex(plain, r"[^\p{L}\p{M}]+", " "), " ")


def predict(docs: DataFrame, network: Network | None) -> DataFrame:
    """Rows ``(doc_id, lang_pred, score)``; ``und`` with score zero where a text is null or has no letter."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            words = letters(batch.column(1))
            coded = words.flatten().dictionary_encode()
            sums = np.add.reduceat(read_words(coded.dictionary, network)[coded.indices.to_numpy()], words.offsets.to_numpy()[:-1] - words.offsets[0].as_py())
            lettered = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            sums *= lettered[:, None]  # marks alone, as in emoji, are no words
            total = sums.sum(axis=1)
            best = pa.array(network.languages).take(pa.array(sums.argmax(axis=1)))
            lang = pc.if_else(pa.array(total > 0), best, UNKNOWN)
            yield pa.RecordBatch.from_arrays([batch.column(0), lang, pa.array(sums.max(axis=1) / np.maximum(total, 1e-9))], ["doc_id", "lang_pred", "score"])

    if network is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {ids}, lang_pred string, score double")


def fit(labelled: DataFrame) -> Network | None:
    """Train on ``labelled (text, lang)``; rows without text or language are left out.  None without any words.

    Every language gives an equal part of the training texts and words, or all it has, so rare ones are learned too.
    """
    known = labelled.filter("text is not null and lang is not null").select("text", "lang")
    folder = new_run_dir(labelled.sparkSession, "language-sample")
    texts_per_label(known, "lang", TRAINING_ROWS)[0].write.parquet(folder)
    spread = F.xxhash64("text", "place")
    parts = F.regexp_extract_all("text", F.lit(f"[^\\x20\\x09-\\x0D]{{1,{LONGEST}}}"), F.lit(0))  # a text without spaces has many, too
    sample = labelled.sparkSession.read.parquet(folder).select("text", "lang", F.posexplode(parts).alias("place", "word"))
    words = sample.select("lang", "word", spread.alias("spread"))
    sizes = {r["lang"]: r["count"] for r in words.groupBy("lang").count().collect()}
    drawn = drawn_per_label(words, "lang", F.col("spread"), sizes, TRAINING_WORDS).select("spread", "lang", "word")
    rows = drawn.toArrow().sort_by([(name, "ascending") for name in drawn.columns]).combine_chunks()
    whole = [(w.encode(), lang) for some, lang in zip(letters(pa.concat_arrays(rows["word"].chunks) if rows.num_rows else pa.array([], pa.string())).to_pylist(), rows["lang"].to_pylist()) for w in some if w]
    pairs = [(w[at : at + LONGEST], lang) for w, lang in whole for at in range(0, len(w), LONGEST)]
    if not pairs:
        return None
    languages = tuple(sorted({lang for _, lang in pairs}))
    return train([w for w, _ in pairs], np.array([languages.index(lang) for _, lang in pairs]), languages)
