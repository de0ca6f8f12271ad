"""Token ids of whole texts, encoded once per distinct word of a batch.

Byte-pair encoders split text before they merge, and always split where white space follows a word.  So a batch is cut
there, each distinct piece is encoded once, and the ids are put together again.  The result equals encoding every text
as a whole.
"""

from __future__ import annotations

import itertools
import os
import sys
from array import array
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from tokenizers import Tokenizer

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # Python workers need no installed package


class Vocabulary(NamedTuple):
    """A tokenizer file, and whether its ids tell white space and ASCII case apart.

    A worker process keeps up to ``kept`` pieces with their ids, about 200 bytes each; more save time.
    """

    path: str
    exact_text: bool
    kept: int = 300_000


#: The longest piece that a worker process keeps with its ids.
KEPT_LENGTH = 24


def _kept(path: str) -> SimpleNamespace:
    """The tokenizer and the ids of pieces seen so far.

    This module's code is shipped with each task, so its own globals are new in each; an entry of ``sys.modules``
    lives as long as the worker process.
    """
    name = f"steedval kept tokens {path}"
    if name not in sys.modules:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        tokenizer = Tokenizer.from_file(path)
        controls = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        sys.modules[name] = SimpleNamespace(tokenizer=tokenizer, controls=controls, ids={})
    return sys.modules[name]


def largest_id(vocabulary: Vocabulary) -> int:
    """No token of ``vocabulary`` has a larger id."""
    return max(_kept(vocabulary.path).tokenizer.get_vocab(with_added_tokens=True).values(), default=0)


def _encoded(vocabulary: Vocabulary, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, and how many each text has."""
    kept = _kept(vocabulary.path)
    coded = list(map(kept.ids.get, texts))
    places = [i for i, ids in enumerate(coded) if ids is None]
    new = [texts[i] for i in places]
    fresh = {}
    for some in itertools.batched(new, 16384):  # what the encoder returns takes far more memory than the ids
        fresh |= zip(some, (array("I", e.ids).tobytes() for e in kept.tokenizer.encode_batch(some, add_special_tokens=False)))
    for i, t in zip(places, new):
        coded[i] = fresh[t]
    short = ((t, ids) for t, ids in fresh.items() if len(t) <= KEPT_LENGTH)
    kept.ids.update(itertools.islice(short, max(0, vocabulary.kept - len(kept.ids))))
    return np.frombuffer(b"".join(coded), "<u4"), np.fromiter(map(len, coded), np.int64, len(coded)) // 4


SPACE = r"\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}"
MARK = "\x01"


def _cut(texts: pa.Array) -> pa.ListArray:
    """``texts`` cut before each space or line feed that follows another character than white space."""
    if pc.any(pc.match_substring(texts, MARK)).as_py():  # rare: the texts of such a batch stay whole
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1), pa.int32()), texts)
    marked = pc.replace_substring(pc.replace_substring(texts, " ", MARK + " "), "\n", MARK + "\n")
    runs = pc.match_substring_regex(texts, rf"(?:^|[{SPACE}])[ \n]")
    careful = pc.replace_substring_regex(texts.filter(runs), rf"([^{SPACE}])([ \n])", rf"\1{MARK}\2")
    return pc.split_pattern(pc.replace_with_mask(marked, runs, careful), MARK)


def _lowered(texts: pa.Array, controls: list[str]) -> pa.ListArray:
    """``texts`` cut at white space, in lower case but where that could make a control string."""
    spaced = pc.replace_substring(texts, "\n", " ")
    lower = pc.ascii_lower(spaced)
    if not any(pc.any(pc.match_substring(lower, c)).as_py() for c in controls):
        return pc.split_pattern(lower, " ")
    pieces = pc.split_pattern(spaced, " ")
    flat = pieces.flatten()
    small = pc.ascii_lower(flat)
    for c in controls:
        small = pc.if_else(pc.match_substring(small, c), flat, small)
    return pa.ListArray.from_arrays(pieces.offsets, small)


def encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Token ids of each text; null counts as an empty text.  Control strings of the vocabulary give their own ids."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    pieces = _cut(texts) if vocabulary.exact_text else _lowered(texts, _kept(vocabulary.path).controls)
    coded = pieces.flatten().dictionary_encode()
    at = coded.indices.to_numpy()
    ids, sizes = _encoded(vocabulary, coded.dictionary.to_pylist())
    table = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(ids))
    ends = np.append(0, np.cumsum(sizes[at]))[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), table.take(coded.indices).flatten())
