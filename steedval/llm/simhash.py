"""SimHash near-duplicates: fingerprints of word shingles, linked when few bits differ.

Every pair of fingerprints within the radius is found.  Distinct fingerprints are grouped into cells by the
population counts of their four 16-bit words.  Two fingerprints differ in at least as many bits as those counts
differ in total, so only cells within the radius of each other are compared, tile by tile, with exclusive-or and bit
counts.  Copies share one fingerprint and are never expanded into pairs.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steedval.llm import components
from steedval.llm.components import spanning_links
from steedval.operators.components import linked_components
from steedval.session import checkpoint_dir

for _module in (sys.modules[__name__], components):  # Python workers need no installed package
    cloudpickle.register_pickle_by_value(_module)

SEED = 42
#: Fingerprints in one tile; a tile pair compares at most the square of it.
TILE = 4096
#: Rows of a tile compared at once, to bound memory.
STRIPE = 128
PARTS = 4
PART_BITS = 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of UTF-8 ``text``: a bit is set if it is set in over half of the shingles' XXH64 values.

    ASCII letters are lower-cased; shingles are counted as often as they occur.  A text with fewer words than a
    shingle is hashed as a whole, one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(line, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = list(zip(starts[: len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1 :].tolist()))
    votes = np.zeros(64, np.int64)
    for at in range(0, len(spans), 65536):  # bounds the memory of very long texts
        hashes = np.array([digest(line[a:b], SEED) for a, b in spans[at : at + 65536]], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Rows ``(doc_id, fingerprint)``, the fingerprint as a signed 64-bit number; null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(hashed, f"doc_id {ids}, fingerprint bigint")


def tile_links(left: np.ndarray, right: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links between two tiles of fingerprints that keep the groups which all pairs within ``max_bits`` form."""

    def near() -> Iterator[tuple[int, np.ndarray]]:
        for at in range(0, len(left), STRIPE):
            close = np.bitwise_count(left[at : at + STRIPE, None] ^ right[None, :]) <= max_bits
            for row in np.flatnonzero(close.any(axis=1)):
                yield at + int(row), len(left) + np.flatnonzero(close[row])

    return [(int(left[a]), int(right[b - len(left)])) for a, b in spanning_links(len(left) + len(right), near())]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join the distinct values of ``prints (fingerprint)`` lying within ``max_bits`` bits."""
    base = PART_BITS + 1
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", PART_BITS * i).bitwiseAND((1 << PART_BITS) - 1)) for i in range(PARTS)]
    celled = prints.select("fingerprint", *(c.alias(f"c{i}") for i, c in enumerate(counts)))
    cells = [f"c{i}" for i in range(PARTS)]
    # At most 17 ** 4 cells exist, so their sizes can be broadcast.
    sizes = celled.groupBy(cells).agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    tiles = (
        celled.join(F.broadcast(sizes), cells)
        .groupBy(*cells, F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).alias("tile"))
        .agg(F.collect_list("fingerprint").alias("own"))
        .checkpoint()
    )
    # Of two neighbouring cells one visits the other: the steps are those that start with a positive number, and zero.
    steps = [s for s in itertools.product(range(-max_bits, max_bits + 1), repeat=PARTS) if sum(map(abs, s)) <= max_bits and next((x for x in s if x), 1) > 0]
    step = F.explode(F.array([F.struct(*(F.lit(x).alias(f"s{i}") for i, x in enumerate(s))) for s in steps]))
    visits = (
        tiles.select(*cells, F.col("tile").alias("from_tile"), F.col("own").alias("guests"), step.alias("step"))
        .select(
            *((F.col(f"c{i}") + F.col(f"step.s{i}")).alias(f"c{i}") for i in range(PARTS)),
            "from_tile",
            "guests",
            (F.greatest(*(F.abs(f"step.s{i}") for i in range(PARTS))) == 0).alias("home"),
        )
        .filter(" and ".join(f"c{i} between 0 and {base - 1}" for i in range(PARTS)))
    )
    pairs = visits.join(tiles, cells).filter("not home or from_tile <= tile").select("guests", "own")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for guests, own in zip(batch.column(0), batch.column(1)):
                left, right = (x.values.to_numpy(zero_copy_only=False).view(np.uint64) for x in (guests, own))
                found += tile_links(left, right, max_bits)
            both = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    return pairs.mapInArrow(compared, "a bigint, b bigint").filter("a != b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of at most ``max_bits`` bits.  Null
    and blank texts share the fingerprint zero, so they form one group.
    """
    checkpoint_dir(docs.sparkSession)
    hashed = fingerprints(docs, shingle_words).checkpoint()
    distinct = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = linked_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    ids = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(ids, "component").select("fingerprint", "component_id")
    return hashed.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_representatives(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` that come first in their group of near-duplicates, with all their columns."""
    repeats = near_duplicates(docs, shingle_words, max_bits).filter("doc_id > component_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti")
