"""Packing documents into training sequences of a fixed length with the sum-of-squares rule.

A document's token ids, closed by an end id, stay together unless they exceed a sequence; only longer ones are cut.
Each piece goes into the open sequence that leaves the smallest sum of squared counts of open sequences per free
length.  That keeps all free lengths rare, so later pieces find a sequence they fill exactly.
"""

from __future__ import annotations

import sys
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steedval.llm.tokens import Vocabulary, encode
from steedval.session import checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # Python workers need no installed package

END_ID = 0
#: Pieces packed together in one task; a group wastes well under one percent of its sequences.
GROUP = 32_768


def pieces(docs: DataFrame, vocabulary: Vocabulary, length: int) -> DataFrame:
    """Rows ``(doc_id, piece, start, length, ids_crc32)``: every document's ids, cut after each ``length`` ids.

    Null text counts as empty and gives one piece that holds only the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = encode(batch.column(1), vocabulary)
            ids, ends = encoded.values.to_numpy(), encoded.offsets.to_numpy()
            rows = []
            for doc in range(len(encoded)):
                own = np.append(ids[ends[doc] : ends[doc + 1]], END_ID).astype("<u4")
                for piece, start in enumerate(range(0, len(own), length)):
                    part = own[start : start + length]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part)))
            doc, *rest = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch.column(0).take(pa.array(doc)), *(pa.array(x) for x in rest)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {ids}, piece bigint, start bigint, length bigint, ids_crc32 bigint"
    return docs.select("doc_id", "text").mapInArrow(cut, schema).withColumn("piece", F.col("piece").cast("int"))


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, and its offset there, when pieces are placed in the given order."""
    free = np.zeros(capacity + 1, np.int64)  # open sequences by free length; full ones are not counted
    open_at: dict[int, list[int]] = defaultdict(list)
    sequence, offset, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        # Half of what the sum of squares gains when a sequence with free length size + g gets the piece, less one.
        gains = np.where(free[size:capacity] > 0, free[: capacity - size] - free[size:capacity], capacity * len(lengths))
        best = int(gains.argmin()) if len(gains) else 0
        if len(gains) and 2 * gains[best] + (2 if best else 1) <= 2 * free[capacity - size] + 1:
            gap = best + size
            free[gap] -= 1
            sequence[i] = open_at[gap].pop()
        else:
            gap, sequence[i], made = capacity, made, made + 1
        offset[i] = capacity - gap
        if gap > size:
            free[gap - size] += 1
            open_at[gap - size].append(int(sequence[i]))
    return sequence, offset


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``items (row, doc_id, piece, length, ...)``, lengths from 1 to ``capacity``.

    Items are dealt to groups of bounded size by a hash of their ``row``, so no document, source or number of copies can
    crowd one task.  Within a group the longest come first.
    """
    groups = -(-items.count() // GROUP) or 1

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        sequence, rows["offset"] = place(rows["length"].to_numpy(), capacity)
        rows["sequence_id"] = sequence * groups + int(key[0])
        return rows.drop(columns="dealt")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema) + ", offset bigint, sequence_id bigint"
    return items.withColumn("dealt", F.pmod(F.xxhash64("row"), F.lit(groups))).groupBy("dealt").applyInPandas(packed, schema)


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, length: int = 2048) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    checkpoint_dir(docs.sparkSession)
    rows = pieces(docs, vocabulary, length).withColumn("row", F.monotonically_increasing_id())  # copies of a document differ in it
    return pack(rows.checkpoint(), length).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
