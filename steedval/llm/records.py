"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A record file holds one frame per document, in ascending order of ``doc_id`` over all files:

    length of the data (8 bytes) | masked CRC-32C of the length (4) | data | masked CRC-32C of the data (4)

The data are the document's ids, little-endian, two bytes each if the vocabulary allows, else four.  Beside each file
lies an index of ``(doc_id, offset of the frame, number of ids)`` as 8-byte integers.  Frames equal those of the common
record format of training frameworks.  Every task attempt writes its own file, and only files of successful attempts
are listed, so lost executors and repeated tasks leave the result whole.
"""

from __future__ import annotations

import struct
import sys
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steedval.llm import storage
from steedval.llm.tokens import Vocabulary, encode, largest_id

for _module in (sys.modules[__name__], storage):  # Python workers need no installed package
    cloudpickle.register_pickle_by_value(_module)

END_ID = 0
#: Stands for a missing doc_id in the index.
NO_ID = -(2**63)
#: Bytes that are checked together, and bytes of a file that are read at once.
BLOCK = 256
CHUNK = 8 << 20
SHARDS = "path string, first_id bigint, docs bigint, tokens bigint, width int"


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0x82F63B78), table >> 1)  # CRC-32C, reflected
    return table


TABLE = _crc_table()
#: The same for two bytes at once.
PAIRS = TABLE[TABLE[np.arange(65536) & 255] & 255 ^ np.arange(65536) >> 8] ^ TABLE[np.arange(65536) & 255] >> 8


def _skip_tables() -> np.ndarray:
    """What ``BLOCK`` zero bytes make of each byte of a checksum state."""
    state = (np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], np.uint32)).astype(np.uint32)
    for _ in range(BLOCK):
        state = TABLE[state & 255] ^ (state >> 8)
    return state


SKIP = _skip_tables()


def masked_crcs(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of each part of the bytes ``data``; part i stops at ``ends[i]`` and has at least four bytes.

    Parts are padded in front to whole blocks, which changes nothing once the first four bytes carry the initial
    state.  All blocks are then folded side by side, and joined per part.
    """
    starts = np.append(0, ends[:-1])
    blocks = -(-(ends - starts) // BLOCK)
    last = np.cumsum(blocks)
    padded = np.zeros(int(blocks.sum()) * BLOCK, np.uint8)
    heads = last * BLOCK - (ends - starts)
    for start, end, head in zip(starts.tolist(), ends.tolist(), heads.tolist()):
        padded[head : head + end - start] = data[start:end]
    padded[heads[:, None] + np.arange(4)] ^= 255
    state = np.zeros(len(padded) // BLOCK, np.uint32)
    for column in np.ascontiguousarray(padded.view("<u2").reshape(-1, BLOCK // 2).T):
        state = PAIRS[(state ^ column) & 0xFFFF] ^ (state >> 16)
    crc = np.zeros(len(ends), np.uint32)
    for at in range(int(blocks.max(initial=0))):
        longer = np.flatnonzero(blocks > at)
        old = crc[longer]
        moved = SKIP[0][old & 255] ^ SKIP[1][old >> 8 & 255] ^ SKIP[2][old >> 16 & 255] ^ SKIP[3][old >> 24]
        crc[longer] = moved ^ state[(last - blocks)[longer] + at]
    crc = ~crc
    return (crc >> 15 | crc << 17) + np.uint32(0xA282EAD8)


def _frames(data: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Frames of the records whose bytes stop at ``ends``, and the size of each frame."""
    sizes = np.diff(ends, prepend=0)
    head = masked_crcs(sizes.astype("<u8").view(np.uint8), np.arange(1, len(ends) + 1) * 8).tolist()
    raw, at, out = data.tobytes(), 0, []
    for size, of_length, of_data in zip(sizes.tolist(), head, _body_crcs(data, ends)):
        out.append(struct.pack("<QI", size, of_length) + raw[at : at + size] + struct.pack("<I", of_data))
        at += size
    return b"".join(out), sizes + 16


def _short_crc(data: bytes) -> int:
    state = 0xFFFFFFFF
    for byte in data:
        state = int(TABLE[(state ^ byte) & 255]) ^ state >> 8
    state ^= 0xFFFFFFFF
    return ((state >> 15 | state << 17) + 0xA282EAD8) & 0xFFFFFFFF


def _body_crcs(data: np.ndarray, ends: np.ndarray) -> list[int]:
    sizes = np.diff(ends, prepend=0)
    long = sizes >= 4  # a record of one two-byte id is too short for the side-by-side way
    if long.all():
        return masked_crcs(data, ends).tolist()
    kept = np.repeat(long, sizes)
    crcs = np.empty(len(ends), np.uint32)
    crcs[long] = masked_crcs(data[kept], np.cumsum(sizes[long]))
    for i in np.flatnonzero(~long):
        crcs[i] = _short_crc(data[ends[i] - sizes[i] : ends[i]].tobytes())
    return crcs.tolist()


def write_records(docs: DataFrame, vocabulary: Vocabulary, folder: str) -> DataFrame:
    """Write the ids of ``docs (doc_id, text)``, each closed by an end id, to ``folder``; returns the list of files.

    ``folder`` must be reachable by every executor.  The list has one row per file, in reading order:
    ``path, first_id, docs, tokens, width``.  Null text counts as empty.
    """
    spark = docs.sparkSession
    uri, width = storage.shared_folder(spark, folder), 2 if largest_id(vocabulary) < 1 << 16 else 4
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encode(batch.column(1), vocabulary)
            ends = ids.offsets.to_numpy()[1:].astype(np.int64)
            values = np.insert(ids.values.to_numpy().astype(f"<u{width}"), ends, END_ID)
            offsets = np.append(0, ends + np.arange(1, len(ends) + 1)) * width
            data = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)])
            yield pa.RecordBatch.from_arrays([batch.column(0), data], ["doc_id", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = storage.opened_shared(uri)
        name = f"{root}/{uuid.uuid4().hex}"
        index, at, tokens, out = [], 0, 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                out = store.open_output_stream(f"{name}.records")
            _, offsets, values = batch.column(1).buffers()
            ends = np.frombuffer(offsets, np.int32, batch.num_rows + 1, 4 * batch.column(1).offset).astype(np.int64)
            data = np.frombuffer(values, np.uint8)[ends[0] : ends[-1]]
            ends = ends[1:] - ends[0]
            frames, sizes = _frames(data, ends)
            out.write(frames)
            starts = at + np.cumsum(sizes) - sizes
            index.append(np.stack([batch.column(0).fill_null(NO_ID).to_numpy(), starts, np.diff(ends, prepend=0) // width], axis=1))
            at, tokens = at + len(frames), tokens + len(data) // width
        if out is None:
            return
        out.close()
        rows = np.concatenate(index).astype("<i8")
        with store.open_output_stream(f"{name}.index") as places:
            places.write(rows.tobytes())
        made = {"path": f"{uri}/{name.rsplit('/', 1)[1]}", "first_id": int(rows[0, 0]), "docs": len(rows), "tokens": tokens, "width": width}
        yield pa.RecordBatch.from_pylist([made], pa.schema([("path", pa.string()), ("first_id", pa.int64()), ("docs", pa.int64()), ("tokens", pa.int64()), ("width", pa.int32())]))

    # Ids are encoded where the texts are read, then dealt to files by ranges of doc_id.
    fractions = [i / parts for i in range(1, parts)] or [0.5]
    bounds = docs.select(F.percentile_approx("doc_id", fractions, max(10_000, 100 * parts))).first()[0] or []
    above = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col("doc_id"))) if bounds else F.lit(0)
    ids = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(coded, "doc_id bigint, ids binary")
    ordered = ids.repartitionById(parts, F.coalesce(above, F.lit(0))).sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(write, SHARDS).collect()  # a row per file of many megabytes
    return spark.createDataFrame(sorted(files, key=lambda f: (f["first_id"], f["path"])), SHARDS)


def read_records(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Read record files by their index and check every frame.

    Returns one row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (checksum of the ids as little-endian 32-bit integers).
    """
    rows, start = [], 0
    for f in files.collect():
        rows.append((f["path"], start, f["width"]))
        start += f["tokens"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = storage.opened(row["path"])
                with store.open_input_stream(f"{path}.index") as places:
                    index = np.frombuffer(places.read(), "<i8").reshape(-1, 3)
                starts = row["start"] + np.cumsum(index[:, 2]) - index[:, 2]
                with store.open_input_file(f"{path}.records") as records:
                    first = 0
                    while first < len(index):
                        behind = np.searchsorted(index[:, 1], index[first, 1] + CHUNK)
                        upto = max(first + 1, int(behind))
                        end = index[upto, 1] if upto < len(index) else records.size()
                        chunk = records.read_at(int(end - index[first, 1]), int(index[first, 1]))
                        yield _checked(chunk, index[first:upto], starts[first:upto], row["width"])
                        first = upto

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    listed = spark.createDataFrame(rows, "path string, start bigint, width int")
    return listed.repartition(max(1, len(rows))).mapInArrow(read, schema)


def _checked(chunk: bytes, index: np.ndarray, starts: np.ndarray, width: int) -> pa.RecordBatch:
    """Digests of the frames in ``chunk``; a frame that is damaged raises an error."""
    parts, crcs = [], []
    for at, n in zip((index[:, 1] - index[0, 1]).tolist(), index[:, 2].tolist()):
        size, _ = struct.unpack_from("<QI", chunk, at)
        if size != n * width:
            raise ValueError(f"the frame at byte {at} holds {size} bytes, its index says {n * width}")
        parts.append(np.frombuffer(chunk, f"<u{width}", n, at + 12))
        crcs.append(struct.unpack_from("<I", chunk, at + 12 + size)[0])
    found = _body_crcs(np.concatenate(parts).view(np.uint8), np.cumsum(index[:, 2]) * width)
    if found != crcs:
        raise ValueError("a frame's checksum does not match its data")
    ids = pa.array(np.where(index[:, 0] == NO_ID, 0, index[:, 0]), mask=index[:, 0] == NO_ID)
    digests = pa.array([zlib.crc32(p.astype("<u4")) for p in parts], pa.int64())
    return pa.RecordBatch.from_arrays([ids, pa.array(starts), pa.array(index[:, 2]), digests], ["doc_id", "start", "n_tokens", "ids_crc32"])
