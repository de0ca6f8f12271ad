"""Web pages as WARC archives: written with segments, chunked transfer framing and revisits, and read back.

Every record is a gzip member.  A page's HTTP response is framed in chunks; a response longer than a segment goes on in
continuation records.  A page whose payload another page already has only refers to that page's record.  Reading
streams the files, groups the segments of a record by the identifier of their origin, orders them by number, verifies
the total length and takes the payload out of its transfer framing.  Task attempts write files of their own, and only
those of successful attempts are listed.
"""

from __future__ import annotations

import gzip
import re
import sys
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from io import BufferedIOBase, BufferedReader
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steedval.llm import storage

for _module in (sys.modules[__name__], storage):  # Python workers need no installed package
    cloudpickle.register_pickle_by_value(_module)

#: Bytes of a record's block before it goes on in another record, of a chunk, and of a file before the next is begun.
SEGMENT = 1 << 20
CHUNK = 1 << 16
FILE = 1 << 30
#: Bytes of records that a reading task hands on at once.
BATCH = 4 << 20
#: Smaller payloads are stored with every page that has them.
LEAST_REVISITED = 100
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"
RECORD = "record_id string, origin string, number int, total bigint, type string, page_id string, uri string, digest string, refers_to string, http boolean, block binary"


def _record(block: bytes, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    head = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(head.encode() + block + END, 1)


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [payload[at : at + CHUNK] for at in range(0, len(payload), CHUNK)]
    return b"".join([b"%x\r\n%b\r\n" % (len(p), p) for p in parts]) + b"0" + END


def joined_chunks(body: bytes) -> bytes:
    """The payload inside chunked transfer framing; extensions of chunks and trailing fields are skipped."""
    at, parts = 0, []
    while True:
        line_end = body.index(b"\r\n", at)
        size = int(body[at:line_end].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line_end + 2
        if body[at + size : at + size + 2] != b"\r\n":
            raise ValueError("a chunk is not as long as it says")
        parts.append(body[at : at + size])
        at += size + 2


def response_records(page: dict, segment: int) -> Iterator[bytes]:
    """The WARC records of one page: a response in as many segments as it needs, or a revisit."""
    named = {
        "WARC-Record-ID": f"<{uuid.UUID(page['record']).urn}>",
        "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": page["url"] and re.sub(r"[\s\x00-\x1f\x7f]", lambda m: quote(m[0]), page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if page["refers_to"]:
        refers = {"WARC-Refers-To": f"<{uuid.UUID(page['refers_to']).urn}>", "WARC-Profile": PROFILE}
        yield _record(HTTP_HEAD + b"\r\n", {"WARC-Type": "revisit", **named, **refers})
        return
    block = HTTP_HEAD + b"Transfer-Encoding: chunked" + END + chunked(page["payload"])
    parts = [block[at : at + segment] for at in range(0, len(block), segment)]
    yield _record(parts[0], {"WARC-Type": "response", **named, "WARC-Segment-Number": 1 if len(parts) > 1 else None})
    for number, part in enumerate(parts[1:], 2):
        own = {"WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Segment-Origin-ID": named["WARC-Record-ID"], "WARC-Segment-Number": number}
        total = {"WARC-Segment-Total-Length": len(block) if number == len(parts) else None}
        yield _record(part, {"WARC-Type": "continuation", "WARC-Date": named["WARC-Date"], "WARC-Target-URI": named["WARC-Target-URI"], **own, **total})


def write_archives(pages: DataFrame, folder: str, segment: int = SEGMENT) -> DataFrame:
    """Write ``pages (page_id, url, html)`` as WARC files under ``folder``; returns their list, one ``path`` per row.

    Null html counts as empty.  Of pages with equal payloads of at least 100 bytes, the one with the smallest
    ``page_id`` is stored and the others refer to it.  Exact repeats of a row give the same record again.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    given = pages.select("page_id", "url", payload.cast("binary").alias("payload"), F.sha2(payload, 256).alias("digest"))
    long = given.filter(F.octet_length("payload") >= LEAST_REVISITED).select("page_id", "digest")
    firsts = long.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages")).filter("pages > 1")
    revisits = long.join(firsts, "digest").filter("page_id > first_id").select("page_id", "digest", "first_id").distinct()
    name = lambda page: F.md5(F.concat_ws(":", F.col(page).cast("string"), "digest"))
    rows = given.join(revisits, ["page_id", "digest"], "left").select(
        F.col("page_id").cast("string"), "url", "digest", "payload", name("page_id").alias("record"), F.when(F.col("first_id").isNotNull(), name("first_id")).alias("refers_to")
    )
    uri = storage.shared_folder(spark, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = storage.opened_shared(uri)
        paths, out = [], None
        for batch in batches:
            for row in range(batch.num_rows):
                if out is None or out.tell() > FILE:
                    if out is not None:
                        out.close()
                    file = f"{uuid.uuid4().hex}.warc.gz"
                    paths.append(f"{uri}/{file}")
                    out = store.open_output_stream(f"{root}/{file}", compression=None)
                    out.write(_record(b"format: WARC File Format 1.1\r\n", {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "Content-Type": "application/warc-fields"}))
                for record in response_records(batch.slice(row, 1).to_pylist()[0], segment):
                    out.write(record)
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    files = rows.mapInArrow(write, "path string").collect()  # one row per file
    return spark.createDataFrame(files, "path string")


def stored_records(stream: BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields, with names in lower case, and the block of every record in ``stream``."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        fields, name = {}, ""
        while (line := stream.readline()).strip():
            if line[:1] in b" \t":  # goes on from the line before
                fields[name] += " " + line.decode("utf-8", "replace").strip()
            else:
                name, _, value = line.decode("utf-8", "replace").partition(":")
                name = name.strip().lower()
                fields[name] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError("the last record is cut off")
        yield fields, block


def _payload(parts: list[dict], http: bool) -> bytes | None:
    """What the segments ``parts`` of a record hold, in order; None if one is missing or their length isn't as stated."""
    block = b"".join(p["block"] for p in parts)
    total = parts[-1]["total"]
    if [p["number"] for p in parts] != list(range(1, len(parts) + 1)) or (total is None and len(parts) > 1) or total not in (None, len(block)):
        return None
    if not http:
        return block
    head, _, body = block.partition(END)
    framed = re.search(rb"^transfer-encoding:.*\bchunked\s*$", head, re.IGNORECASE | re.MULTILINE)
    return joined_chunks(body) if framed else body


def read_archives(files: DataFrame) -> DataFrame:
    """The pages in WARC ``files (path)``: ``record_id, type, page_id, uri, digest, refers_to, payload``.

    Responses, resources and revisits are read, whole or in segments that may lie in different files.  ``payload`` is
    null where segments are missing or do not have the stated length; that of a revisit is empty.  ``page_id`` is
    null in archives of other writers.  The same record stored twice in segments is read once.
    """

    def read(segmented: bool) -> DataFrame:
        def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            schema = pa.schema(
                [(n, {"int": pa.int32(), "bigint": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (f.split() for f in RECORD.split(", "))]
            )
            for path in (p for batch in batches for p in batch.column(0).to_pylist()):
                store, file = storage.opened(path)
                rows, held = [], 0
                with store.open_input_stream(file, compression=None) as raw, gzip.open(raw) if file.endswith(".gz") else BufferedReader(raw) as stream:
                    for fields, block in stored_records(stream):
                        if fields["warc-type"] not in ("response", "resource", "revisit", "continuation") or ("warc-segment-number" in fields) != segmented:
                            continue
                        record, total = fields["warc-record-id"], fields.get("warc-segment-total-length")
                        rows.append(
                            {
                                "record_id": record,
                                "origin": fields.get("warc-segment-origin-id", record),
                                "number": int(fields.get("warc-segment-number", 1)),
                                "total": total and int(total),
                                "type": fields["warc-type"],
                                "page_id": fields.get("page-id"),
                                "uri": fields.get("warc-target-uri"),
                                "digest": fields.get("warc-payload-digest"),
                                "refers_to": fields.get("warc-refers-to"),
                                "http": fields.get("content-type", "").startswith("application/http"),
                                "block": block,
                            }
                        )
                        held += len(block)
                        if held > BATCH:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

        return files.select("path").repartition(max(1, files.count())).mapInArrow(parsed, RECORD)

    about = ["type", "page_id", "uri", "digest", "refers_to", "http"]
    part = F.struct("number", "total", "block")
    whole = read(False).select("record_id", *about, F.array(part).alias("parts"))
    first = F.min_by(F.struct(*about), "number").alias("about")
    grouped = read(True).groupBy(F.col("origin").alias("record_id")).agg(first, F.sort_array(F.collect_set(part)).alias("parts"))
    records = whole.unionByName(grouped.select("record_id", "about.*", "parts"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_payload(parts.as_py(), http) for parts, http in zip(batch.column("parts"), batch.column("http").to_pylist())]
            kept = batch.select(["record_id", *about[:-1]])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found, pa.binary())], [*kept.schema.names, "payload"])

    return records.mapInArrow(decode, "record_id string, type string, page_id string, uri string, digest string, refers_to string, payload binary")
