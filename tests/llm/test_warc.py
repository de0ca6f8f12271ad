"""Web archives: exact round trips, and records as other writers lay them out.  All pages are made up for the test."""

import gzip
import random

import pytest

from steedval.llm.warc import chunked, joined_chunks, read_archives, write_archives
from steedval.session import new_run_dir


def pages_of(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, type string, payload int")


def test_pages_come_back_whole(spark):
    rng = random.Random(2)
    texts = ["a" * 99, "b" * 100, "é" * 50, "WARC/1.1\r\n\r\n0\r\n\r\n", "\0\r\n" * 60, "".join(chr(rng.randrange(32, 0x2FFF)) for _ in range(200_000))]
    rows = [(9, None, None), (8, "", ""), (7, "http://a b\r\nX: y/é", "short"), (6, "u", "short")]
    rows += [(10 + 3 * i + k, f"http://x/{i}", t) for i, t in enumerate(texts) for k in (2, 0, 1)]
    files = write_archives(pages_of(spark, rows).repartition(4), new_run_dir(spark, "warc"), segment=1000)
    found = {int(r["page_id"]): r for r in read_archives(files).collect()}
    assert len(found) == len(rows)
    names = {r["record_id"]: page for page, r in found.items()}
    smallest = {}
    for page, _, html in sorted(rows, key=lambda r: r[0]):
        payload = (html or "").encode()
        first = smallest.setdefault(payload, page) if len(payload) >= 100 else page
        record = found[page]
        assert record["type"] == ("response" if first == page else "revisit")
        if first == page:
            assert bytes(record["payload"]) == payload
        else:
            assert names[record["refers_to"]] == first and record["digest"] == found[first]["digest"]


def test_repeated_rows_and_conflicting_pages(spark):
    long = "z" * 5000
    rows = [(1, "u", long), (1, "u", long), (1, "u", long + "!"), (None, "u", "q" * 200), (2, "u", long)]
    found = read_archives(write_archives(pages_of(spark, rows), new_run_dir(spark, "warc"), segment=1000)).collect()
    kept = sorted((r["page_id"] or "", r["type"], len(r["payload"])) for r in found)
    assert kept == [("", "response", 200), ("1", "response", 5000), ("1", "response", 5001), ("2", "revisit", 0)]


def record(block, **fields):
    lines = "".join(f"{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.0\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_segments_of_other_writers_in_any_order_and_file(spark, tmp_path):
    parts = [b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n5;x=1\r\nhel", b"lo\r\n3\r\n yo\r\n", b"0\r\nX: y\r\n\r\n"]
    total = sum(map(len, parts))
    http = {"Content_Type": "application/http; msgtype=response"}

    def segments(name, chosen, total):
        first = record(parts[0], WARC_Type="response", WARC_Record_ID=f"<{name}>", WARC_Segment_Number=1, **http)
        rest = {n: {"WARC_Segment_Number": n, "WARC_Segment_Origin_ID": f"<{name}>"} | ({"WARC_Segment_Total_Length": total} if n == 3 else {}) for n in chosen}
        return [first, *(record(parts[n - 1], WARC_Type="continuation", WARC_Record_ID=f"<{name}{n}>", **f) for n, f in rest.items())]

    whole, short, gap = segments("whole", (2, 3), total), segments("short", (2, 3), total + 1), segments("gap", (3,), total)
    plain = record(b"\r\n\r\nabc", WARC_Type="resource", WARC_Record_ID="<plain>", Content_Type="text/html")
    (tmp_path / "a.warc").write_bytes(whole[2] + plain + short[0] + gap[1] + record(b"x", WARC_Type="request", WARC_Record_ID="<r>"))
    with gzip.open(tmp_path / "b.warc.gz", "wb") as out:
        out.write(short[2] + whole[0] + whole[1] + short[1] + gap[0] + whole[1])
    files = spark.createDataFrame([(f"file://{p}",) for p in sorted(tmp_path.iterdir())], "path string")
    found = {r["record_id"]: r["payload"] and bytes(r["payload"]) for r in read_archives(files).collect()}
    assert found == {"<whole>": b"hello yo", "<short>": None, "<gap>": None, "<plain>": b"\r\n\r\nabc"}


def test_chunk_framing():
    for size in (0, 1, 65535, 65536, 200_000):
        assert joined_chunks(chunked(b"x" * size)) == b"x" * size
    with pytest.raises(ValueError):
        joined_chunks(b"5\r\nabc\r\n0\r\n\r\n")


def test_no_pages(spark):
    assert read_archives(write_archives(pages_of(spark, []), new_run_dir(spark, "warc"))).count() == 0
