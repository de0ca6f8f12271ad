"""Binary records: known checksums, an exact round trip, and damage that is noticed."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from steedval.llm import records
from steedval.llm.records import _body_crcs, _short_crc, masked_crcs, read_records, write_records
from steedval.llm.storage import MARKER, arrow_uri, opened, opened_shared, shared_folder
from steedval.session import new_run_dir
from tests.llm.test_packing import BYTES, ODD


def unmasked(crc):
    rotated = (crc - 0xA282EAD8) & 0xFFFFFFFF
    return (rotated >> 17 | rotated << 15) & 0xFFFFFFFF


def test_checksums_are_crc32c():
    assert unmasked(_short_crc(b"123456789")) == 0xE3069283  # the published check value
    rng = random.Random(5)
    parts = [rng.randbytes(n) for n in [4, 5, 63, 64, 65, 300, 4, 1000]]
    found = masked_crcs(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]))
    assert found.tolist() == [_short_crc(p) for p in parts]
    assert _body_crcs(np.frombuffer(b"abcdefgh", np.uint8), np.array([2, 8])) == [_short_crc(b"ab"), _short_crc(b"cdefgh")]


@pytest.mark.parametrize("width", [2, 4])
def test_round_trip_in_order_of_ids(spark, width, monkeypatch):
    monkeypatch.setattr(records, "largest_id", lambda vocabulary: 256**width - 1)
    texts = ODD + [f"text number {i} " * (i % 7) for i in range(120)]
    ids = random.Random(1).sample(range(-50, 900), len(texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)], "doc_id long, text string, start int").repartition(5)
    files = write_records(docs, BYTES, new_run_dir(spark, "records-test"))
    assert {r["width"] for r in files.collect()} == {width}
    found = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in read_records(spark, files).collect()}
    tokenizer, start, wanted = Tokenizer.from_file(BYTES.path), 0, {}
    for i, text in sorted(zip(ids, texts)):
        own = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        wanted[i] = (start, len(own), zlib.crc32(own))
        start += len(own)
    assert found == wanted


def test_missing_and_repeated_ids_and_damage(spark):
    docs = spark.createDataFrame([(None, "a"), (4, "b b"), (4, "b b")], "doc_id long, text string")
    files = write_records(docs, BYTES, new_run_dir(spark, "records-test"))
    assert sorted((r["doc_id"] or 0, r["start"]) for r in read_records(spark, files).collect()) == [(0, 0), (4, 2), (4, 5)]
    store, path = opened(files.first()["path"])
    with store.open_input_file(f"{path}.records") as file:
        data = bytearray(file.read())
    data[12] ^= 1
    with store.open_output_stream(f"{path}.records") as file:
        file.write(bytes(data))
    with pytest.raises(Exception, match="checksum"):
        read_records(spark, files).collect()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_records(spark, write_records(docs, BYTES, new_run_dir(spark, "records-test"))).count() == 0


def test_folders_must_be_shared(spark, tmp_path):
    assert [arrow_uri(u) for u in ("file:/a b", "s3a://b/k", "s3n://b/k", "hdfs://n:1/k")] == ["file:///a b", "s3://b/k", "s3://b/k", "hdfs://n:1/k"]
    uri = shared_folder(spark, str(tmp_path / "x"))
    assert uri == f"file://{tmp_path}/x" and opened_shared(uri)[1] == str(tmp_path / "x")
    (tmp_path / "x" / MARKER).unlink()
    with pytest.raises(FileNotFoundError, match="not shared"):
        opened_shared(uri)
