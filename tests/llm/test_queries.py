"""The corpus jobs over the smallest stored tables: their columns, and a row for everything they were given."""

import zlib

import pytest

from steedval.llm import queries

JOBS = {
    "source_mixing": ("documents", "doc_id", "rate copies"),
    "simhash_near_duplicates": ("documents", "doc_id", "fingerprint component_id"),
    "quality_rules": ("documents", "doc_id", "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"),
    "near_duplicate_embeddings": ("embeddings", "vec_id", "n_links component_id kept"),
    "personal_data": ("documents", "doc_id", "n_email n_ip n_card n_phone base_sha256 spans"),
    "url_verdicts": ("pages", "page_id", "host path rule verdict"),
    "toxicity_scores": ("documents", "doc_id", "held_out score predicted"),
    "token_records": ("documents", "doc_id", "start n_tokens ids_crc32"),
    "page_archives": ("pages", "page_id", "payload_bytes payload_digest record_type refers_to"),
}


@pytest.mark.parametrize("name", JOBS)
def test_every_row_gets_a_result(spark, sf0001, name):
    table, key, columns = JOBS[name]
    found = getattr(queries, name)(spark, sf0001)
    assert {key, *columns.split()} <= set(found.columns)
    rows = found.collect()
    given = spark.read.parquet(f"{sf0001}/{table}.parquet").select(key).collect()
    assert sorted(r[key] for r in rows) == sorted(r[key] for r in given)
    if name == "toxicity_scores":
        assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) and r["predicted"] == (r["score"] >= 0.5) for r in rows)


def test_every_benchmark_text_finds_documents(spark, sf0001):
    found = queries.ranked_documents(spark, sf0001)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {r["item_id"] for r in found.filter("rank = 1").collect()} == {r[0] for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id").collect()}
