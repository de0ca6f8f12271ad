"""The pipeline's stages, one after another, over the smallest stored tables."""

from steedval.session import new_run_dir

import corpus_pipeline


def test_stages_hand_on_whole_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, folder = docs.dtypes, new_run_dir(spark, "pipeline-test")
    for name, stage in corpus_pipeline.STAGES:
        before = {r["doc_id"] for r in docs.select("doc_id").collect()}
        stage(spark, docs, sf0001).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        after = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert after and after <= before
        if name != "packing":
            assert docs.dtypes == columns
        if name in ("personal_data", "packing"):
            assert after == before
