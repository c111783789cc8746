"""The corpus pipeline from documents to packed sequences."""

import os
from pathlib import Path

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark):
    tables = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = docs
    for _, function in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, function(spark, kept, tables)
        assert kept.columns == docs.columns
        assert kept.select("doc_id").exceptAll(before.select("doc_id")).count() == 0 < kept.count()
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert {p["doc_id"] for p in pieces} == {r["doc_id"] for r in kept.select("doc_id").collect()}
    filled = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0), "no gap within a sequence"
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(filled.values()) <= 2048
