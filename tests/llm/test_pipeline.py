"""The stages one after another over small stored tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    out = corpus_pipeline.run(spark, odd_tables)
    assert out.columns == [*docs.columns, "shard", "slot"]
    kept = {r.doc_id: r.text for r in out.collect()}
    given = {r.doc_id: r.text for r in docs.collect()}
    assert 0.3 * len(given) < len(kept) < len(given)
    assert all(given[i] == text for i, text in kept.items())
    assert len(set(kept.values())) == len(kept)


def test_no_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables)
        assert docs.count() == 0
