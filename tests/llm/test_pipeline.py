"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_drop_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, columns = stage(spark, docs, folder).checkpoint(), docs.columns
        assert docs.columns == columns
        kept = [r.doc_id for r in docs.select("doc_id").collect()]
        assert len(kept) == len(set(kept)) and set(kept) < ids
        ids = set(kept)
    placed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in placed.select("doc_id").collect()} == ids
