"""The pipeline's stages on rows with nulls, repeats and planted copies."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_copies(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.keep(stage(spark, docs, path), "stage")
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    assert docs.select("text").distinct().count() == before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, path)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
