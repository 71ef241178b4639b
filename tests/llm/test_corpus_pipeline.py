"""The corpus pipeline over the small table sets."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from cardrisk.llm.secret_scan import all_spans


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_every_stage_keeps_the_columns_and_takes_effect(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test-stage")
        assert docs.columns == before.columns, name
        counts.append(docs.count())
    assert 0 < counts[2] < counts[1] < counts[0] and counts[3] == counts[2] < counts[4]
    assert not any(all_spans(r.text)[1] for r in docs.select("text").dropna().collect())
