"""The pipeline's stages take effect and hand on whole documents."""

from __future__ import annotations

import os

from tests.conftest import data_dir

import corpus_pipeline
from katalo.llm.storage import stored


def test_stages_on_documents(spark):
    data = data_dir("sf0.01")
    docs = spark.read.parquet(os.path.join(data, "documents.parquet"))
    columns, seen, before = docs.columns, {tuple(r) for r in docs.collect()}, None
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, data), name)
        rows = [tuple(r) for r in docs.collect()]
        assert docs.columns == columns and set(rows) <= seen
        if name != "mixing":
            assert 0.5 * len(seen) < len(rows) < len(before or seen)
            before = rows
    assert {rows.count(r) for r in set(rows)} <= {1, 2, 3}
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, data).collect()
    assert sorted(r.doc_id for r in tokens) == sorted(r[0] for r in rows)


def test_odd_tables(spark):
    assert corpus_pipeline.run(spark, data_dir("odd")).count() > 300
