"""Quality scores: held-out accuracy, the additive form and odd rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tests.conftest import data_dir

from katalo.llm.quality import FEATURES, LEAST_SCORE, AdditiveModel, good_documents, quality_scores


def test_learns_an_interaction_of_two_features():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 8, (4000, 5)) / 8  # few levels, so that bin edges can meet the border exactly
    labels = ((values[:, 0] >= 0.5) ^ (values[:, 3] >= 0.5)).astype(float)
    model = AdditiveModel.fit(values[:3000], labels[:3000])
    assert ((model.score(values[3000:]) > 0.5) == labels[3000:]).mean() > 0.99
    assert {c for c, _, t in model.terms if len(c) == 2 and np.abs(t).max() > 1} == {(0, 3)}


def test_held_out_documents_are_told_apart(spark):
    documents, labels = (spark.read.parquet(os.path.join(data_dir("sf0.01"), f"{t}.parquet")) for t in ("documents", "labels"))
    rows = quality_scores(documents, labels).collect()
    assert len(rows) == documents.count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    known = {r.doc_id: r.quality for r in labels.collect()}
    pairs = [(known[r.doc_id], r.score) for r in rows if r.held_out and known.get(r.doc_id) is not None]
    good, bad = ([s for q, s in pairs if q == want] for want in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.97
    assert np.mean([s >= LEAST_SCORE for s in good]) > 0.95


def test_odd_rows_and_the_filter_keep_the_columns(spark):
    documents = spark.createDataFrame([(1, None, 2.0), (2, "", 3.0), (None, "A b c.", None), (2, "", 3.0), (5, "x " * 50000, 1.0)],
                                      "doc_id long, text string, score double")
    empty = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = quality_scores(documents, empty).collect()
    assert [r.score for r in rows] == [0.5] * 5 and {r.predicted for r in rows} == {0}
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 0), (5, 0, 0), (7, None, None)], empty.schema)
    kept = good_documents(documents, labels)
    assert kept.columns == documents.columns
    assert quality_scores(documents.limit(0), labels).count() == 0
    assert len(FEATURES) == len(set(FEATURES))
