"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from katalo.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def plain(rows, is_anchor, positives=5, count=5, share=80):
    usable = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            new = (label, [math.floor(256 * x) for x in vector])
            usable[vec_id] = min(usable.get(vec_id, new), new)
    out = []
    for a, (label, own) in usable.items():
        if not is_anchor(a):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(own, other, strict=False)), b) for b, (_, other) in usable.items() if b != a)
        for score, p in [(-s, b) for s, b in ranked if usable[b][0] == label][:positives]:
            fits = [(-s, b) for s, b in ranked if usable[b][0] != label and share * score <= -100 * s <= 100 * score][:count]
            out += [(a, p, i + 1, b, score, s) for i, (s, b) in enumerate(fits)]
    return sorted(out)


def check(spark, rows, monkeypatch=None):
    found = negatives.hard_negatives(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3), F.col("vec_id") % 7 == 0)
    got = sorted(map(tuple, found.collect()))
    assert got == plain(rows, lambda i: i % 7 == 0)
    return got


def vectors(n, width, labels, seed, steps=None):
    pick = np.random.default_rng(seed)
    values = pick.normal(0.1, 0.3, (n, width)).astype(np.float32)
    if steps:
        values = np.round(values * steps) / steps
    return [(i, int(label), [float(x) for x in v]) for i, (label, v) in enumerate(zip(pick.integers(0, labels, n), values, strict=True))]


def test_matches_scores_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 10)
    assert check(spark, vectors(400, 12, 4, 1))


def test_ties_repeated_rows_and_missing_values(spark):
    rows = vectors(150, 3, 3, 2, steps=2)
    rows += rows[:40] + [(r[0], (r[1] + 1) % 3, r[2]) for r in rows[40:60]]
    rows += [(None, 1, [1.0]), (700, None, [1.0]), (707, 1, None), (714, 1, [None, 1.0]), (721, 1, [float("nan")]), (728, 1, [float("inf")]), (735, 1, []), (742, 2, [5.0, -300.0, 9.0, 1.0])]
    assert check(spark, rows)


def test_few_rows(spark):
    assert check(spark, []) == []
    assert check(spark, [(7, 1, [1.0])]) == []
    assert check(spark, [(7, 1, [1.0]), (8, 1, [-1.0]), (9, 2, [-1.0])]) == []
    assert check(spark, [(7, 1, [0.5, 0.0]), (8, 1, [0.0, 1.0]), (9, 2, [0.0, 2.0])]) == [(7, 8, 1, 9, 0, 0)]
