"""Mixing: exact apportionment, targets and the limits on repeats."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from tests.conftest import data_dir

from katalo.llm import mixing


def test_apportionment_gives_every_seat_to_the_highest_quotient(spark):
    rng = random.Random(4)
    rows = [(g, p, seats, rng.choice([0.0, 1.0, 5.0, rng.random() * 10**rng.randrange(6)]))
            for g, seats in ((0, 0), (1, 7), (2, 500), (3, 3000)) for p in range(rng.randrange(2, 40))]
    found = mixing.apportion(spark.createDataFrame(rows, "g int, place int, seats long, claim double"), ["g"], "seats", "claim")
    found = {(r.g, r.place): r.quota for r in found.collect()}
    for g in range(4):
        own = [(p, seats, claim) for h, p, seats, claim in rows if h == g]
        want = Counter()
        for _ in range(own[0][1]):
            want[max((claim / (2 * want[p] + 1), claim, -p, p) for p, _, claim in own)[-1]] += 1
        assert {p: found[g, p] for p, _, _ in own} == {p: want[p] for p, _, _ in own}


def targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    out, free, left = {}, set(order), sum(sizes.values())
    while free:
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > 3 * sizes[s]}
        for s in over or free:
            out[s] = 3 * sizes[s] if over else level * weights[s]
        left -= sum(out[s] for s in over)
        free = free - over if over else set()
    return out


def check(df):
    texts = [(r.doc_id, r.source, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in df.collect()]
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, source, size in texts:
        sizes[source] += size
    want, source_of = targets(sizes), {d: s for d, s, _ in texts}
    rows = mixing.mixed(df)[0].collect()
    assert sorted((r.doc_id, r.size) for r in rows) == sorted((d, n) for d, _, n in texts)
    for r in rows:
        assert r.source_size == sizes[source_of[r.doc_id]] and r.target == pytest.approx(want[source_of[r.doc_id]])
        assert 0 <= r.taken <= 3 * r.size
        taken[source_of[r.doc_id]] += r.taken
    for source, target in want.items():
        assert abs(taken[source] - target) <= mixing.BLOCK_WORDS * 1.5
    return rows


def test_documents(spark):
    df = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    rows = check(df)
    assert sorted(rows) == sorted(mixing.mixed(df.repartition(7))[0].collect())
    copies = mixing.mixed_documents(df)
    assert copies.columns == df.columns
    assert max(r["count"] for r in copies.groupBy("doc_id").count().collect()) <= 3
    words = copies.select(mixing.F.sum(mixing.F.regexp_count("text", mixing.F.lit(mixing.WORD)))).first()[0]
    assert words == pytest.approx(sum(r.taken for r in rows), rel=0.1)


def test_small_shards_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 500)
    rng = random.Random(6)
    rows = [(i, rng.choice([None, "", "a b c " * rng.randrange(60)]), rng.choice(["é", "b", "b", "b", "b", "Z", None]), 1) for i in range(400)]
    check(spark.createDataFrame([*rows, (900, None, "none", 1)], "doc_id long, text string, source string, size int"))
    empty = spark.createDataFrame([(1, None, None), (1, None, None)], "doc_id long, text string, source string")
    assert [tuple(r) for r in mixing.mixed(empty)[0].collect()] == [(1, 0, 0, 0.0, 0)] * 2
    assert mixing.mixed(empty.limit(0))[0].count() == 0
    assert mixing.mixed_documents(empty).count() == 0


def test_few_words_still_come_near_the_targets(spark):
    rows = [(1, "a b c d e", "x"), (2, "a b c d", "y")]
    found = mixing.mixed(spark.createDataFrame(rows, "doc_id long, text string, source string"))[0].collect()
    assert {r.doc_id: (r.target, r.taken) for r in found} == {1: (3.0, 3), 2: (6.0, 6)}
