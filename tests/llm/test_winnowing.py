"""Fingerprints: the choice of hashes, the match guarantee and the edited copies."""

from __future__ import annotations

import hashlib
import os
import random

from pyspark.sql import functions as F
from tests.conftest import data_dir

from katalo.llm import winnowing

SCHEMA = "doc_id long, text string"


def edited(rows: list[tuple[int, str | None]]) -> dict[int, str]:
    texts = [t or "" for _, t in rows]
    return {d: t[: len(t) - len(t) // 4] + n[: len(t) // 4] for (d, _), t, n in zip(rows, texts, texts[1:] + texts[:1], strict=True)}


def test_every_shared_passage_leaves_a_common_hash(spark):
    rng = random.Random(1)
    word = lambda: f"w{rng.randrange(10**6)}"
    rows = []
    for i in range(60):
        passage = [word() for _ in range(winnowing.WINDOW + winnowing.GRAM - 1)]
        rows.append((i, *(" ".join([word() for _ in range(rng.randrange(30))] + passage + [word() for _ in range(rng.randrange(30))]) for _ in "ab")))
    a, b = (winnowing.hashes(winnowing.chosen(F.col(c))) for c in "ab")
    assert spark.createDataFrame(rows, "i int, a string, b string").where(F.size(F.array_intersect(a, b)) == 0).count() == 0


def test_rightmost_of_equal_hashes_is_kept(spark):
    n = 20
    found = spark.createDataFrame([("same " * n,)], "text string").select(winnowing.written(winnowing.chosen(F.col("text")))).first()[0]
    places = [int(x.split(":")[0]) for x in found.split()]
    assert places == [winnowing.WINDOW - 1] + [1] * (n - winnowing.GRAM - winnowing.WINDOW + 1)


def test_fingerprints_against_a_search_of_every_window(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choices(["a", "b", "word", "é"], k=n)) for n in (0, 1, winnowing.GRAM - 1, winnowing.GRAM, 40, 41, 200) for _ in range(5)]
    grams = F.expr(f"transform(sequence(0, greatest(size(w) - {winnowing.GRAM}, 0)), i -> xxhash64("
                   + ", ".join(f"get(transform(w, x -> xxhash64(x)), i + {j})" for j in range(winnowing.GRAM)) + "))")
    rows = spark.createDataFrame([(t, t.split()) for t in texts], "text string, w array<string>")
    for r in rows.select("w", grams.alias("grams"), winnowing.written(winnowing.chosen(F.col("text"))).alias("found")).collect():
        high = [(g % 2**64) >> 65 - winnowing.HASH_BITS for g in r.grams] if r.w else []
        # The place counts from the end, so the smallest value of a window is the rightmost of its smallest hashes.
        picked, place, got = [], 0, []
        for i in range(max(1, len(high) - winnowing.WINDOW + 1) if high else 0):
            best = min((h, -j) for j, h in enumerate(high) if i <= j < i + winnowing.WINDOW)
            if best not in picked:
                picked.append(best)
        for part in r.found.split():
            step, value = part.split(":")
            place += int(step)
            got.append((int(value, 16), -place))
        assert got == picked


def test_odd_rows(spark):
    rows = [(0, None), (1, ""), (2, "é🙂 x"), (5, "one two three four " * 30), (7, "one two three four " * 30), (9, "A  b\tc d"), (12, "x" * 5000)]
    found = {r.doc_id: r for r in winnowing.fingerprints(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = edited(rows)
    assert {d: (r.n_chars, r.edited_sha256) for d, r in found.items()} == {
        d: (len(t or ""), hashlib.sha256(want[d].encode()).hexdigest()) for d, t in rows}
    assert found[5].fingerprint == found[7].fingerprint and found[5].near_next == 1 and found[0].fingerprint == ""
    one = spark.createDataFrame([(None, "a b", 1), (3, "a b", 1), (3, "a b", 1)], f"{SCHEMA}, next int")
    assert [r.near_next for r in winnowing.fingerprints(one).collect()] == [1.0] * 3
    assert winnowing.fingerprints(one.limit(0)).count() == 0


def test_documents(spark):
    df = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    rows = sorted((r.doc_id, r.text) for r in df.collect())
    want = edited(rows)
    found = {r.doc_id: r for r in winnowing.fingerprints(df).collect()}
    assert {d: r.edited_sha256 for d, r in found.items()} == {d: hashlib.sha256(t.encode()).hexdigest() for d, t in want.items()}
    long = [r for r in found.values() if r.n_chars > 1000]
    assert sum(r.near_edited > 0.4 for r in long) > 0.95 * len(long)
    assert sum(r.near_next < 0.1 for r in long) > 0.8 * len(long)
