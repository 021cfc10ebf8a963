"""Benchmark hits against a brute-force search for every window."""

from __future__ import annotations

import os
import random
import re

from tests.conftest import data_dir

from katalo.llm.decontamination import contamination, without_benchmark

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def words(text: str | None) -> list[str]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def expected(docs, items) -> list[tuple]:
    windows: dict[tuple[str, ...], set[str]] = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[i : i + 13]), set()).add(str(item))
    out = []
    for doc, text in docs:
        own, hit, names = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if found := windows.get(tuple(own[i : i + n])):
                    names |= found
                    hit |= set(range(i, i + n))
        out.append((doc, len(own), len(hit), sorted(names), len(hit) > 0 and 20 * len(hit) >= len(own)))
    return sorted(out)


def result(docs, items) -> list[tuple]:
    return sorted((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination(docs, items).collect())


def test_hits_match_brute_force_on_made_up_texts(spark):
    rng = random.Random(5)
    pick = lambda n: [f"w{rng.randrange(50)}" for _ in range(n)]
    items = [(i, " ".join(pick(n))) for i, n in enumerate([30, 13, 14, 5, 1, 12, 60])] + [(7, None), (8, "?!"), (10, "Été à 9")]
    docs: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, "..."), (3, "l'ÉtÉ  à-9"), (4, "Été, à 9!")]
    for i in range(5, 60):
        text = pick(rng.choice([3, 20, 400]))
        for _ in range(rng.randrange(3)):
            own = (rng.choice(items[:7])[1]).upper().split()
            low = rng.randrange(len(own))
            text[rng.randrange(len(text)) :][:0] = own[low:]
            text += own[low : low + rng.choice([12, 13, 40])]
        docs.append((i, ", ".join(text)))
    df, bench = spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS)
    assert result(df, bench) == expected(docs, items)


def test_empty_tables_repeated_rows_and_clashing_columns(spark):
    text = " ".join(f"t{i}" for i in range(15))
    docs = spark.createDataFrame([(1, text, 1), (1, text, 1), (1, "other", 2)], f"{DOCS}, row long")
    items = spark.createDataFrame([(4, text), (4, text), (None, text)], ITEMS)
    assert result(docs, items) == [(1, 1, 0, [], False), (1, 15, 15, ["4"], True), (1, 15, 15, ["4"], True)]
    assert result(docs.limit(0), items) == []
    assert [r[4] for r in result(docs, items.limit(0))] == [False] * 3
    assert [tuple(r) for r in without_benchmark(docs, items).collect()] == [(1, "other", 2)]


def test_hits_match_brute_force_on_documents(spark):
    docs, items = (spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{t}.parquet")) for t in ("documents", "benchmark"))
    want = expected([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert any(r[4] for r in want)
    assert result(docs, items) == want
