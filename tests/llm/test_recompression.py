"""Removal of repeated passages against a brute-force index of all windows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
from tests.conftest import data_dir

from katalo.llm import recompression
from katalo.llm.wordarrays import NOT_SPACE, find_words

SCHEMA = "doc_id long, text string"


def expected(rows):
    texts = [(doc, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text in rows]
    first: dict[tuple[str, ...], int] = {}
    for doc, words in texts:
        for i in range(len(words) - 12):
            if doc is not None:
                window = tuple(words[i : i + 13])
                first[window] = min(first.get(window, doc), doc)
    out = []
    for doc, words in texts:
        gone = {j for i in range(len(words) - 12) if doc is not None and first[tuple(words[i : i + 13])] < doc for j in range(i, i + 13)}
        out.append((doc, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return sorted(out, key=repr)


def result(df):
    return sorted((tuple(r) for r in recompression.without_repeats(df).collect()), key=repr)


def test_made_up_texts(spark, monkeypatch):
    monkeypatch.setattr(recompression, "PART_BYTES", 20_000)
    rng = random.Random(8)
    passages = [[f"w{rng.randrange(60)}" for _ in range(n)] for n in (12, 13, 14, 30, 200)] + [["same"] * 13, ["same"] * 40, ["a", "b"] * 20]
    rows: list[tuple[int | None, str | None]] = [(0, None), (1, ""), (2, "\n é "), (None, " ".join(passages[3])), (77, " ".join(passages[4])), (77, " ".join(passages[4]))]
    for i in range(100, 260):
        words = []
        for _ in range(rng.randrange(1, 5)):
            words += [f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(12))] + rng.choice(passages)
        rows.append((i, rng.choice([" ", "  ", "\n"]).join(words) + rng.choice(["", " "])))
    rng.shuffle(rows)
    assert result(spark.createDataFrame(rows, SCHEMA).repartition(6)) == expected(rows)
    assert result(spark.createDataFrame([], SCHEMA)) == []


def test_documents(spark):
    df = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    assert result(df) == expected([(r.doc_id, r.text) for r in df.collect()])


def symbols(text):
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    words = find_words(data, np.array([0, len(data)]), NOT_SPACE, lower=False)
    return recompression.window_symbols(words)[0]


def test_symbols_tell_windows_apart(monkeypatch):
    rng = random.Random(9)
    passage = [rng.choice(["a", "b", "c", f"p{rng.randrange(500)}"]) for _ in range(60)]
    texts = [" ".join([f"x{rng.randrange(99)}" for _ in range(i % 9)] + passage + ["y"] * i) for i in range(20)]
    inside = lambda: [symbols(text)[i % 9 : i % 9 + 48] for i, text in enumerate(texts)]
    found = inside()
    assert all((f == found[0]).all() for f in found)
    own = {}
    for text in texts:
        words = text.split()
        for i, symbol in enumerate(symbols(text).tolist()):
            assert own.setdefault(symbol, words[i : i + 13]) == words[i : i + 13]
    levels = recompression.symbol_levels

    def named_by_place(words):  # a naming that differs from text to text
        for i, (value, *rest) in enumerate(levels(words)):
            yield (value + np.uint64(len(words.start) * (i > 0)), *rest)

    monkeypatch.setattr(recompression, "symbol_levels", named_by_place)
    changed = inside()
    assert not any((changed[0] == f).any() for f in changed[1:])
