"""Runs of repeated words against a search of every period."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from katalo.llm import periodic, suffixtree
from tests.conftest import data_dir


def plain_runs(words, least):
    """Longest stretches of every period, without those whose period is not the smallest."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(2 * p, least):
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def plain(text, least):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found = plain_runs(words, least)
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return found, " ".join(w for i, w in enumerate(words) if i not in gone)


def texts():
    pick = random.Random(11)
    made = [None, "", " \t ", "one", "a " * 11, "a " * 12, "é b　c " * 9, "a b\x0bc\n" * 2_000]
    for size in (2, 3, 30):
        made += [" ".join(pick.choices([f"w{i}" for i in range(size)], k=pick.randint(0, 90))) for _ in range(60)]
    for _ in range(60):
        unit = pick.choices("abcdefgh", k=pick.randint(1, 12))
        made.append(" ".join(pick.choices("abcxyz", k=pick.randint(0, 20)) + (unit * 9)[: pick.randint(0, 60)] + pick.choices("abcxyz", k=pick.randint(0, 20))))
    return made


@pytest.mark.parametrize("least", [1, 5, 12])
def test_matches_a_search_of_every_period(spark, least):
    own = texts()
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(own)], "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.text) for r in periodic.without_runs(rows, least).collect()}
    assert got == {i: plain(t, least) for i, t in enumerate(own)}


def test_common_extensions():
    pick = np.random.default_rng(3)
    for size in (1, 2, 5):
        values = np.append(pick.integers(0, size, 70), size)
        a, b = (x.ravel() for x in np.meshgrid(np.arange(71), np.arange(71)))
        a, b = a[a != b], b[a != b]
        want = [next(k for k in range(71) if values[i + k] != values[j + k]) for i, j in zip(a, b, strict=True)]
        assert suffixtree.Extensions(values.tolist())(a, b).tolist() == want


def test_rows_that_repeat_and_lack_values(spark):
    documents = spark.read.parquet(data_dir("odd") + "/documents.parquet")
    assert periodic.without_runs(documents).count() == documents.count()
    short = documents.where("text is null or length(text) < 3000")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in periodic.without_runs(short).collect()), key=repr)
    assert got == sorted(((r.doc_id, *plain(r.text, periodic.LEAST_WORDS)) for r in short.collect()), key=repr)


def test_empty_table(spark):
    assert periodic.without_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
