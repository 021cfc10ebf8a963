"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import os
import random
import re

import pytest
from tests.conftest import data_dir

from katalo.llm.ngram_join import near_duplicates, one_of_each

SCHEMA = "doc_id long, text string"


def shingles(text: str | None, n: int = 5) -> set[tuple[str, ...]]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(rows: list[tuple[int, str | None]]) -> set[tuple[int, int, int]]:
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            both = len(x & sets[j])
            if both and 100 * both >= 80 * (len(x) + len(sets[j]) - both):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return {(rows[i][0], len(sets[i]), min(rows[j][0] for j in range(len(rows)) if group[j] == group[i]))
            for i in range(len(rows))}


def result(df) -> set[tuple[int, int, int]]:
    return {tuple(r) for r in near_duplicates(df).collect()}


def test_groups_match_all_pairs_on_made_up_texts(spark):
    rng = random.Random(3)
    rows: list[tuple[int, str | None]] = [(900, None), (901, ""), (902, " \t\n"), (903, "one two"), (904, "ONE  two"), (905, "three")]
    for base in range(6):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([6, 40, 120, 2000]))]
        for copy in range(12):
            edited = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 40 * (copy % 3))):
                edited[rng.randrange(len(edited))] = f"x{rng.randrange(10**6)}"
            rows.append((base * 100 + copy, " ".join(edited)))
    rng.shuffle(rows)
    assert result(spark.createDataFrame(rows, SCHEMA).repartition(5)) == expected(rows)


def test_pairs_just_at_and_below_the_threshold(spark):
    words = [f"a{i}" for i in range(13)]  # 9 shingles; a 4-word tail more or less moves the share over 0.8
    rows = [(1, " ".join(words)), (2, " ".join(words[:-1])), (3, " ".join(words[:-2])), (4, " ".join(words[2:] + ["b", "c", "d"]))]
    assert result(spark.createDataFrame(rows, SCHEMA)) == expected(rows)


def test_empty_table_extra_columns_and_repeated_rows(spark):
    assert result(spark.createDataFrame([], SCHEMA)) == set()
    df = spark.createDataFrame([(1, "a b c d e f", 5), (1, "a b c d e f", 5), (2, None, 6)],
                               "doc_id long, text string, class long")
    assert sorted(tuple(r) for r in near_duplicates(df).collect()) == [(1, 2, 1), (1, 2, 1), (2, 0, 2)]


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_groups_match_all_pairs_on_documents(spark, folder):
    df = spark.read.parquet(os.path.join(data_dir(folder), "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in df.collect()]
    assert result(df) == expected(rows)


def test_rows_that_share_an_id_are_told_apart_by_text(spark):
    a, near, alone = "a b c d e f g h", "a b c d e f g H", "one of a kind in every way"
    rows = [(1, a), (5, near), (5, alone), (5, alone), (7, alone + " so"), (7, "x y z"), (7, ""), (None, a), (None, a), (9, a), (9, near)]
    kept = one_of_each(spark.createDataFrame([(i, t, 1) for i, t in rows], f"{SCHEMA}, size int").repartition(3)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=repr) == sorted(
        [(1, a), (5, alone), (7, alone + " so"), (7, "x y z"), (7, ""), (None, a), (None, a)], key=repr)
