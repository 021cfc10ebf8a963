"""Document chunks, changes between days, attribute sets and spelling groups against plain Python."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from katalo.functions.segment import Segmenter
from katalo.operators.ranking import running_total_within_groups
from katalo.operators.records import commodity_records
from katalo.plans import commodities, days, exports, inputs, labels, shops, spelling
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chunks_joined_are_the_documents(spark, folder):
    d = data_dir(folder)
    documents = {r.shop_id: r.document for r in shops.shop_documents_job(spark, d).collect()}
    chunks = exports.shop_document_chunks_run(spark, d).orderBy("shop_id", "chunk_no").collect()
    parts = defaultdict(list)
    for r in chunks:
        assert r.chunk_no == len(parts[r.shop_id])
        parts[r.shop_id].append(r)
    assert {shop: " ".join(r.text for r in own) for shop, own in parts.items()} == documents
    assert all(r.tokens == 1000 for own in parts.values() for r in own[:-1]) and max(map(len, parts.values())) > 3
    assert all(r.tokens > 0 or r.text == "" and len(parts[r.shop_id]) == 1 for r in chunks)


def test_chunks_of_repeated_pieces_and_words_with_spaces(spark):
    # Invented labels; "b c" is one word of the dictionary.
    rows = [(7, "a b c")] * 5 + [(7, "z")] * 3 + [(8, ""), (8, "--"), (9, "a")]
    got = shops.document_chunks(spark.createDataFrame(rows, "shop_id int, label string"), Segmenter(spark, ["b c"]), 4).collect()
    assert sorted(map(tuple, got)) == [(7, 0, 4, "a b c a b c"), (7, 1, 4, "a b c a b c"), (7, 2, 4, "a b c z z"), (7, 3, 1, "z"), (8, 0, 0, ""), (9, 0, 1, "a")]


def test_running_totals(spark):
    pick = random.Random(2)
    rows = [(pick.choice("aab"), i, pick.randint(0, 9)) for i in range(500)]
    got = running_total_within_groups(spark.createDataFrame(rows, "g string, i int, n int").repartition(5), "g", ["i"], "n", "before", 7).collect()
    assert {r.i: r.before for r in got} == {i: sum(n for h, j, n in rows if h == g and j < i) for g, i, _ in rows}


def lines_of_days(spark, *rows):
    stamp = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, name, i, stamp + dt.timedelta(hours=h), line) for i, (name, h, line) in enumerate(rows)],
                                 "line_id long, file_name string, line_no long, arrived_at timestamp, line string")


def test_old_day_and_changes_give_the_new_day(spark):
    for folder in ("sf0.001", "odd"):
        copies = defaultdict(Counter)
        for r in days.category_dump_changes_job(spark, data_dir(folder)).collect():
            copies[r.day][r.line] += r.change
            assert r.change
        own = inputs.category_lines(spark, data_dir(folder)).where("line is not null").select(days.dump_day("file_name").alias("day"), "line").collect()
        want, now = defaultdict(Counter), Counter()
        for r in own:
            want[r.day][r.line] += 1
        for day in sorted(d for d in want if d):
            now.update(copies[day])
            assert +now == want[day] and min(now.values()) >= 0
    first, third = dt.date(2026, 3, 1), dt.date(2026, 3, 3)
    lines = lines_of_days(spark, ("x/dt=2026-03-01/a", 0, "x"), ("x/dt=2026-03-01/b", 0, "x"), ("x/dt=2026-03-03/a", 0, ""), ("x/dt=2026-03-03/a", 0, "x"), ("no-day", 0, "y"), ("x/dt=2026-03-02/a", 0, None))
    assert sorted(map(tuple, days.dump_changes(lines).collect())) == [(first, "x", 2), (third, "", 1), (third, "x", -1)]


def test_only_touched_days_are_written_again(spark, tmp_path):
    rows = [(f"x/dt=2026-03-0{d}/a", 0, f"1\t0\t5\t{label}") for d in (1, 2, 3) for label in ("tea", "tea", "cup")]
    new = [("x/dt=2026-03-02/late", 30, "1\t0\t5\ttea"), ("x/dt=2026-03-09/new", 40, "1\t0\t5\tmug"), ("no-day", 40, "1\t0\t5\tmug")]
    path = str(tmp_path / "table")
    content = lambda: {name: open(name, "rb").read() for name in glob.glob(f"{path}/version=*/day=*/*")}
    days.store_day_counts(lines_of_days(spark, *rows), path)
    before = content()
    assert {r.day.day: r.new_lines for r in days.fold_day_counts(lines_of_days(spark, *new), path).collect()} == {2: 1, 9: 1}
    after = content()
    assert {name: data for name, data in after.items() if name in before} == before and len(before) >= 3
    assert {name.split("/day=")[1][:10] for name in after if name not in before} == {"2026-03-02", "2026-03-09"}
    table = {(r.day.day, r.label): r.cnt for r in days.day_counts(spark, path).collect()}
    assert table == {(d, label): n for d in (1, 2, 3) for label, n in (("tea", 2 + (d == 2)), ("cup", 1))} | {(9, "mug"): 1}


def test_refreshed_days_equal_a_full_count(spark):
    d = data_dir("odd")
    want = {r.day: (r.labels, r.lines) for r in labels.label_daily_counts_job(spark, d).where("day is not null").groupBy("day").agg(F.count("*").alias("labels"), F.sum("cnt").alias("lines")).collect()}
    got = days.label_day_partitions_refresh_job(spark, d).collect()
    assert {r.day: (r.labels, r.lines) for r in got} == want and {r.rewritten for r in got} == {True, False} and all(r.rewritten == (r.new_lines > 0) for r in got)


def test_attribute_sets_have_their_exact_support(spark):
    d = data_dir("sf0.01")
    own = defaultdict(set)
    for r in commodity_records(inputs.commodity_dump(spark, d)).collect():
        own[r.commodity_id] |= {r.attr60, r.attr61} - {""}
    need = max(5, -(-len(own) // 100))
    support, size = Counter(), 1
    while True:
        found = Counter(c for words in own.values() for c in combinations(sorted(words, key=str.encode), size)) if size < 4 else Counter()
        found = {c: n for c, n in found.items() if n >= need}
        if not found:
            break
        support.update(found)
        size += 1
    got = {tuple(r.words): r for r in commodities.commodity_attribute_sets_job(spark, d).collect()}
    assert {w: r.support for w, r in got.items() if len(w) < 4} == {w: n for w, n in support.items() if len(w) > 1} and got
    for words, r in got.items():
        expected = 1.0
        for w in words:
            expected *= support[(w,)] / len(own)
        assert r.share == pytest.approx(r.support / len(own)) and r.lift == pytest.approx(r.share / expected)


def test_word_sets_are_counted_by_all_cores(spark, monkeypatch):
    tasks = []

    class Observed(commodities.FPGrowth):
        def fit(self, words):
            tasks.append(words.rdd.getNumPartitions())
            return super().fit(words)

    monkeypatch.setattr(commodities, "FPGrowth", Observed)
    records = spark.range(60).selectExpr("id as commodity_id", "'tea' as attr60", "if(id % 2 = 0, 'cup', '') as attr61").coalesce(1)
    assert [(r.words, r.support) for r in commodities.attribute_sets(records).collect()] == [(["cup", "tea"], 30)]
    assert tasks == [spark.sparkContext.defaultParallelism]


def neighbours(a, b):
    if a == b or abs(len(a) - len(b)) > 1 or min(len(a), len(b)) < 4:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def check_groups(spark, counts, found=None):
    got = {r.label: r for r in (found or spelling.spelling_groups(spark.createDataFrame(list(counts.items()), "label string, lines long"))).collect()}
    by_length = defaultdict(list)
    for label in counts:
        by_length[len(label)].append(label)
    correction = {}
    for a in counts:
        near = [b for n in (-1, 0, 1) for b in by_length[len(a) + n] if neighbours(a, b)]
        best = min(near, key=lambda b: (-counts[b], b.encode()), default=None)
        correction[a] = best if best and counts[best] >= 10 * counts[a] else None
    assert {a: r.correction for a, r in got.items()} == correction and {a: r.lines for a, r in got.items()} == counts
    for a, r in got.items():
        while correction[a]:
            a = correction[a]
        assert r.group_label == a
    return sum(c is not None for c in correction.values())


def test_spelling_groups(spark):
    pick = random.Random(8)
    made = {"".join(pick.choices("ab红", k=pick.randint(0, 7))): 10 ** pick.randint(0, 5) * pick.randint(1, 3) for _ in range(700)}
    made |= {"x" * 900: 1, "x" * 901: 50, "x" * 900 + "y": 50, "long label": 1000, "long labl": 100, "long lab": 10, "long lb": 1}
    assert check_groups(spark, made) > 50
    d = data_dir("sf0.001")
    counts = Counter()
    for r in shops.shop_label_counts_job(spark, d).collect():
        counts[r.label] += r.cnt
    check_groups(spark, dict(counts), spelling.label_spelling_groups_job(spark, d))
    assert spelling.spelling_groups(spark.createDataFrame([], "label string, lines long")).collect() == []
