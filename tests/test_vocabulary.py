"""Likeliest cuts against all cuts, new words against a plain count, frequent labels against exact counts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from katalo.functions import likely
from katalo.functions.segment import character_classes
from katalo.plans import inputs, vocabulary
from katalo.streaming import jobs
from tests.conftest import data_dir


def all_cuts(text, weights, classes, i=0):
    """Every way to cover the letters from ``i`` on, as lists of (start, token)."""
    if i == len(text):
        return [[]]
    kind = classes[ord(text[i])]
    ends = {i + len(w) for w in weights if text.startswith(w, i)}
    if kind == 1:
        ends.add(i + 1)
    if kind == 2 and (i == 0 or classes[ord(text[i - 1])] != 2):
        ends.add(next((j for j in range(i, len(text)) if classes[ord(text[j])] != 2), len(text)))
    cuts = [[(i, text[i:end]), *rest] for end in ends for rest in all_cuts(text, weights, classes, end)]
    return cuts + (all_cuts(text, weights, classes, i + 1) if kind == 0 else [])


def test_likeliest_cut_is_the_best_of_all(spark):
    classes, pick = character_classes(spark), random.Random(6)
    for _ in range(400):
        words = {"".join(pick.choices("红色茶ab ,", k=pick.randint(1, 4))) for _ in range(pick.randint(0, 9))}
        weights = {w: pick.choice([1, 1, 2, 4, 9, 300]) for w in words}
        lengths = defaultdict(set)
        for w in words:
            lengths[w[0]].add(len(w))
        total = max(1, sum(weights.values()))
        text = "".join(pick.choices("红色茶ab ,", k=pick.randint(0, 9)))
        chance = lambda cut: math.prod((Fraction(weights.get(t, 1), total) for _, t in cut), start=Fraction(1))
        best = min(all_cuts(text, weights, classes), key=lambda cut: (-chance(cut), [(start, -len(t)) for start, t in cut] + [(99, 0)]))
        tokens, value = likely.likeliest_cut(text, weights, {c: sorted(s) for c, s in lengths.items()}, total, classes)
        assert tokens == [t for _, t in best], (text, weights)
        assert value == pytest.approx(math.log(chance(best)))


def test_likely_segments_of_all_lines(spark):
    got = vocabulary.likely_text_segments_job(spark, data_dir("odd")).collect()
    lines = {r.line_id: r.line for r in inputs.text_lines(spark, data_dir("odd")).where("line is not null").collect()}
    assert {r.line_id for r in got} == set(lines) and all(r.log_likelihood <= 0 and all(t in lines[r.line_id] for t in r.tokens) for r in got)


def plain_candidates(lines, words, han):
    counts, before, behind = Counter(), defaultdict(Counter), defaultdict(Counter)
    for line in lines:
        padded = [None, *line, None]
        for i in range(1, len(padded) - 1):
            for n in range(1, 5):
                own = padded[i : i + n]
                if len(own) < n or any(c is None or not han(c) for c in own):
                    break
                s = "".join(own)
                counts[s] += 1
                before[s][padded[i - 1]] += 1
                behind[s][padded[i + n]] += 1
    total = sum(n for s, n in counts.items() if len(s) == 1)
    entropy = lambda c: -sum(n / sum(c.values()) * math.log(n / sum(c.values())) for n in c.values())
    out = {}
    for s, n in counts.items():
        if len(s) > 1 and n >= 5 and s not in words:
            cohesion = min(math.log(n * total / (counts[s[:i]] * counts[s[i:]])) for i in range(1, len(s)))
            freedom = min(entropy(before[s]), entropy(behind[s]))
            out[s] = (n, cohesion, freedom, cohesion * freedom)
    return out


def test_new_words(spark):
    classes, pick = character_classes(spark), random.Random(3)
    planted = ["".join(pick.choices("甲乙丙丁戊己庚辛𠀀", k=2)) for _ in range(4)]
    made = ["".join(pick.choice([*planted, *"天地玄黄宇宙洪荒", "😀", "a", " "]) for _ in range(12)) for _ in range(300)]
    for lines, words in ((made, {planted[0]}), ([r.line for r in inputs.text_lines(spark, data_dir("sf0.01")).collect() if r.line], None), ([], set())):
        dictionary = inputs.seg_dictionary(spark, data_dir("sf0.01")) if words is None else spark.createDataFrame([(f"\u3000{w} ",) for w in words], "word string")
        words = {r.word.strip() for r in dictionary.collect()}
        want = plain_candidates(lines, words, lambda c: classes[ord(c)] == 1)
        got = {r.candidate: tuple(r)[1:] for r in vocabulary.new_word_candidates(spark.createDataFrame([(t,) for t in lines], "line string"), dictionary).collect()}
        assert got.keys() == want.keys() and all(got[s] == pytest.approx(want[s], abs=2e-6) for s in want)
        if lines is made:
            assert set(sorted(got, key=lambda s: -got[s][-1])[:2]) <= set(planted[1:])


def test_frequent_labels_of_a_stream(spark, tmp_path):
    pick = random.Random(9)
    labels = [f"l{min(int(pick.paretovariate(0.7)), 10**6)}" for _ in range(6_000)]
    folders = jobs.StreamFolders(str(tmp_path / "landing"), str(tmp_path / "state"))
    size = 100
    for part in range(3):
        rows = [(i, "f", None, None, f"1\t0\t2\t{label}") for i, label in enumerate(labels[part * 2000 : part * 2000 + 2000])]
        spark.createDataFrame(rows, jobs.FEED_SCHEMA).repartition(2).write.parquet(os.path.join(folders.landing, f"part-{part}"))
        jobs.run_frequent_labels(spark, folders, files_per_batch=1 + part, size=size)
    exact = Counter(labels)
    got = {r.label: r for r in jobs.frequent_labels(spark, folders, 0.02).collect()}
    error = len(labels) / (size + 1)
    assert all(r.feed_lines == len(labels) and exact[label] - error <= r.cnt_est <= exact[label] for label, r in got.items())
    assert {label for label, n in exact.items() if n >= 0.02 * len(labels) + error} <= set(got)
    kept = spark.read.parquet(folders.table("frequent_labels")).groupBy("batch_id").count().collect()
    assert len(kept) > 3 and max(r["count"] for r in kept) <= size + 1
