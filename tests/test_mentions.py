"""Labels in lines and titles against a search of every line for every label."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from katalo.operators.records import category_records, commodity_records
from katalo.plans import inputs, mentions
from katalo.plans.shops import shop_label_counts_job
from tests.conftest import data_dir


def tokens_of(spark, folder, texts):
    """Tokens of each distinct text, cleaned and cut as labels are."""
    d = data_dir(folder)
    decor, seg = inputs.skip_list(spark, d, inputs.DECOR), inputs.segmenter(spark, d)
    rows = spark.createDataFrame([(t,) for t in set(texts)], "t string")
    return {r.t: (r.clean, tuple(r.tokens)) for r in rows.select("t", mentions.cleaned("t", decor).alias("clean")).withColumn("tokens", seg("clean")).collect()}


def runs(tokens, sizes):
    return {tokens[i : i + n] for n in sizes if n <= len(tokens) for i in range(len(tokens) - n + 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_label_mentions(spark, folder):
    d = data_dir(folder)
    shops = defaultdict(set)
    for r in shop_label_counts_job(spark, d).collect():
        shops[r.label].add(r.shop_id)
    seg = inputs.segmenter(spark, d)
    labels = {r.label: tuple(r.tokens) for r in spark.createDataFrame([(x,) for x in shops], "label string").withColumn("tokens", seg("label")).collect()}
    sizes = {len(t) for t in labels.values()} - {0}
    lines = [r.line for r in inputs.text_lines(spark, d).collect() if r.line is not None]
    cut = tokens_of(spark, folder, lines)
    found = Counter(run for line in lines for run in runs(cut[line][1], sizes))
    want = {label: (found[t], len(shops[label])) for label, t in labels.items() if t}
    got = mentions.label_mentions_job(spark, d).collect()
    assert {r.label: (r.lines, r.shops) for r in got} == want and len(got) == len(want) and sum(found[t] for t in labels.values()) > 1000


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_commodity_categories(spark, folder):
    d = data_dir(folder)
    titles = {}
    valid = {r.rec_key: r.commodity_id for r in commodity_records(inputs.commodity_dump(spark, d)).collect()}
    for r in inputs.commodity_dump(spark, d).orderBy("rec_key").collect():
        if r.rec_key in valid:
            titles[valid[r.rec_key]] = r.value.split("\x01")[1]
    records = [(r.category_id, r.label) for r in category_records(inputs.category_lines(spark, d)).collect()]
    cut = tokens_of(spark, folder, [*titles.values(), *(label for _, label in records)])
    pairs = Counter((category, *cut[label]) for category, label in records)
    by_tokens = defaultdict(list)
    for (category, label, tokens), n in pairs.items():
        by_tokens[tokens].append((-len(tokens), -n, category, label.encode(), label))
    sizes = {len(t) for t in by_tokens} - {0}
    want = {}
    for commodity, title in titles.items():
        best = min((min(by_tokens[run]) for run in runs(cut[title][1], sizes) if run in by_tokens), default=None)
        want[commodity] = (best[2], best[4]) if best else (None, None)
    got = {r.commodity_id: (r.category_id, r.label) for r in mentions.commodity_categories_job(spark, d).collect()}
    assert got == want and any(c is not None for c, _ in want.values())


def test_sequences_of_every_size(spark):
    text = [str(i % 7) for i in range(40)]
    wanted = [text[i : i + n] for n in (1, 2, 3, 5, 8, 13, 31) for i in (0, 3)] + [["0", "2"], ["6", "0", "1", "3"], []]
    keys, sizes = mentions.sequence_keys(spark.createDataFrame([(w,) for w in wanted], "tokens array<string>"))
    texts = spark.createDataFrame([(1, text), (2, text[:2]), (3, []), (4, ["0", None, "2"])], "id long, tokens array<string>")
    found = mentions.sequences_found(texts, keys, sizes, "id").join(keys, mentions.KEY).groupBy("id").agg(F.collect_set("tokens").alias("t")).collect()
    joined = lambda t: f" {' '.join(map(str, t))} "
    want = {r.id: {joined(w) for w in wanted if w and joined(w) in joined(r.tokens)} for r in texts.collect()}
    assert {r.id: {joined(t) for t in r.t} for r in found} == {i: w for i, w in want.items() if w}


def test_runs_that_only_start_like_a_sequence_do_not_go_on(spark):
    word = [f"w{i}" for i in range(64)]
    keys, sizes = mentions.sequence_keys(spark.createDataFrame([(word[:n],) for n in range(32, 64)], "tokens array<string>"))
    texts = spark.createDataFrame([(i, [*word[:32], *[f"x{i}"] * 40]) for i in range(20)] + [(0, word[:32])], "id long, tokens array<string>")
    found = mentions.sequences_found(texts, keys, sizes, "id").collect()
    assert sorted((r.id, r.size) for r in found) == [(i, 32) for i in range(20)]
