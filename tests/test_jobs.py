"""Jobs without a SQL restatement: bounds of the estimates, brute-force checks and plan shape."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from katalo.functions.patterns import load_skip_list
from katalo.plans import categories, inputs, labels, shops, skiplists
from tests.conftest import data_dir

SF = "sf0.01"


@pytest.fixture(scope="module")
def d():
    return data_dir(SF)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_skip_list_check(spark, d):
    rows = {(r["list_name"], r["line_no"]): (r["status"], r["apply_order"])
            for r in skiplists.skip_list_check_job(spark, d).collect()}
    assert rows[("broken", 1)][0] == "invalid"  # unclosed class
    assert rows[("broken", 2)][0] == "applied"  # lookbehind is valid Java
    assert rows[("broken", 3)][0] == "invalid"  # bad repetition range
    assert rows[("entities", 4)] == ("blank", None)
    assert rows[("entities", 5)] == ("repeat", None)
    assert [rows[("decor", i)] for i in range(1, 5)] == [("applied", i) for i in range(1, 5)]


def test_jobs_refuse_a_list_with_invalid_patterns(spark, d):
    with pytest.raises(ValueError, match="invalid regular expressions"):
        load_skip_list(inputs.skip_patterns(spark, d), "broken")
    assert load_skip_list(inputs.skip_patterns(spark, d), "entities") == ["&[a-z]+;", "&#[0-9]+;", "&#x[0-9a-fA-F]+;"]


def test_distinct_label_estimates_within_bounds(spark, d):
    est = {r[0]: r[1] for r in shops.approx_distinct_labels_per_shop_job(spark, d).collect()}
    exact = {r["shop_id"]: r["labels"] for r in shops.shop_profile_job(spark, d).collect()}
    assert est.keys() == exact.keys()
    errs = [abs(est[s] - exact[s]) / exact[s] for s in exact]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_precise_label_estimates_of_many_small_shops(spark):
    lines = spark.range(6000).select("id", F.format_string("1\t0\t%d\tlabel %d\x02", F.floor(F.col("id") / 3), F.col("id") % 2).alias("line"))
    lines = lines.union(spark.createDataFrame([(6000, "1\t0\t7000\t\x02")], lines.schema)).withColumnRenamed("id", "line_id")
    est = shops.distinct_labels_estimate(lines, [], rsd=0.001).collect()
    assert {r.shop_id: r.labels_est for r in est} == {**dict.fromkeys(range(2000), 2), 7000: 1}


def test_frequent_labels_bounds(spark, d):
    got = {r["label"]: r["cnt_est"] for r in labels.approx_frequent_labels_job(spark, d).collect()}
    exact = {r["label"]: r["cnt"] for r in labels.label_frequency_job(spark, d).collect()}
    n = sum(exact.values())
    assert all(lab in got for lab, c in exact.items() if c >= 0.001 * n)
    assert all(exact[lab] >= 0.0005 * n and abs(c - exact[lab]) <= 0.0001 * n for lab, c in got.items())


def test_label_length_quantiles_rank_error(spark, d):
    decor = inputs.skip_list(spark, d, inputs.DECOR)
    lengths = defaultdict(list)
    for r in shops.cleaned_shop_lines(inputs.category_lines(spark, d), decor).select(
            "shop_id", F.char_length("label").alias("n")).collect():
        lengths[r[0]].append(r[1])
    for r in shops.approx_label_length_quantiles_job(spark, d).collect():
        xs = sorted(lengths[r["shop_id"]])
        assert r["max_len"] == xs[-1]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in xs
            target = math.ceil(q * len(xs))
            lo = xs.index(v) + 1
            hi = len(xs) - xs[::-1].index(v)
            slack = 0.01 * len(xs) + 1
            assert lo - slack <= target <= hi + slack


def test_similar_shops_against_brute_force(spark, d):
    got = sorted((r[0], r[1], r[2], round(r[3], 9)) for r in shops.similar_shops_job(spark, d).collect())
    vec = defaultdict(dict)
    for r in shops.shop_token_weights_job(spark, d).collect():
        if r["weight"] != 0:
            vec[r["shop_id"]][r["token"]] = r["weight"]
    norm = {s: math.sqrt(sum(x * x for x in v.values())) for s, v in vec.items()}
    want = []
    for a in vec:
        sims = []
        for b in vec:
            if a != b:
                dot = sum(x * vec[b].get(t, 0.0) for t, x in vec[a].items())
                if dot > 0:
                    sims.append((-dot / (norm[a] * norm[b]), b))
        for i, (s, b) in enumerate(sorted(sims)[:5]):
            want.append((a, i + 1, b, round(-s, 9)))
    assert got == sorted(want)


def test_gap_candidates_against_brute_force(spark, d):
    import regex

    decor = inputs.skip_list(spark, d, inputs.DECOR)
    seg = inputs.segmenter(spark, d)
    dictionary = set(seg.words)
    han = regex.compile(r"\p{Han}")
    occ, where = Counter(), defaultdict(set)
    lines = shops.segmented_shop_lines(inputs.category_lines(spark, d), decor, seg).select("shop_id", "tokens")
    for r in lines.collect():
        run = []
        for tok in list(r["tokens"]) + [None]:
            if tok is not None and len(tok) == 1 and han.match(tok) and tok not in dictionary:
                run.append(tok)
                continue
            if len(run) >= 2:
                occ["".join(run)] += 1
                where["".join(run)].add(r["shop_id"])
            run = []
    got = {r[0]: (r[1], r[2]) for r in shops.dictionary_gap_candidates_job(spark, d).collect()}
    assert got == {c: (n, len(where[c])) for c, n in occ.items()}


def test_category_records_and_rejects_partition_the_lines(spark, d):
    total = inputs.category_lines(spark, d).count()
    assert categories.category_records_job(spark, d).count() + categories.category_line_rejects_job(spark, d).count() == total


def test_results_do_not_depend_on_partitioning(spark, d):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in shops.shop_documents_job(spark, d).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in shops.shop_documents_job(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_top_n_plans_as_take_ordered(spark, d):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "TakeOrderedAndProject" in plan_text(labels.top_labels_job(spark, d))
        plan = plan_text(shops.top_labels_per_shop_job(spark, d))
        assert "WindowGroupLimit" in plan
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_counts_combine_before_the_shuffle(spark, d):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(labels.label_frequency_job(spark, d))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "partial_count" in plan
    assert "PushedFilters: [IsNotNull(line)]" in plan
