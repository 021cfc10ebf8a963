"""Small invented inputs with known answers, covering the rules one at a time."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from katalo.functions.segment import Segmenter
from katalo.functions.text import parse_int, scrub, trim_controls, whitespace_tokens
from katalo.plans import commodities, labels, shops
from katalo.sources.text import read_lines

# Skip patterns used throughout: decoration run (with a space), HTML entity, punctuation run.
PATTERNS = ["[★【】/ ]+", "&[a-z]+;", "[-.*=]{2,}"]

# Invented category dump lines (made up for the tests), one per rule they exercise.
CATEGORY_LINES = [
    "1\t0\t10\tTea Cups\x02",
    "2\t1\t10\ttea cups\x02",
    "3\t0\t11\t Tea Cups \x02",
    "4\t0\t11\t&amp;红色雨伞\x02",
    "5\t4\t11\t红色雨伞\x02",
    "6\t0\t12\t★Sale--Now\x02",
    "7\t0\t12\t\x02",
    "8\t0\t12\t",
    "9\t0\t12\tMugs\t\t",
    "10\t0\t12\tMugs\textra",
    "11\t0\tx13\tMugs\x02",
    "",
]


def category_df(spark, lines=CATEGORY_LINES):
    when = dt.datetime(2026, 12, 1, 3, 0, 0)
    rows = [(i + 1, "catdump/dt=2026-11-30/part-0", i, when, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, arrived_at timestamp, line string")


def text_df(spark, lines):
    rows = [(i + 1, "texts/dt=2026-11-30/part-0", dt.datetime(2026, 12, 1), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, arrived_at timestamp, line string")


def pairs(df, a, b):
    return [(r[a], r[b]) for r in df.collect()]


def test_label_frequency_defaults(spark):
    got = pairs(labels.label_frequency(category_df(spark)), "cnt", "label")
    assert got == [(1, ""), (1, "&amp;红色雨伞"), (1, "tea cups"), (1, "★Sale--Now"), (1, "红色雨伞"),
                   (2, "Mugs"), (2, "Tea Cups")]


def test_label_frequency_lowercased(spark):
    got = pairs(labels.label_frequency(category_df(spark), case_sensitive=False), "cnt", "label")
    assert got == [(1, ""), (1, "&amp;红色雨伞"), (1, "★sale--now"), (1, "红色雨伞"), (2, "mugs"), (3, "tea cups")]


def test_label_frequency_lowercased_with_patterns(spark):
    got = pairs(labels.label_frequency(category_df(spark), False, PATTERNS), "cnt", "label")
    assert got == [(1, ""), (1, "salenow"), (2, "mugs"), (2, "红色雨伞"), (3, "teacups")]


def test_label_frequency_from_crlf_file(spark):
    folder = tempfile.mkdtemp(prefix="katalo-lines-")
    path = os.path.join(folder, "dump.txt")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\r\n".join(CATEGORY_LINES) + "\r\n")
    lines = read_lines(spark, path).withColumn("line_id", F.monotonically_increasing_id())
    got = sorted(pairs(labels.label_counts(lines), "cnt", "label"))
    want = sorted(pairs(labels.label_frequency(category_df(spark)), "cnt", "label"))
    assert got == want


def test_top_labels(spark):
    got = [tuple(r) for r in labels.label_frequency(category_df(spark), top=3).collect()]
    assert got == [(1, 2, "Mugs"), (2, 2, "Tea Cups"), (3, 1, "")]


def test_shop_documents_with_dictionary(spark):
    seg = Segmenter(spark, ["红色", "雨伞"])
    got = sorted(pairs(shops.shop_documents(category_df(spark), PATTERNS, seg), "shop_id", "document"))
    assert got == [(10, "tea cups tea cups"), (11, "tea cups 红色 雨伞 红色 雨伞"), (12, "mugs sale now")]


def test_shop_documents_without_dictionary(spark):
    got = dict(pairs(shops.shop_documents(category_df(spark), PATTERNS, Segmenter(spark, None)), "shop_id", "document"))
    assert got[11] == "tea cups 红 色 雨 伞 红 色 雨 伞"


def test_shop_documents_strict_mode_stops_at_bad_shop_id(spark):
    with pytest.raises(Exception, match="invalid shop id"):
        shops.shop_documents(category_df(spark), PATTERNS, None, on_error="fail").collect()


def test_shop_documents_case_sensitive(spark):
    got = dict(pairs(shops.shop_documents(category_df(spark), [], None, case_sensitive=True), "shop_id", "document"))
    assert got[10] == "Tea Cups tea cups"


def test_shop_shards(spark):
    from katalo.operators.records import shop_lines

    got = sorted(tuple(r) for r in shops.shop_shards(shop_lines(category_df(spark))).collect())
    assert got == [(10, 1, 1), (11, 2, 1), (12, 0, 1)]


def commodity_df(spark):
    tails = [
        ("5000000001", ["a", "b", "c", "d", "e"]),
        ("5000000001", ["p", "q", "r", "", "t"]),
        ("7", ["", "", "", "", "z"]),
        ("8", ["a", "b", "c", "d", ""]),
        ("9", ["a", "b", "c", "d", "", "x"]),
        ("id?", ["a", "b", "c", "d", "e"]),
    ]
    rows = [(2**31 + i, "\x01".join([cid] + [""] * 59 + tail)) for i, (cid, tail) in enumerate(tails)]
    return spark.createDataFrame(rows, "rec_key bigint, value string")


def test_commodity_paths_drop(spark):
    got = pairs(commodities.commodity_paths(commodity_df(spark)), "commodity_id", "paths")
    assert got == [(7, "//z"), (9, "a/b/cd"), (5000000001, "a/b/cde p/q/rt")]


def test_commodity_paths_fail(spark):
    with pytest.raises(Exception, match="invalid commodity record"):
        commodities.commodity_paths(commodity_df(spark), on_error="fail").collect()


def test_commodity_rejects(spark):
    from katalo.operators.records import commodity_rejects

    got = sorted((r["reason"], r["n_fields"]) for r in commodity_rejects(commodity_df(spark)).collect())
    assert got == [("bad_id", 65), ("too_short", 64)]


@pytest.mark.parametrize("use_regex", [True, False])
@pytest.mark.parametrize("text,words_,want", [
    ("红色雨伞架XL 2件", None, ["红", "色", "雨", "伞", "架", "XL", "2", "件"]),
    ("红色雨伞架XL 2件", ["红色", "雨伞", "雨伞架"], ["红色", "雨伞架", "XL", "2", "件"]),
    ("café-au-lait", None, ["café", "au", "lait"]),
    ("★★", None, []),
    ("a 雨伞 b", [" 雨伞", "a.b"], ["a", " 雨伞", "b"]),
])
def test_segmentation(spark, use_regex, text, words_, want):
    seg = Segmenter(spark, words_, regex_limit=10**6 if use_regex else 0)
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(seg("t").alias("tokens")).collect()[0]["tokens"] == want


def test_scrub_applies_patterns_in_turn(spark):
    df = spark.createDataFrame([("a-★-b",)], "s string")
    assert df.select(scrub("s", ["[=★ ]+", "[-.*=]{2,}"])).collect()[0][0] == "ab"
    assert df.select(scrub("s", ["[-.*=]{2,}", "[=★ ]+"])).collect()[0][0] == "a--b"


def test_trim_controls(spark):
    df = spark.createDataFrame([("\x00x\x1f ",), ("　x ",)], "s string")
    assert [r[0] for r in df.select(trim_controls("s")).collect()] == ["x", "　x "]


def test_parse_int(spark):
    good = spark.createDataFrame([("+7",), ("007",), ("-7",)], "s string")
    assert [r[0] for r in good.select(parse_int("s")).collect()] == [7, 7, -7]
    bad = spark.createDataFrame([(" 7",), ("7\x02",), ("7.0",), ("2147483648",), ("",), ("７",), ("7\n",)], "s string")
    assert [r[0] for r in bad.select(parse_int("s")).collect()] == [None] * 7


def test_whitespace_tokens(spark):
    df = spark.createDataFrame([("a\x0bb\fc\x02",)], "s string")
    assert df.select(whitespace_tokens("s")).collect()[0][0] == ["a\x0bb", "c\x02"]
