"""Writers: text layout, shard placement and key/value round trips."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from katalo.sources import sinks


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="katalo-sink-"), name)


def test_kv_text_round_trip(spark):
    df = spark.createDataFrame([(3, "tea cups"), (1, " padded "), (2, "")], "cnt bigint, label string")
    path = fresh("kv")
    sinks.write_kv_text(df.orderBy("cnt"), path, "cnt", "label")
    files = sorted(glob.glob(os.path.join(path, "part-*")))
    text = ""
    for name in files:
        with open(name, encoding="utf-8") as fh:
            text += fh.read()
    assert text.split("\n") == ["1\t padded ", "2\t", "3\ttea cups", ""]


def test_sharded_layout(spark):
    ids = [10, 11, 12, -5, 2147483647, 7, 0]
    df = spark.createDataFrame([(i, f"doc{i}") for i in ids], "shop_id int, document string")
    path = fresh("shards")
    sinks.write_sharded(df, path, "shop_id", "document", shards=3)
    for shard in range(3):
        (name,) = glob.glob(os.path.join(path, f"part-{shard:05d}-*"))
        with open(name, encoding="utf-8") as fh:
            keys = [int(line.split("\t")[0]) for line in fh.read().splitlines()]
        want = sorted(i for i in ids if (i & 0x7FFFFFFF) % 3 == shard)
        assert keys == want


def test_sequence_file_round_trip(spark):
    df = spark.createDataFrame([("tea", 3), ("", 1), ("红色", 2147483647)], "label string, cnt bigint")
    path = fresh("seq")
    sinks.write_sequence_file(df, path, "label", "cnt")
    back = sinks.read_sequence_file(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_sequence_file_refuses_wide_counts(spark):
    df = spark.createDataFrame([("big", 2147483648)], "label string, cnt bigint")
    with pytest.raises(Exception, match="does not fit 32 bits"):
        sinks.write_sequence_file(df, fresh("seq-wide"), "label", "cnt")


def test_record_file_takes_keys_of_any_size(spark):
    from katalo.sources.text import read_commodity_sequence_file

    df = spark.createDataFrame([(1, "tea"), (-(2**63), ""), (2**31 - 1, "红色"), (2**31, "a\x01\nb"), (2**63 - 1, "cup")], "rec_key bigint, value string")
    path = fresh("records")
    sinks.write_record_file(df.repartition(3), path, "rec_key", "value")
    assert sorted(tuple(r) for r in read_commodity_sequence_file(spark, path).collect()) == sorted(tuple(r) for r in df.collect())
    with pytest.raises(Exception, match="null rec_key"):
        sinks.write_record_file(df.union(spark.sql("SELECT CAST(NULL AS BIGINT), 'x'")), fresh("records"), "rec_key", "value")


def test_skip_list_from_a_pattern_file(spark):
    from katalo.functions.patterns import load_skip_list, skip_list_from_text
    from katalo.sources.text import read_lines_numbered

    path = fresh("patterns.txt")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("[★【】/ ]+\r\n&[a-z]+;\r\n\r\n[-.*=]{2,}\r\n&[a-z]+;\r\n")
    rows = skip_list_from_text(read_lines_numbered(spark, path), "decor")
    assert load_skip_list(rows, "decor") == ["[★【】/ ]+", "&[a-z]+;", "[-.*=]{2,}"]
