"""The per-batch changelog table behind the streaming upserts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql.types import LongType, StringType, StructField, StructType

from katalo.streaming import changelog

SCHEMA = StructType([StructField("label", StringType()), StructField("cnt", LongType())])


def test_latest_row_per_key_replay_and_compaction(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="katalo-log-"), "counts")
    assert changelog.read_latest(spark, table, SCHEMA, ["label"]).count() == 0
    changelog.write_batch(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), table, 0)
    changelog.write_batch(spark.createDataFrame([("a", 5)], SCHEMA), table, 1)
    # a replayed batch replaces its own rows instead of adding to them
    changelog.write_batch(spark.createDataFrame([("a", 6), ("c", 1)], SCHEMA), table, 1)
    want = [("a", 6), ("b", 2), ("c", 1)]
    # Made up for the test: a third run of the batch that was cut short before its end.
    cut_short = os.path.join(changelog.batch_path(table, 1), f"{changelog.ATTEMPT}={2**62}")
    spark.createDataFrame([("a", 7)], SCHEMA).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(cut_short)
    assert sorted(tuple(r) for r in changelog.read_latest(spark, table, SCHEMA, ["label"]).collect()) == want
    changelog.compact(spark, table, SCHEMA, ["label"], 1)
    assert sorted(tuple(r) for r in changelog.read_latest(spark, table, SCHEMA, ["label"]).collect()) == want
    # the stream's next batch still counts
    changelog.write_batch(spark.createDataFrame([("a", 9)], SCHEMA), table, 2)
    assert dict(tuple(r) for r in changelog.read_latest(spark, table, SCHEMA, ["label"]).collect()) == {"a": 9, "b": 2, "c": 1}
    changelog.compact(spark, table, SCHEMA, ["label"], 2)
    changelog.write_batch(spark.createDataFrame([("c", 0)], SCHEMA), table, 3)
    assert dict(tuple(r) for r in changelog.read_latest(spark, table, SCHEMA, ["label"]).collect()) == {"a": 9, "b": 2, "c": 0}
