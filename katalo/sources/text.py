"""Reading raw dump files: text lines and key/value SequenceFiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a file, folder or glob as ``line``; LF, CR and CRLF all end a line.

    Malformed UTF-8 bytes become U+FFFD, as a Java text reader would decode them.
    """
    return spark.read.text(path).select(F.make_valid_utf8("value").alias("line"))


def read_lines_numbered(spark: SparkSession, path: str) -> DataFrame:
    """Lines of one small side file (such as a skip list) with 1-based ``line_no``.

    Read as one whole file per row, so the numbering needs no ordering step.
    """
    whole = spark.read.option("wholetext", "true").text(path)
    lines = F.split(F.regexp_replace("value", r"(\r\n|\r|\n)\z", ""), r"\r\n|\r|\n", -1)
    return whole.select(F.posexplode(lines).alias("pos", "value")).select(
        (F.col("pos") + 1).alias("line_no"), "value"
    )


def read_commodity_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """A (LongWritable, Text) commodity dump as ``rec_key bigint, value string``."""
    pairs = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text")
    return spark.createDataFrame(pairs, "rec_key bigint, value string")
