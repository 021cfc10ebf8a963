"""Counting and per-key concatenation."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def count_by(df: DataFrame, *keys: str, name: str = "cnt") -> DataFrame:
    """Rows per key as a 64-bit count; partial counts are combined before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def concat_sorted_by_key(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """One row per key: its non-empty values sorted by UTF-8 bytes, joined by single spaces.

    Repeated values are kept. Values are first counted per (key, value), so a
    key holding a large share of the rows is spread over many tasks and only
    its distinct values meet in the last step; each repeat is expanded again
    when the text is built. A key whose values are all empty gives ''.
    """
    pieces = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    return _assemble(pieces, key, value, out)


def concat_counted(pieces: DataFrame, key: str, value: str, count: str, out: str) -> DataFrame:
    """As :func:`concat_sorted_by_key`, from rows already counted per (key, value)."""
    return _assemble(pieces.groupBy(key, value).agg(F.sum(count).alias("_n")), key, value, out)


def _assemble(pieces: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Build the text from unique (key, value, _n) rows."""
    grouped = pieces.groupBy(key).agg(
        F.collect_list(
            F.when(F.col(value) != "", F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))
        ).alias("_pieces")
    )
    text = F.array_join(
        F.flatten(
            F.transform(F.array_sort("_pieces"), lambda p: F.array_repeat(p["v"], p["n"].cast("int")))
        ),
        " ",
    )
    return grouped.select(key, text.alias(out))
