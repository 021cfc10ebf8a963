"""Regex skip lists: validation and loading in apply order.

A skip list is a small, fixed side input (one row per line of a list file).
Its applied patterns become literals in the query plan, so every task
compiles each regex once and the text never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

BLANK, INVALID, REPEAT, APPLIED = "blank", "invalid", "repeat", "applied"


def is_java_regex(pattern: Column) -> Column:
    """True when ``pattern`` compiles as a Java regular expression (the dialect Spark uses)."""
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern)
    return compiled.isNotNull()


def check_skip_lists(patterns: DataFrame) -> DataFrame:
    """Mark each skip-list row 'blank', 'invalid', 'repeat' or 'applied'.

    A pattern repeats when the same text already occurs at a smaller line of
    the same list. ``apply_order`` numbers the applied rows of each list by line.
    """
    first = Window.partitionBy("list_name", "pattern").orderBy("line_no")
    status = (
        F.when(F.col("pattern") == "", F.lit(BLANK))
        .when(~is_java_regex(F.col("pattern")), F.lit(INVALID))
        .when(F.row_number().over(first) > 1, F.lit(REPEAT))
        .otherwise(F.lit(APPLIED))
    )
    checked = patterns.select("pattern_id", "list_name", "line_no", "pattern", status.alias("status"))
    order = Window.partitionBy("list_name", "status").orderBy("line_no")
    return checked.select(
        "pattern_id",
        "list_name",
        "line_no",
        "status",
        F.when(F.col("status") == APPLIED, F.row_number().over(order)).cast("int").alias("apply_order"),
    )


def load_skip_list(patterns: DataFrame, list_name: str) -> list[str]:
    """The applied patterns of one list, in apply order.

    Blank rows are skipped and a repeated pattern applies once, at its first
    line. A list holding any invalid pattern is refused.
    """
    # One small scan of a bounded side input; the same rules as check_skip_lists.
    rows = (
        patterns.where((F.col("list_name") == list_name) & (F.col("pattern") != ""))
        .select("line_no", "pattern", is_java_regex(F.col("pattern")).alias("valid"))
        .collect()
    )
    bad = sorted((r["line_no"], r["pattern"]) for r in rows if not r["valid"])
    if bad:
        raise ValueError(f"skip list {list_name!r} holds invalid regular expressions at lines {bad}")
    applied: list[str] = []
    for r in sorted(rows, key=lambda r: r["line_no"]):
        if r["pattern"] not in applied:
            applied.append(r["pattern"])
    return applied


def load_skip_lists(patterns: DataFrame, list_names: Sequence[str]) -> list[str]:
    """Several lists as one: each after the other, a repeated pattern only at its first place."""
    return list(dict.fromkeys(p for name in list_names for p in load_skip_list(patterns, name)))


def skip_list_from_text(lines: DataFrame, list_name: str) -> DataFrame:
    """Turn the lines of a pattern file into skip-list rows (one regex per line).

    ``lines`` holds ``value`` and ``line_no`` (1-based); see
    :func:`katalo.sources.text.read_lines_numbered`.
    """
    return lines.select(
        F.col("line_no").cast("int").alias("pattern_id"),
        F.lit(list_name).alias("list_name"),
        F.col("line_no").cast("int").alias("line_no"),
        F.col("value").alias("pattern"),
    )
