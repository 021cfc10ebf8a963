"""Parsing delimited records into typed rows, with a reason for every rejected row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from katalo.operators.project import evaluate_once
from katalo.functions.text import (
    RECORD_SEP,
    TAB,
    attribute_path,
    field,
    parse_int,
    split_fields,
    trim_controls,
)

CATEGORY_ARITY = 4
COMMODITY_MIN_FIELDS = 65
COMMODITY_ID_FIELD = 0
COMMODITY_PATH_FIELDS = (60, 61, 62, 63, 64)


def with_fields(df: DataFrame, col: str = "line", sep: str = TAB, out: str = "fields") -> DataFrame:
    """Add ``out``: ``col`` split on ``sep`` with trailing empty fields dropped (computed once per row)."""
    return evaluate_once(df, **{out: split_fields(col, sep)})


def four_field_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Non-null lines with exactly four tab-separated fields, ``fields`` added."""
    return with_fields(lines.where(F.col(col).isNotNull()), col).where(
        F.size("fields") == CATEGORY_ARITY
    )


def raw_label(fields: str | Column = "fields") -> Column:
    """Field 4 of a category record stripped of characters at or below U+0020."""
    return trim_controls(field(fields, 3))


def category_parse(lines: DataFrame) -> DataFrame:
    """Every category line with its parsed fields and the first failing check (``reason``).

    Checks, in order: 'null_line', 'field_count' (not exactly four fields),
    'bad_category_id', 'bad_parent_id' (64-bit), 'bad_shop_id' (32-bit).
    ``reason`` is NULL for a valid line.
    """
    parsed = with_fields(
        lines.select("line_id", "file_name", "line_no", "arrived_at", "line"), "line"
    ).select(
        "*",
        parse_int(field("fields", 0), "bigint").alias("category_id"),
        parse_int(field("fields", 1), "bigint").alias("parent_id"),
        parse_int(field("fields", 2), "int").alias("shop_id"),
        raw_label().alias("label"),
    )
    reason = (
        F.when(F.col("line").isNull(), F.lit("null_line"))
        .when(F.size("fields") != CATEGORY_ARITY, F.lit("field_count"))
        .when(F.col("category_id").isNull(), F.lit("bad_category_id"))
        .when(F.col("parent_id").isNull(), F.lit("bad_parent_id"))
        .when(F.col("shop_id").isNull(), F.lit("bad_shop_id"))
    )
    return parsed.withColumn("reason", reason)


def category_records(lines: DataFrame) -> DataFrame:
    """Valid category lines as typed records (one row per line, repeats kept)."""
    return category_parse(lines).where(F.col("reason").isNull()).select(
        "line_id", "category_id", "parent_id", "shop_id", "label"
    )


def category_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot become records, with the first failing check and the raw line."""
    return category_parse(lines).where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "reason", "line"
    )


def shop_lines(lines: DataFrame) -> DataFrame:
    """Lines the shop-document job accepts: four fields and a valid 32-bit shop id.

    Adds ``fields`` and ``shop_id``. Fields 1 and 2 are not checked.
    """
    return four_field_lines(lines).withColumn(
        "shop_id", parse_int(field("fields", 2), "int")
    ).where(F.col("shop_id").isNotNull())


def shop_line_rejects(lines: DataFrame) -> DataFrame:
    """Four-field lines that the shop-document job sets aside for a bad shop id."""
    return four_field_lines(lines).where(
        parse_int(field("fields", 2), "int").isNull()
    ).select("line_id", "file_name", "line_no", F.lit("bad_shop_id").alias("reason"), "line")


def commodity_parse(dump: DataFrame) -> DataFrame:
    """Every commodity record with its fields, id, path and first failing check.

    Checks, in order: 'null_value', 'bad_id' (field 0 not a 64-bit integer),
    'too_short' (fewer than 65 fields once trailing empty fields are dropped).
    A value of separators only has no field; an empty one has one, empty field.
    """
    parsed = with_fields(dump.select("rec_key", "value"), "value", RECORD_SEP).select(
        "*",
        F.when(F.col("value") == "", 1).otherwise(F.size("fields")).alias("n_fields"),
        parse_int(field("fields", COMMODITY_ID_FIELD), "bigint").alias("commodity_id"),
        *[field("fields", i).alias(f"attr{i}") for i in COMMODITY_PATH_FIELDS],
    )
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("commodity_id").isNull(), F.lit("bad_id"))
        .when(F.col("n_fields") < COMMODITY_MIN_FIELDS, F.lit("too_short"))
    )
    return parsed.withColumn("reason", reason).withColumn(
        "path", attribute_path(*[F.col(f"attr{i}") for i in COMMODITY_PATH_FIELDS])
    )


def commodity_records(dump: DataFrame) -> DataFrame:
    """Valid commodity records: id, the five path fields and the attribute path."""
    return commodity_parse(dump).where(F.col("reason").isNull()).select(
        "rec_key", "commodity_id", *[f"attr{i}" for i in COMMODITY_PATH_FIELDS], "path"
    )


def commodity_rejects(dump: DataFrame) -> DataFrame:
    """Records that are null, have a bad id or are too short, with the reason."""
    return commodity_parse(dump).where(F.col("reason").isNotNull()).select(
        "rec_key", "reason", F.when(F.col("value").isNotNull(), F.col("n_fields")).cast("int").alias("n_fields")
    )


def require_valid(parsed: DataFrame, what: str) -> DataFrame:
    """Fail the job at the first invalid row instead of dropping it (the strict mode)."""
    check = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(F.concat(F.lit(f"invalid {what}: "), F.col("reason"))),
    )
    return parsed.where(check.isNull())
