"""Category label frequency jobs over the category dumps.

A category line is ``category_id <TAB> parent_id <TAB> shop_id <TAB> label``.
These jobs count labels of the lines with exactly four fields (after
trailing empty fields are dropped), optionally lowercasing and scrubbing the
whole line first, and rank, date or compare the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from katalo.functions.text import dump_day, fold_case, scrub, split_fields, trim_controls
from katalo.operators.aggregate import count_by
from katalo.operators.project import evaluate_once
from katalo.operators.ranking import top_n
from katalo.operators.records import CATEGORY_ARITY, four_field_lines, raw_label
from katalo.plans import inputs
from katalo.session import checkpoint_dir
from katalo.plans.reference_sql import APPLIED_PATTERNS, CATEGORY_FIELDS, JAVA_LOWER, STRIP, scrub_cte

INT32_MAX = 2_147_483_647


def labelled_lines(lines: DataFrame, case_sensitive: bool = True,
                   patterns: Sequence[str] = ()) -> DataFrame:
    """Four-field lines with ``label``; the whole line is case-folded and scrubbed first.

    Scrubbing before the split means a deleted tab or an emptied last field
    changes which lines survive.
    """
    cleaned = scrub(fold_case("line", case_sensitive), patterns, "")
    present = lines.where(F.col("line").isNotNull())
    return (
        evaluate_once(evaluate_once(present, _clean=cleaned), fields=split_fields("_clean"))
        .drop("_clean")
        .where(F.size("fields") == CATEGORY_ARITY)
        .withColumn("label", raw_label())
    )


def label_counts(lines: DataFrame, case_sensitive: bool = True,
                 patterns: Sequence[str] = ()) -> DataFrame:
    """``(cnt, label)`` for every distinct label, unordered."""
    return count_by(labelled_lines(lines, case_sensitive, patterns).select("label"), "label").select(
        "cnt", "label"
    )


def label_frequency(lines: DataFrame, case_sensitive: bool = True,
                    patterns: Sequence[str] = (), top: int | None = None) -> DataFrame:
    """Label counts from least to most frequent, ties by label bytes.

    With ``top=n``, the n most frequent labels instead (most frequent first).
    """
    counts = label_counts(lines, case_sensitive, patterns)
    if top is not None:
        return top_n(counts, top, [F.desc("cnt"), F.asc("label")]).select("rank", "cnt", "label")
    return counts.orderBy("cnt", "label")


def label_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive label counts with no skip list, least frequent first."""
    return label_frequency(inputs.category_lines(spark, data_dir))


def label_frequency_cleaned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts after lowercasing and deleting the 'decor' skip list from whole lines."""
    decor = inputs.skip_list(spark, data_dir, inputs.DECOR)
    return label_frequency(inputs.category_lines(spark, data_dir), case_sensitive=False, patterns=decor)


def top_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent labels, ranked, ties broken by label bytes."""
    return label_frequency(inputs.category_lines(spark, data_dir), top=10)


def label_daily_counts(lines: DataFrame) -> DataFrame:
    """Label counts per dump day (the ``dt=`` partition of the file, not the arrival)."""
    labelled = labelled_lines(lines).select(dump_day("file_name").alias("day"), "label")
    return count_by(labelled, "day", "label")


def label_daily_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_daily_counts(inputs.category_lines(spark, data_dir))


def label_first_seen(lines: DataFrame) -> DataFrame:
    """First dump day, first arrival, days present and line count of every label."""
    labelled = labelled_lines(lines).select(
        "label", dump_day("file_name").alias("day"), "arrived_at"
    )
    # Pre-aggregate per (label, day) so the distinct-day count needs no second pass over lines.
    per_day = labelled.groupBy("label", "day").agg(
        F.min("arrived_at").alias("first_arrival"), F.count(F.lit(1)).alias("lines")
    )
    return per_day.groupBy("label").agg(
        F.min("day").alias("first_day"),
        F.min("first_arrival").alias("first_arrival"),
        F.count("day").alias("days"),
        F.sum("lines").alias("lines"),
    )


def label_first_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_first_seen(inputs.category_lines(spark, data_dir))


def late_files(lines: DataFrame, min_delay_seconds: int = 86_400) -> DataFrame:
    """Dump files that landed at least ``min_delay_seconds`` after the start (00:00 UTC) of their dump day."""
    per_file = lines.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("lines")
    )
    day = dump_day("file_name")
    delay_us = F.unix_micros("arrived_at") - F.unix_date(day).cast("bigint") * 86_400_000_000
    return (
        per_file.withColumn("day", day)
        .withColumn("_delay_us", delay_us)
        .where(F.col("_delay_us") >= F.lit(min_delay_seconds * 1_000_000))
        .select(
            "file_name",
            "day",
            "arrived_at",
            F.floor(F.col("_delay_us") / F.lit(1_000_000)).cast("bigint").alias("late_seconds"),
            "lines",
        )
    )


def late_category_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_files(inputs.category_lines(spark, data_dir))


def label_variants(lines: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Normalized labels reached from two or more distinct raw labels.

    norm = raw label lowercased, scrubbed with ``patterns`` and stripped again.
    """
    raw = four_field_lines(lines).select(raw_label().alias("raw"))
    normed = raw.withColumn("norm", trim_controls(scrub(F.lower("raw"), patterns, "")))
    per_raw = normed.groupBy("norm", "raw").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_raw.groupBy("norm")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").alias("lines"))
        .where(F.col("variants") >= 2)
    )


def label_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decor = inputs.skip_list(spark, data_dir, inputs.DECOR)
    return label_variants(inputs.category_lines(spark, data_dir), decor)


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line texts occurring more than once: copies, first line id and files holding them."""
    per_file = lines.where(F.col("line").isNotNull()).groupBy("line", "file_name").agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_id").alias("_first")
    )
    return (
        per_file.groupBy("line")
        .agg(
            F.sum("_n").alias("copies"),
            F.min("_first").alias("first_line_id"),
            F.count(F.lit(1)).alias("files"),
        )
        .where(F.col("copies") >= 2)
    )


def duplicate_category_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_lines(inputs.category_lines(spark, data_dir))


def label_counts_int32(lines: DataFrame) -> DataFrame:
    """Label counts as 32-bit ints for downstream key/value files; fails rather than wrap."""
    counts = label_counts(lines)
    checked = F.when(
        F.col("cnt") > INT32_MAX,
        F.raise_error(F.concat(F.lit("label count does not fit 32 bits: "), F.col("cnt").cast("string"))),
    ).otherwise(F.col("cnt")).cast("int")
    return counts.select("label", checked.alias("cnt"))


def label_counts_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_counts_int32(inputs.category_lines(spark, data_dir))


def frequent_labels(lines: DataFrame, support: float = 0.001) -> DataFrame:
    """Labels making up at least ``support`` of the four-field lines, with their share.

    Counts are combined map-side, so each task ships one row per label it saw;
    the line total is the sum of the counts.
    """
    checkpoint_dir(lines.sparkSession)
    counts = count_by(labelled_lines(lines).select("label"), "label", name="cnt_est").checkpoint()
    total = counts.agg(F.sum("cnt_est")).scalar()
    return counts.where(F.col("cnt_est") >= F.lit(support) * total).select(
        "label", "cnt_est", (F.col("cnt_est") / total).alias("share")
    )


def approx_frequent_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_labels(inputs.category_lines(spark, data_dir))


# DuckDB reference SQL, restating the rules above; the tests compare the jobs with it.

_DAY_SQL = "CAST(regexp_extract(file_name, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)"

_KEPT_LABELS_SQL = f"""
WITH fl AS (SELECT file_name, arrived_at, {CATEGORY_FIELDS} AS f FROM category_lines WHERE line IS NOT NULL),
kept AS (SELECT file_name, arrived_at, {STRIP.format(x='f[4]')} AS label FROM fl WHERE len(f) = 4)
"""

LABEL_FREQUENCY_SQL = _KEPT_LABELS_SQL + """
SELECT count(*)::BIGINT AS cnt, label FROM kept GROUP BY label ORDER BY cnt, label
"""

LABEL_FREQUENCY_CLEANED_SQL = f"""
WITH RECURSIVE applied AS ({APPLIED_PATTERNS.format(name='decor')}),
src AS (SELECT line_id, {JAVA_LOWER.format(x='line')} AS s0 FROM category_lines WHERE line IS NOT NULL),
{scrub_cte('cl', 'src', 'line_id', 's0', '')},
fl AS (SELECT CASE WHEN rtrim(s, chr(9)) = '' THEN []::VARCHAR[] ELSE string_split(rtrim(s, chr(9)), chr(9)) END AS f
       FROM cl WHERE k = (SELECT count(*) FROM applied))
SELECT count(*)::BIGINT AS cnt, {STRIP.format(x='f[4]')} AS label FROM fl WHERE len(f) = 4
GROUP BY label ORDER BY cnt, label
"""

TOP_LABELS_SQL = _KEPT_LABELS_SQL + """
, c AS (SELECT count(*)::BIGINT AS cnt, label FROM kept GROUP BY label)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, label) AS INTEGER) AS rank, cnt, label
FROM c ORDER BY cnt DESC, label LIMIT 10
"""

LABEL_DAILY_COUNTS_SQL = _KEPT_LABELS_SQL + f"""
SELECT {_DAY_SQL} AS day, label, count(*)::BIGINT AS cnt FROM kept GROUP BY ALL
"""

LABEL_FIRST_SEEN_SQL = _KEPT_LABELS_SQL + f"""
SELECT label, min({_DAY_SQL}) AS first_day, min(arrived_at) AS first_arrival,
       count(DISTINCT {_DAY_SQL})::BIGINT AS days, count(*)::BIGINT AS lines
FROM kept GROUP BY label
"""

LATE_CATEGORY_FILES_SQL = f"""
WITH per_file AS (
  SELECT file_name, {_DAY_SQL} AS day, max(arrived_at) AS arrived_at, count(*)::BIGINT AS lines
  FROM category_lines GROUP BY file_name),
d AS (SELECT *, epoch_us(arrived_at) - epoch_us(CAST(day AS TIMESTAMP)) AS us FROM per_file)
SELECT file_name, day, arrived_at, (us // 1000000)::BIGINT AS late_seconds, lines
FROM d WHERE us >= 86400000000
"""

LABEL_VARIANTS_SQL = f"""
WITH RECURSIVE applied AS ({APPLIED_PATTERNS.format(name='decor')}),
fl AS (SELECT {CATEGORY_FIELDS} AS f FROM category_lines WHERE line IS NOT NULL),
r AS (SELECT row_number() OVER () AS rid, {STRIP.format(x='f[4]')} AS raw FROM fl WHERE len(f) = 4),
src AS (SELECT rid, raw, {JAVA_LOWER.format(x='raw')} AS s0 FROM r),
{scrub_cte('cl', 'src', 'rid', 's0', '', 'raw')},
n AS (SELECT raw, {STRIP.format(x='s')} AS norm FROM cl WHERE k = (SELECT count(*) FROM applied))
SELECT norm, count(DISTINCT raw)::BIGINT AS variants, count(*)::BIGINT AS lines
FROM n GROUP BY norm HAVING count(DISTINCT raw) >= 2
"""

DUPLICATE_CATEGORY_LINES_SQL = """
SELECT line, count(*)::BIGINT AS copies, min(line_id) AS first_line_id, count(DISTINCT file_name)::BIGINT AS files
FROM category_lines WHERE line IS NOT NULL GROUP BY line HAVING count(*) >= 2
"""

LABEL_COUNTS_EXPORT_SQL = _KEPT_LABELS_SQL + """
SELECT label, count(*)::INTEGER AS cnt FROM kept GROUP BY label
"""
