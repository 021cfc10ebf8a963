"""Jobs that follow the category dumps from day to day."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from katalo.functions.text import dump_day
from katalo.operators.records import raw_label, four_field_lines
from katalo.plans import inputs
from katalo.session import scratch_path
from katalo.sources.sinks import finished_folders, through_scratch


def dump_changes(lines: DataFrame) -> DataFrame:
    """How many copies of each line text every dump day has more or fewer than the day before it.

    The day before is the latest earlier one with lines; the first day adds all
    of its lines. Every count stands for itself on its own day and is taken off
    on the next, so the days are added up in one step and never joined.
    """
    daily = (lines.where("line is not null").groupBy(dump_day("file_name").alias("day"), "line").agg(F.count(F.lit(1)).alias("n"))
             .where("day is not null"))
    daily = through_scratch(daily, "daily-lines")
    following = daily.select("day").distinct().select("day", F.lead("day").over(Window.orderBy("day")).alias("next"))  # one row per day
    both = F.array(F.struct("day", F.col("n").alias("change")), F.struct(F.col("next").alias("day"), (-F.col("n")).alias("change")))
    return (daily.join(following, "day").select("line", F.inline(both)).where("day is not null")
            .groupBy("day", "line").agg(F.sum("change").alias("change")).where("change <> 0"))


def category_dump_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dump_changes(inputs.category_lines(spark, data_dir))


def _labels_by_day(lines: DataFrame) -> DataFrame:
    return four_field_lines(lines).select(dump_day("file_name").alias("day"), raw_label().alias("label")).where("day is not null")


def store_day_counts(lines: DataFrame, path: str) -> None:
    """Write label counts per dump day, one partition for each day, to the new table ``path``."""
    _add_version(_labels_by_day(lines).groupBy("day", "label").agg(F.count(F.lit(1)).alias("cnt")), path)


def _add_version(counts: DataFrame, path: str) -> None:
    counts.repartition("day").write.partitionBy("day").parquet(os.path.join(path, f"version={time.time_ns()}"))


def day_counts(spark: SparkSession, path: str) -> DataFrame:
    """``day``, ``label`` and ``cnt`` of the table ``path``: of each day, its newest version."""
    rows = (spark.read.schema("label string, cnt long, version long, day date").option("basePath", path)
            .parquet(*finished_folders(spark, os.path.join(path, "version=*"))))
    newest = rows.groupBy("day").agg(F.max("version").alias("version"))
    return rows.join(newest, ["day", "version"], "left_semi").select("day", "label", "cnt")


def fold_day_counts(lines: DataFrame, path: str) -> DataFrame:
    """Add the labels of newly landed ``lines`` to the counts in ``path`` and return the new lines per ``day``.

    Only partitions of days with new lines are read and written again, each as a
    new version beside the old one. Readers see all of them at once, and removing
    old versions is left to the table's owner.
    """
    spark = lines.sparkSession
    new = through_scratch(_labels_by_day(lines).groupBy("day", "label").agg(F.count(F.lit(1)).alias("cnt")), "new-counts")
    days = new.groupBy("day").agg(F.sum("cnt").alias("new_lines"))
    touched = [r.day for r in days.collect()]  # one date per day
    old = day_counts(spark, path).where(F.col("day").isin(touched))
    _add_version(old.unionByName(new).groupBy("day", "label").agg(F.sum("cnt").alias("cnt")), path)
    return days


def refresh_day_counts(lines: DataFrame, path: str) -> DataFrame:
    """Store the counts of all lines but those of the latest day of arrival, fold these in, and describe every day."""
    arrival = F.floor(F.unix_seconds("arrived_at") / 86_400)
    latest = lines.agg(F.max(arrival)).first()[0]
    late = F.coalesce(arrival == F.lit(latest), F.lit(False))
    store_day_counts(lines.where(~late), path)
    days = fold_day_counts(lines.where(late), path)
    totals = day_counts(lines.sparkSession, path).groupBy("day").agg(F.count(F.lit(1)).alias("labels"), F.sum("cnt").alias("lines"))
    return totals.join(days, "day", "left").select("day", "labels", "lines", F.coalesce("new_lines", F.lit(0)).cast("bigint").alias("new_lines"),
                                                   F.col("new_lines").isNotNull().alias("rewritten"))


def label_day_partitions_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_day_counts(inputs.category_lines(spark, data_dir), scratch_path(spark, "label-days"))


CATEGORY_DUMP_CHANGES_SQL = """
WITH d AS (SELECT TRY_CAST(regexp_extract(file_name, '(?:^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)', 1) AS DATE) AS day, line
           FROM category_lines WHERE line IS NOT NULL),
c AS (SELECT day, line, count(*) AS n FROM d WHERE day IS NOT NULL GROUP BY ALL),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS earlier FROM (SELECT DISTINCT day FROM c)),
texts AS (SELECT day, line FROM c UNION SELECT days.day, line FROM c JOIN days ON days.earlier = c.day)
SELECT texts.day, texts.line, (coalesce(now.n, 0) - coalesce(past.n, 0))::BIGINT AS change
FROM texts JOIN days USING (day) LEFT JOIN c AS now ON now.day = texts.day AND now.line = texts.line
LEFT JOIN c AS past ON past.day = days.earlier AND past.line = texts.line
WHERE change <> 0
"""
