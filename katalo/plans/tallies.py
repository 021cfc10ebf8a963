"""Jobs over earlier count files: ranking, merging and folding in fresh counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from katalo.plans import inputs
from katalo.plans.reference_sql import CATEGORY_FIELDS, STRIP
from katalo.plans.labels import label_counts


def ranked_tallies(tallies: DataFrame) -> DataFrame:
    """Every (label, count) record as (count, label), least frequent first, nothing merged."""
    return tallies.select(F.col("cnt").cast("bigint").alias("cnt"), "label").orderBy("cnt", "label")


def ranked_label_tallies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranked_tallies(inputs.label_tallies(spark, data_dir))


def merged_tallies(tallies: DataFrame) -> DataFrame:
    """One 64-bit total per exact label, with the number of count files holding it."""
    per_file = tallies.groupBy("label", "tally_file").agg(F.sum(F.col("cnt").cast("bigint")).alias("_c"))
    return (
        per_file.groupBy("label")
        .agg(F.sum("_c").alias("cnt"), F.count(F.lit(1)).alias("files"))
        .select("cnt", "label", "files")
        .orderBy("cnt", "label")
    )


def merged_label_tallies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_tallies(inputs.label_tallies(spark, data_dir))


def fold_in(earlier: DataFrame, fresh: DataFrame) -> DataFrame:
    """``label, earlier, fresh, total`` for every label in either input (missing side = 0).

    Both inputs are already aggregated by label, so the full outer join
    reuses their hash partitioning.
    """
    joined = earlier.select("label", F.col("cnt").alias("earlier")).join(
        fresh.select("label", F.col("cnt").alias("fresh")), "label", "full_outer"
    )
    e = F.coalesce("earlier", F.lit(0)).cast("bigint")
    f = F.coalesce("fresh", F.lit(0)).cast("bigint")
    return joined.select("label", e.alias("earlier"), f.alias("fresh"), (e + f).alias("total"))


def label_totals(tallies: DataFrame, lines: DataFrame) -> DataFrame:
    earlier = tallies.groupBy("label").agg(F.sum(F.col("cnt").cast("bigint")).alias("cnt"))
    return fold_in(earlier, label_counts(lines))


def label_totals_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_totals(inputs.label_tallies(spark, data_dir), inputs.category_lines(spark, data_dir))


# DuckDB reference SQL, restating the rules above; the tests compare the jobs with it.
RANKED_LABEL_TALLIES_SQL = """
SELECT cnt::BIGINT AS cnt, label FROM label_tallies ORDER BY cnt, label
"""

MERGED_LABEL_TALLIES_SQL = """
SELECT sum(cnt)::BIGINT AS cnt, label, count(DISTINCT tally_file)::BIGINT AS files
FROM label_tallies GROUP BY label ORDER BY cnt, label
"""

LABEL_TOTALS_UPSERT_SQL = f"""
WITH e AS (SELECT label, sum(cnt)::BIGINT AS earlier FROM label_tallies GROUP BY label),
fl AS (SELECT {CATEGORY_FIELDS} AS f FROM category_lines WHERE line IS NOT NULL),
fr AS (SELECT {STRIP.format(x='f[4]')} AS label, count(*)::BIGINT AS fresh FROM fl WHERE len(f) = 4 GROUP BY 1)
SELECT label, coalesce(earlier, 0)::BIGINT AS earlier, coalesce(fresh, 0)::BIGINT AS fresh,
       (coalesce(earlier, 0) + coalesce(fresh, 0))::BIGINT AS total
FROM e FULL OUTER JOIN fr USING (label)
"""
