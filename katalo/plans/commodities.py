"""Commodity dump jobs: typed records, quarantine, attribute paths and versions.

A commodity record is a ``U+0001``-separated value of at least 65 fields:
field 0 is the commodity id and fields 60-64 build the attribute path
``f60/f61/f62f63f64``.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, functions as F

from katalo.operators.aggregate import concat_sorted_by_key
from katalo.operators.records import (
    commodity_parse,
    commodity_records,
    commodity_rejects,
    require_valid,
)
from katalo.plans import inputs
from katalo.plans.reference_sql import STRICT_INT
from katalo.sources.sinks import through_scratch


def commodity_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return commodity_records(inputs.commodity_dump(spark, data_dir))


def commodity_record_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return commodity_rejects(inputs.commodity_dump(spark, data_dir))


def commodity_paths(dump: DataFrame, on_error: str = "drop") -> DataFrame:
    """Per commodity id, the paths of its valid records sorted by bytes and space-joined, by id.

    ``on_error='drop'`` sets bad records aside; ``'fail'`` stops at the first.
    """
    if on_error == "drop":
        records = commodity_records(dump)
    elif on_error == "fail":
        records = require_valid(commodity_parse(dump), "commodity record")
    else:
        raise ValueError("on_error must be 'drop' or 'fail'")
    return paths_of_records(records)


def paths_of_records(records: DataFrame) -> DataFrame:
    paths = concat_sorted_by_key(records.select("commodity_id", "path"), "commodity_id", "path", "paths")
    return paths.orderBy("commodity_id")


def commodity_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return commodity_paths(inputs.commodity_dump(spark, data_dir))


def path_frequency(records: DataFrame) -> DataFrame:
    per_id = records.groupBy("path", "commodity_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_id.groupBy("path").agg(
        F.count(F.lit(1)).alias("commodities"), F.sum("_n").alias("records")
    )


def commodity_path_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return path_frequency(commodity_records(inputs.commodity_dump(spark, data_dir)))


def versions(dump: DataFrame) -> DataFrame:
    """Per commodity: valid records, distinct raw values, distinct paths, key range.

    Equal records are counted first; the distinct counts are then plain counts
    of ever coarser groups, all from one pass over the dump.
    """
    ends = [F.min("min_rec_key").alias("min_rec_key"), F.max("max_rec_key").alias("max_rec_key")]
    valid = commodity_parse(dump).where(F.col("reason").isNull())
    per_value = valid.groupBy("commodity_id", "path", "value").agg(
        F.count(F.lit(1)).alias("records"), F.min("rec_key").alias("min_rec_key"), F.max("rec_key").alias("max_rec_key")
    )
    per_path = per_value.groupBy("commodity_id", "path").agg(
        F.sum("records").alias("records"), F.count(F.lit(1)).alias("distinct_values"), *ends
    )
    return per_path.groupBy("commodity_id").agg(
        F.sum("records").alias("records"), F.sum("distinct_values").alias("distinct_values"),
        F.count(F.lit(1)).alias("distinct_paths"), *ends
    )


def commodity_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions(inputs.commodity_dump(spark, data_dir))


def distinct_records(dump: DataFrame) -> DataFrame:
    """One row per distinct non-null value: its smallest key and number of copies."""
    return dump.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.min("rec_key").alias("rec_key"), F.count(F.lit(1)).alias("copies")
    ).select("rec_key", "copies", "value")


def distinct_commodity_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_records(inputs.commodity_dump(spark, data_dir))


def attribute_sets(records: DataFrame, least_share: float = 0.01, least: int = 5) -> DataFrame:
    """Sets of two or more category words (``attr60``, ``attr61``) that enough commodities have together.

    Enough is both ``least`` commodities and ``least_share`` of all, those
    without words included. ``lift`` compares the share with what independent
    words would give. Sets come from a frequent-pattern tree; the words alone
    are sets of one.
    """
    word = F.explode(F.array("attr60", "attr61"))
    words = records.select("commodity_id", word.alias("word")).distinct().groupBy("commodity_id").agg(
        F.collect_list(F.when(F.col("word") != "", F.col("word"))).alias("items"))
    words = through_scratch(words, "commodity-words")
    total = words.count()
    tasks = records.sparkSession.sparkContext.defaultParallelism
    need = max(least, -(-round(total * least_share * 1_000_000) // 1_000_000))
    # Half a commodity less, as the share is multiplied by the total again and rounded up.
    sets = FPGrowth(itemsCol="items", minSupport=min(1.0, (need - 0.5) / max(total, 1)), numPartitions=tasks)
    # The words of many commodities fill few files, but take long to count.
    found = sets.fit(words.repartition(tasks)).freqItemsets.where(F.col("freq") >= need)
    found = through_scratch(found.select(F.array_sort("items").alias("words"), F.col("freq").alias("support")), "word-sets")
    single = found.where("size(words) = 1").select(F.col("words")[0].alias("word"), (F.col("support") / total).alias("alone"))
    expected = (found.where("size(words) > 1").select("words", "support", F.explode("words").alias("word")).join(single, "word")
                .groupBy("words", "support").agg(F.array_sort(F.collect_list("alone")).alias("alone")))
    share = F.col("support") / total
    return expected.select("words", "support", share.alias("share"), (share / F.aggregate("alone", F.lit(1.0), lambda a, b: a * b)).alias("lift"))


def commodity_attribute_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribute_sets(commodity_records(inputs.commodity_dump(spark, data_dir)))


# DuckDB reference SQL, restating the rules above; the tests compare the jobs with it.
_PARSE_SQL = f"""
WITH p AS (SELECT rec_key, value,
             CASE WHEN value IS NULL THEN NULL WHEN rtrim(value, chr(1)) = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(value, chr(1)), chr(1)) END AS f
           FROM commodity_dump),
q AS (SELECT *, CASE WHEN {STRICT_INT.format(x='f[1]')} THEN TRY_CAST(f[1] AS BIGINT) END AS commodity_id,
             CASE WHEN value = '' THEN 1 ELSE len(f) END AS n FROM p),
r AS (SELECT *, CASE WHEN value IS NULL THEN 'null_value' WHEN commodity_id IS NULL THEN 'bad_id'
                     WHEN n < 65 THEN 'too_short' END AS reason,
             f[61] || '/' || f[62] || '/' || f[63] || f[64] || f[65] AS path
      FROM q),
rec AS (SELECT rec_key, commodity_id, f[61] AS attr60, f[62] AS attr61, f[63] AS attr62, f[64] AS attr63,
               f[65] AS attr64, path, value FROM r WHERE reason IS NULL)
"""

COMMODITY_RECORDS_SQL = _PARSE_SQL + """
SELECT rec_key, commodity_id, attr60, attr61, attr62, attr63, attr64, path FROM rec
"""

COMMODITY_RECORD_REJECTS_SQL = _PARSE_SQL + """
SELECT rec_key, reason, n::INTEGER AS n_fields FROM r WHERE reason IS NOT NULL
"""

COMMODITY_PATHS_SQL = _PARSE_SQL + """
SELECT commodity_id, string_agg(path, ' ' ORDER BY path) AS paths FROM rec GROUP BY commodity_id ORDER BY commodity_id
"""

COMMODITY_PATH_FREQUENCY_SQL = _PARSE_SQL + """
SELECT path, count(DISTINCT commodity_id)::BIGINT AS commodities, count(*)::BIGINT AS records FROM rec GROUP BY path
"""

COMMODITY_VERSIONS_SQL = _PARSE_SQL + """
SELECT commodity_id, count(*)::BIGINT AS records, count(DISTINCT value)::BIGINT AS distinct_values,
       count(DISTINCT path)::BIGINT AS distinct_paths, min(rec_key) AS min_rec_key, max(rec_key) AS max_rec_key
FROM rec GROUP BY commodity_id
"""

DISTINCT_COMMODITY_RECORDS_SQL = """
SELECT min(rec_key) AS rec_key, count(*)::BIGINT AS copies, value
FROM commodity_dump WHERE value IS NOT NULL GROUP BY value
"""
