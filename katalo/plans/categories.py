"""Typed category records, their quarantine, and the category hierarchy jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from katalo.operators import hierarchy
from katalo.functions.text import dump_day
from katalo.operators.records import category_parse, category_records, category_rejects
from katalo.plans import inputs
from katalo.plans.reference_sql import CATEGORY_FIELDS, JAVA_LOWER, STRICT_INT, STRIP
from katalo.sources.sinks import through_scratch


def category_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_records(inputs.category_lines(spark, data_dir))


def category_line_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_rejects(inputs.category_lines(spark, data_dir))


def child_counts(records: DataFrame) -> DataFrame:
    """Per parent other than 0: distinct children (itself excluded), distinct shops and lines."""
    under = records.where(F.col("parent_id") != 0)
    return under.groupBy("parent_id").agg(
        F.count_distinct(F.when(F.col("category_id") != F.col("parent_id"), F.col("category_id"))).alias("children"),
        F.count_distinct("shop_id").alias("shops"),
        F.count(F.lit(1)).alias("lines"),
    )


def category_child_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return child_counts(category_records(inputs.category_lines(spark, data_dir)))


def label_conflicts(records: DataFrame) -> DataFrame:
    """Category ids carrying two or more distinct lowercased labels."""
    groups = records.groupBy("category_id", F.lower("label").alias("label"), "shop_id").agg(F.count(F.lit(1)).alias("_n"))
    return groups.groupBy("category_id").agg(
        F.count_distinct("label").alias("labels"),
        F.count_distinct("shop_id").alias("shops"),
        F.sum("_n").alias("lines"),
        F.min("label").alias("sample_label"),
    ).where(F.col("labels") >= 2)


def category_label_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_conflicts(category_records(inputs.category_lines(spark, data_dir)))


def category_graph(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every category once (``node``), and the distinct ``(child, parent)`` pairs; 0 and the category itself are no parents."""
    pairs = through_scratch(records.select("category_id", "parent_id").distinct(), "category-pairs")
    edges = pairs.where((F.col("parent_id") != 0) & (F.col("parent_id") != F.col("category_id"))).select(
        F.col("category_id").alias("child"), F.col("parent_id").alias("parent")
    )
    nodes = pairs.select(F.explode(F.array("category_id", "parent_id")).alias("node"), "category_id").where(
        (F.col("node") != 0) | (F.col("category_id") == 0)
    ).select("node").distinct()
    return nodes, edges


def category_depths(records: DataFrame) -> DataFrame:
    """Distance of every category to a root, the smallest root at that distance, and its parent count."""
    return hierarchy.depth_to_root(*category_graph(records)).withColumnRenamed("node", "category_id")


def category_depths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_depths(category_records(inputs.category_lines(spark, data_dir)))


def subtree_totals(records: DataFrame) -> DataFrame:
    """Categories, lines and distinct shops of every category together with everything below it.

    What is below on several ways counts once, and all members of a cycle have
    the same totals. Categories that are only named as parents have a row too.
    Lines are first counted per category and shop.
    """
    counts = through_scratch(records.groupBy("category_id", "shop_id").agg(F.count(F.lit(1)).alias("lines")), "category-shops")
    groups, pairs = hierarchy.subtrees(*category_graph(records))
    reach = pairs.union(groups.select("group", "group").distinct())
    per_shop = (counts.join(groups.withColumnRenamed("node", "category_id"), "category_id")
                .groupBy(F.col("group").alias("below"), "shop_id").agg(F.sum("lines").alias("lines")))
    members = groups.groupBy(F.col("group").alias("below")).agg(F.count(F.lit(1)).alias("categories"))
    sizes = reach.join(members, "below").groupBy(F.col("above").alias("group")).agg(F.sum("categories").alias("categories"))
    lines = (reach.join(per_shop, "below").groupBy(F.col("above").alias("group"), "shop_id").agg(F.sum("lines").alias("lines"))
             .groupBy("group").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("shops")))
    return groups.join(sizes, "group").join(lines, "group", "left").select(
        F.col("node").alias("category_id"), "categories", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "shops")))


def category_subtree_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return subtree_totals(category_records(inputs.category_lines(spark, data_dir)))


def record_history(lines: DataFrame) -> DataFrame:
    """Which parent and label each (shop, category) entry held from which dump day to which.

    An entry's state on a day is that of its last row: latest arrival, then
    greatest ``line_id``. Days in a row with the same state are one row, which
    ends where the next begins; the last has a null ``valid_to``. Lines whose
    file names no dump day are left out.
    """
    entry = ["shop_id", "category_id"]
    daily = (
        category_parse(lines).where(F.col("reason").isNull()).withColumn("day", dump_day("file_name"))
        .where(F.col("day").isNotNull()).groupBy(*entry, "day")
        .agg(F.max_by(F.struct("parent_id", "label"), F.struct("arrived_at", "line_id")).alias("state"))
    )
    in_order = Window.partitionBy(*entry).orderBy("day")
    starts = daily.withColumn("_before", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("_before")))
    return starts.select(*entry, "state.*", F.col("day").alias("valid_from"), F.lead("day").over(in_order).alias("valid_to"))


def category_record_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_history(inputs.category_lines(spark, data_dir))


# DuckDB reference SQL, restating the rules above; the tests compare the jobs with it.
_PARSE_SQL = f"""
WITH p AS (SELECT line_id, file_name, line_no, line, {CATEGORY_FIELDS} AS f FROM category_lines),
q AS (SELECT *,
        CASE WHEN {STRICT_INT.format(x='f[1]')} THEN TRY_CAST(f[1] AS BIGINT) END AS category_id,
        CASE WHEN {STRICT_INT.format(x='f[2]')} THEN TRY_CAST(f[2] AS BIGINT) END AS parent_id,
        CASE WHEN {STRICT_INT.format(x='f[3]')} THEN TRY_CAST(f[3] AS INTEGER) END AS shop_id
      FROM p),
r AS (SELECT *, CASE WHEN line IS NULL THEN 'null_line' WHEN len(f) <> 4 THEN 'field_count'
                     WHEN category_id IS NULL THEN 'bad_category_id' WHEN parent_id IS NULL THEN 'bad_parent_id'
                     WHEN shop_id IS NULL THEN 'bad_shop_id' END AS reason
      FROM q),
rec AS (SELECT line_id, category_id, parent_id, shop_id, {STRIP.format(x='f[4]')} AS label FROM r WHERE reason IS NULL)
"""

CATEGORY_RECORDS_SQL = _PARSE_SQL + "SELECT * FROM rec"

CATEGORY_LINE_REJECTS_SQL = _PARSE_SQL + """
SELECT line_id, file_name, line_no, reason, line FROM r WHERE reason IS NOT NULL
"""

CATEGORY_CHILD_COUNTS_SQL = _PARSE_SQL + """
SELECT parent_id, count(DISTINCT category_id) FILTER (WHERE category_id <> parent_id)::BIGINT AS children,
       count(DISTINCT shop_id)::BIGINT AS shops, count(*)::BIGINT AS lines
FROM rec WHERE parent_id <> 0 GROUP BY parent_id
"""

CATEGORY_LABEL_CONFLICTS_SQL = _PARSE_SQL + f"""
, low AS (SELECT category_id, shop_id, {JAVA_LOWER.format(x='label')} AS label FROM rec)
SELECT category_id, count(DISTINCT label)::BIGINT AS labels, count(DISTINCT shop_id)::BIGINT AS shops,
       count(*)::BIGINT AS lines, min(label) AS sample_label
FROM low GROUP BY category_id HAVING count(DISTINCT label) >= 2
"""

CATEGORY_DEPTHS_SQL = _PARSE_SQL.replace("WITH p AS", "WITH RECURSIVE p AS") + """
, edges AS (SELECT DISTINCT category_id AS child, parent_id AS parent FROM rec
            WHERE parent_id <> 0 AND parent_id <> category_id),
nodes AS (SELECT category_id AS node FROM rec UNION SELECT parent_id FROM rec WHERE parent_id <> 0),
roots AS (SELECT node FROM nodes WHERE node NOT IN (SELECT child FROM edges)),
walk(node, root, depth) AS (
  SELECT node, node, 0 FROM roots
  UNION
  SELECT e.child, w.root, w.depth + 1 FROM walk w JOIN edges e ON e.parent = w.node WHERE w.depth < 64),
best AS (SELECT node, min(depth) AS d FROM walk GROUP BY node),
rt AS (SELECT w.node, w.depth, min(w.root) AS root FROM walk w JOIN best b ON w.node = b.node AND w.depth = b.d
       GROUP BY w.node, w.depth),
par AS (SELECT child AS node, count(*) AS parents FROM edges GROUP BY child)
SELECT n.node AS category_id, rt.depth::INTEGER AS depth, rt.root AS root_id,
       coalesce(par.parents, 0)::BIGINT AS parents
FROM nodes n LEFT JOIN rt USING (node) LEFT JOIN par USING (node)
"""

CATEGORY_SUBTREE_TOTALS_SQL = _PARSE_SQL.replace("WITH p AS", "WITH RECURSIVE p AS") + """
, nodes AS (SELECT category_id AS node FROM rec UNION SELECT parent_id FROM rec WHERE parent_id <> 0),
reach(below, above) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.below, e.parent_id FROM reach r JOIN rec e ON e.category_id = r.above AND e.parent_id <> 0)
SELECT above AS category_id, count(DISTINCT below)::BIGINT AS categories, count(rec.line_id)::BIGINT AS lines,
       count(DISTINCT shop_id)::BIGINT AS shops
FROM reach LEFT JOIN rec ON rec.category_id = below GROUP BY above
"""
