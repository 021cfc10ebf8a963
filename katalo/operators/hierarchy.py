"""Walks over a parent graph: the distance of every node to a root, and everything that leads up to a node."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from katalo.session import checkpoint_dir
from katalo.sources.sinks import through_scratch


def depth_to_root(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, depth, root_id, parents`` for every node.

    ``edges`` are ``(child, parent)`` pairs. A root has no outgoing edge. Level
    k+1 holds the unassigned children of level-k nodes, each taking the
    smallest ``root_id`` among those parents; nodes that reach no root (only
    cycles) keep NULL. Each level is one join of the new frontier with the
    edges (pre-partitioned by parent); every level is checkpointed to the
    shared folder, so the assigned set is a union of materialized levels.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    # Both inputs are read once per level: materialize them so no level re-derives them.
    nodes = nodes.checkpoint()
    edges = edges.repartition("parent").checkpoint()
    has_parent = edges.select(F.col("child").alias("node")).distinct()
    roots = nodes.join(has_parent, "node", "left_anti").select(
        "node", F.lit(0).alias("depth"), F.col("node").alias("root_id")
    )
    assigned = roots.checkpoint()
    frontier = assigned
    level = 0
    while True:  # ends with the first level that adds no node
        level += 1
        reached = (
            edges.join(frontier.select(F.col("node").alias("parent"), "root_id"), "parent")
            .groupBy(F.col("child").alias("node"))
            .agg(F.min("root_id").alias("root_id"))
            .join(assigned.select("node"), "node", "left_anti")
            .select("node", F.lit(level).alias("depth"), "root_id")
        ).checkpoint()
        if reached.isEmpty():
            break
        # A union of checkpointed levels: its lineage is one level deep whatever the depth.
        assigned = assigned.union(reached)
        frontier = reached
    parents = edges.groupBy(F.col("child").alias("node")).agg(F.count(F.lit(1)).alias("parents"))
    return (
        nodes.join(assigned, "node", "left")
        .join(parents, "node", "left")
        .select(
            "node",
            F.col("depth").cast("int"),
            F.col("root_id").cast("bigint"),
            F.coalesce("parents", F.lit(0)).cast("bigint").alias("parents"),
        )
    )


def _joined(first: DataFrame, then: DataFrame) -> DataFrame:
    """Pairs that lead from ``below`` in one table to ``above`` in the other."""
    return (first.select("below", F.col("above").alias("middle"))
            .join(then.select(F.col("below").alias("middle"), "above"), "middle").select("below", "above"))


def _cycle_names(pairs: DataFrame) -> DataFrame:
    """``node`` and ``name`` for nodes that lead to each other: the smallest of those that a node shares a cycle with."""
    back = pairs.select(F.col("above").alias("below"), F.col("below").alias("above"))
    return (pairs.join(back, ["below", "above"]).groupBy(F.col("below").alias("node"))
            .agg(F.min("above").alias("name")).select("node", F.least("node", "name").alias("name")))


def _renamed(df: DataFrame, column: str, names: DataFrame) -> DataFrame:
    new = names.select(F.col("node").alias(column), F.col("name").alias("_name"))
    return df.join(new, column, "left").withColumn(column, F.coalesce("_name", column)).select(*df.columns)


def subtrees(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Who belongs to one cycle, and what leads up to what.

    ``nodes`` has the column ``node`` without repeats, ``edges`` are ``(child,
    parent)`` pairs. Returns ``groups`` (``node``, ``group``: one number for all
    nodes of a cycle, or the node itself) and ``pairs`` (``below``, ``above``),
    every two different groups of which the first leads up to the second, once.

    Each round doubles the number of edges on the way, so a hierarchy of ``n``
    levels takes about ``log2(n)`` rounds, and a pair found on one way is not
    found again on it. As soon as a group leads to itself, the members of all
    cycles found so far become one node each; the pairs known then are the edges
    to go on with. The result has one row per group and group above it, which
    exact counts of distinct things in subtrees need.
    """
    groups = through_scratch(nodes.select("node", F.col("node").alias("group")), "groups")
    pairs = through_scratch(edges.where("child <> parent").select(F.col("child").alias("below"), F.col("parent").alias("above")).distinct(), "edges")
    steps = pairs  # joined by as many edges as a round has reached
    while not steps.isEmpty():
        pairs = through_scratch(pairs.union(_joined(steps, pairs)).distinct(), "pairs")
        if pairs.where("below = above").isEmpty():
            steps = through_scratch(_joined(steps, steps).distinct(), "steps")
            continue
        names = through_scratch(_cycle_names(pairs), "names")
        groups = through_scratch(_renamed(groups, "group", names), "groups")
        pairs = through_scratch(_renamed(_renamed(pairs, "below", names), "above", names).where("below <> above").distinct(), "edges")
        steps = pairs
    return groups, pairs
