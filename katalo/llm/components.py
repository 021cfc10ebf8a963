"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from katalo.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``links`` has the long columns ``a`` and ``b``. Each round gives a node the
    smallest label among its neighbours and then the label of that label, so
    long chains shorten by halves; it ends when no label changes. Returns
    ``node`` and ``component``. An empty table gives an empty one.
    """
    links = links.where("a <> b").select("a", "b")
    edges = stored(links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))), "links")
    labels = stored(edges.groupBy(F.col("a").alias("node"))
                    .agg(F.least(F.min("b"), F.col("node")).alias("component")), "labels")
    while True:
        near = edges.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), F.col("component").alias("label"), F.lit(None).cast("long").alias("before"))
        own = labels.select("node", F.col("component").alias("label"), F.col("component").alias("before"))
        lower = near.unionByName(own).groupBy("node").agg(F.min("label").alias("label"), F.max("before").alias("before"))
        roots = labels.select(F.col("node").alias("label"), F.col("component").alias("root"))
        after = stored(lower.join(roots, "label", "left")
                       .select("node", "before", F.least("label", F.coalesce("root", "label")).alias("component")),
                       "labels")
        labels = after.select("node", "component")
        if after.where("component <> before").isEmpty():
            return labels
