"""Ordering, top-N and numbering rows within groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from katalo.sources.sinks import through_scratch


def top_n(df: DataFrame, n: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank.

    Plans as ``TakeOrderedAndProject``: each task keeps its own top ``n`` and
    only those meet, so the cost does not grow with the input's size.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(df: DataFrame, group: list[str], n: int, order: list[Column],
                    rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, with a 1-based rank.

    The ``row_number() <= n`` filter lets Spark insert a partial group limit
    before the shuffle, so a hot group sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def running_total_within_groups(df: DataFrame, group: str, order: list[str], amount: str, out: str,
                                partitions: int | None = None) -> DataFrame:
    """Sum of ``amount`` over the rows before each one by ``order`` in its ``group``, without one task per group.

    Rows are range-partitioned by group and order and summed inside each
    partition; the sums per partition and group then tell where each partition
    starts. The partitions are written first, so that both steps see the same
    ones. ``order`` must be unique within a group.
    """
    ranged = df.repartitionByRange(*([partitions] if partitions else []), group, *order)
    placed = through_scratch(ranged.withColumn("_part", F.spark_partition_id()), "ranges")
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("_local", F.sum(amount).over(before.partitionBy("_part", group)))
    sums = placed.groupBy("_part", group).agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", group, F.sum("_sum").over(earlier).alias("_offset"))
    total = sum((F.coalesce(c, F.lit(0)) for c in ("_offset", "_local")), F.lit(0)).cast("bigint")
    return local.join(offsets, ["_part", group]).select(*df.columns, total.alias(out))


def position_within_groups(df: DataFrame, group: str, order: str, out: str = "position",
                           partitions: int | None = None) -> DataFrame:
    """1-based position of each row by ``order`` within its ``group``, without one task per group."""
    numbered = running_total_within_groups(df.withColumn("_one", F.lit(1)), group, [order], "_one", out, partitions)
    return numbered.withColumn(out, F.col(out) + 1).drop("_one")
