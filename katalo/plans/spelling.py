"""Misspelt category labels grouped with the common label they most likely stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from katalo.plans import inputs
from katalo.plans.shops import cleaned_shop_lines
from katalo.sources.sinks import through_scratch

LEAST_CHARACTERS = 4
LEAST_TIMES = 10


def _best_neighbours(labels: DataFrame) -> DataFrame:
    """``place`` of each label and of its ``best`` neighbour, the one with the smallest place.

    A label is filed under every text that is left when one of its characters
    is deleted, and under its own text with a gap at every place. All labels
    filed under one text and place are neighbours of each other, so each group
    only has to offer its best member. The text is known by
    hashes of what stands before and after the place, 128 bits in all.
    """
    size, at = F.char_length("label"), F.col("at")
    filed = labels.where(size >= LEAST_CHARACTERS).select("place", "label", size.alias("size"), F.explode(F.sequence(F.lit(0), size)).alias("at"))
    before = F.xxhash64(F.substring("label", F.lit(1), at))
    gap = F.struct(F.col("size").alias("left"), F.xxhash64(F.substring("label", at + 1, F.col("size"))).alias("after"))
    deleted = F.struct((F.col("size") - 1).alias("left"), F.xxhash64(F.substring("label", at + 2, F.col("size"))).alias("after"))
    ways = F.when(at < F.col("size"), F.array(gap, deleted)).otherwise(F.array(gap))
    filed = through_scratch(filed.select("place", "at", before.alias("before"), F.inline(ways)), "spelling-keys")
    key = ["left", "at", "before", "after"]
    best = filed.groupBy(*key).agg(F.min("place").alias("best"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return filed.join(best, key).where("best < place").groupBy("place").agg(F.min("best").alias("best"))


def spelling_groups(counts: DataFrame) -> DataFrame:
    """Correct each label to a far more common one that differs in a single character.

    ``counts`` has ``label`` and ``lines``, one row per label. Neighbours differ
    by one inserted, deleted or replaced character and have at least four. The
    correction is the neighbour with most lines, ties going to the smallest
    text, if it has ten times the label's own lines, else null. ``group_label``
    is where corrections of corrections end.
    """
    # Ids rise with the order, so the smaller one is the better label.
    ranked = counts.orderBy(F.desc("lines"), "label").select(F.monotonically_increasing_id().alias("place"), "label", "lines")
    labels = through_scratch(ranked, "ranked-labels")
    other = labels.select(F.col("place").alias("best"), F.col("label").alias("correction"), F.col("lines").alias("more"))
    corrected = (_best_neighbours(labels).join(labels.select("place", "lines"), "place").join(other, "best")
                 .where(F.col("more") >= LEAST_TIMES * F.col("lines")).select("place", "correction", F.col("best").alias("root")))
    corrected = through_scratch(corrected, "corrections")
    roots = corrected.select("place", "root")
    while True:  # each round doubles the number of corrections followed
        further = roots.select(F.col("place").alias("root"), F.col("root").alias("next"))
        after = through_scratch(roots.join(further, "root", "left").select("place", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = after.select("place", "root")
        if after.where("moved").isEmpty():
            break
    names = labels.select(F.col("place").alias("root"), F.col("label").alias("group_label"))
    return (labels.join(corrected.drop("root"), "place", "left").join(roots.join(names, "root"), "place", "left")
            .select("label", "lines", "correction", F.coalesce("group_label", "label").alias("group_label")))


def label_spelling_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decor = inputs.skip_list(spark, data_dir, inputs.DECOR)
    cleaned = cleaned_shop_lines(inputs.category_lines(spark, data_dir), decor)
    return spelling_groups(cleaned.groupBy("label").agg(F.count(F.lit(1)).alias("lines")))
