"""Mix sources to target weights with equal blocks of words.

The mix is cut into blocks of equally many words, at most ``BLOCK_WORDS``. Sainte-Lague apportionment
gives every block to the source with the highest quotient of its target and an
odd divisor, then a source's blocks in the same way to its shards, which are
bounded groups of its documents. A shard fills its blocks from its documents in
a seeded order and starts again when it runs out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from katalo.llm.storage import stored
from katalo.sources.tables import table_path

BLOCK_WORDS = 64
LEAST_BLOCKS = 1024
"""Small mixes have smaller blocks, so that they have about so many."""
SHARD_WORDS = 1 << 20
"""A source has one shard per this many words, so no task gets a whole large source."""
MOST_REPEATS = 3
SEED = 20

WORD = r"[^ \t-\r]+"


def _order(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id")


def _shard(seed: int, shards: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), shards)


def apportion(claims: DataFrame, group: list[str], seats: str, claim: str) -> DataFrame:
    """Sainte-Lague seats for every row of ``claims``, within each group of rows that share ``seats``.

    The seat ``k`` (from 0) of a row has the quotient ``claim / (2 k + 1)`` and
    the highest quotients win; ties go to the larger claim, then to the lower
    ``place``, a column that tells the rows of a group apart. Seats that a row
    wins in any case are given at once: its result differs from its exact share
    by no more than half a seat and its part of all other rows' roundings, so
    only the seats that close to the share compete one by one.
    """
    all_rows = Window.partitionBy(*group)
    share = F.col(seats) * F.col(claim) / F.col("claims")
    reach = F.ceil(F.col("rows") * F.col(claim) / (2 * F.col("claims"))) + 2
    ranked = Window.partitionBy(*group).orderBy(F.desc("quotient"), F.desc(claim), "place", "seat")
    near = (claims.withColumns({"claims": F.sum(claim).over(all_rows), "rows": F.count("*").over(all_rows)})
            .withColumn("sure", F.when(F.col("claims") > 0, F.greatest(F.lit(0), F.floor(share) - reach)).otherwise(0))
            .withColumn("open", F.col(seats) - F.sum("sure").over(all_rows)))
    won = (near.where(F.col(claim) > 0)
           .withColumn("seat", F.explode(F.sequence("sure", F.floor(share) + reach)))
           .withColumn("quotient", F.col(claim) / (2 * F.col("seat") + 1))
           .withColumn("rank", F.row_number().over(ranked)).where("rank <= open")
           .groupBy(*group, "place").agg(F.count("*").alias("won")))
    return (near.join(won, [*group, "place"], "left").withColumn("quota", F.col("sure") + F.coalesce("won", F.lit(0)))
            .drop("claims", "rows", "sure", "open", "won"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that each source should give: its weight's part of all words, at most ``MOST_REPEATS`` times its own.

    Sources are ranked by code point with null last and weigh 1, 2, 3 and so on
    again. What a capped source cannot give goes to the others by weight. In
    the order of cap per weight, the capped sources come first. What is left per
    weight after the sources before one rises up to the first that is not
    capped and falls from there, so its highest value is the level of all
    that are not.
    """
    everything = Window.partitionBy("all")  # one row per source
    by_name = everything.orderBy(F.asc_nulls_last("source"))
    by_cap = everything.orderBy(F.col("cap") / F.col("weight"), "place")
    ranked = (sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("all", F.lit(0))
              .withColumn("place", F.row_number().over(by_name))
              .withColumns({"weight": (F.col("place") - 1) % 3 + 1, "cap": MOST_REPEATS * F.col("source_size")}))
    before, after = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (ranked.withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")))
            .select("all", "place", "source", "source_size", "target"))


def mixed(documents: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """What the mix takes of each document, and the rule that picks whole documents for it.

    The first table has one row per row of ``documents`` (``doc_id``, ``text``,
    ``source``): ``doc_id``, ``size`` in words, ``source_size``, the source's
    ``target`` and ``taken`` words, repeats counted. Only the last document of
    a shard's last pass may be taken in part. Null and empty texts have no
    words. The same rows give the same mix whatever their order.

    The second has a row per shard: ``source``, ``shards``, ``shard``,
    ``passes`` over all its documents and ``border``, up to which documents
    are taken once more.
    """
    sizes = stored(documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = source_targets(sizes)
    block_words = max(1, min(BLOCK_WORDS, (sizes.agg(F.sum("size")).first()[0] or 0) // LEAST_BLOCKS))
    blocks = F.round(F.sum("source_size").over(Window.partitionBy("all")) / block_words)
    sources = apportion(targets.withColumn("blocks", blocks.cast("long")), ["all"], "blocks", "target")
    sources = stored(sources.select("place", "source", "source_size", "target", F.col("quota").alias("source_blocks"),
                                    F.ceil(F.greatest("source_size", F.lit(1)) / SHARD_WORDS).alias("shards")), "sources")

    named = (sizes.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
             .select("doc_id", "size", "s.*").withColumn("shard", _shard(seed, F.col("shards"))))
    shards = (named.groupBy(F.col("place").alias("source_place"), F.col("shard").alias("place"), "source_blocks")
              .agg(F.sum("size").alias("shard_size")))
    quotas = (apportion(shards, ["source_place"], "source_blocks", "shard_size")
              .select(F.col("source_place").alias("place"), F.col("place").alias("shard"), "shard_size",
                      F.least(F.col("quota") * block_words, MOST_REPEATS * F.col("shard_size")).alias("words")))

    size = F.greatest("shard_size", F.lit(1))
    order = Window.partitionBy("place", "shard").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    extra = F.greatest(F.lit(0), F.least("size", F.col("rest") - (F.sum("size").over(order) - F.col("size"))))
    taken = stored(named.join(quotas, ["place", "shard"])
                   .withColumns({"order": _order(seed), "passes": F.floor(F.col("words") / size), "rest": F.col("words") % size})
                   .withColumn("extra", extra)
                   .withColumn("taken", F.col("passes") * F.col("size") + F.col("extra")), "mix")
    rule = (taken.groupBy("source", "shards", "shard", "passes")
            .agg(F.max(F.when((F.col("extra") > 0) & (2 * F.col("extra") >= F.col("size")), F.col("order"))).alias("border")))
    return taken.select("doc_id", "size", "source_size", "target", "taken"), rule


def mixed_documents(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix itself: whole documents with all their columns, as often as the mix takes them.

    A document whose taken part is half of it or more counts as taken. Rules
    are one row per shard, so the texts need no shuffle by ``doc_id``.
    """
    _, rule = mixed(documents, seed)
    rule = stored(rule, "mix-rule").select(*(F.col(c).alias(f"mix {c}") for c in rule.columns))
    shards = rule.select("mix source", "mix shards").distinct()
    copies = F.col("mix passes") + F.coalesce(_order(seed) <= F.col("mix border"), F.lit(False)).cast("long")
    return (documents.join(F.broadcast(shards) if shards.count() < 10_000 else shards, F.col("source").eqNullSafe(F.col("mix source")))
            .withColumn("own shard", _shard(seed, F.col("mix shards"))).drop("mix source", "mix shards")
            .join(rule, F.col("source").eqNullSafe(F.col("mix source")) & (F.col("own shard") == F.col("mix shard")))
            .withColumn("mix copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
            .select(*documents.columns))


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all of ``documents``."""
    return mixed(spark.read.parquet(table_path(data_dir, "documents")))[0]
