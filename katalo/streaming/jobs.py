"""Streaming jobs over landed dump files.

Dump files land as Parquet files in a landing folder. Each job reads that
folder as a file stream, keeps
its progress and any aggregation state in a checkpoint folder, and writes
each micro-batch through :mod:`katalo.streaming.changelog`, so a stop and a
restart neither lose nor double-count a line. ``run`` processes everything
that has landed and returns; call it again after more files land. A batch that
feeds several tables is read from its files for each of them instead of being
kept in memory, so what a task reads does not grow with the batch.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from katalo.functions.segment import Segmenter
from katalo.functions.text import dump_day, join_tokens
from katalo.operators.aggregate import concat_counted
from katalo.operators.records import category_parse, commodity_parse, shop_line_rejects
from katalo.plans.labels import labelled_lines
from katalo.plans.shops import cleaned_shop_lines
from katalo.plans.words import words
from katalo.streaming import changelog

CATEGORY_LINE_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("arrived_at", TimestampType()),
    StructField("line", StringType()),
])
TEXT_LINE_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("file_name", StringType()),
    StructField("arrived_at", TimestampType()),
    StructField("line", StringType()),
])
COMMODITY_SCHEMA = StructType([StructField("rec_key", LongType()), StructField("value", StringType())])

LABEL_COUNT_SCHEMA = StructType([StructField("label", StringType()), StructField("cnt", LongType())])
WORD_COUNT_SCHEMA = StructType([StructField("word", StringType()), StructField("cnt", LongType())])
RECORD_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("category_id", LongType()),
    StructField("parent_id", LongType()),
    StructField("shop_id", IntegerType()),
    StructField("label", StringType()),
])
REJECT_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("reason", StringType()),
    StructField("line", StringType()),
])
PIECE_SCHEMA = StructType([
    StructField("shop_id", IntegerType()), StructField("piece", StringType()), StructField("n", LongType())
])
DOCUMENT_SCHEMA = StructType([StructField("shop_id", IntegerType()), StructField("document", StringType())])
PATH_PIECE_SCHEMA = StructType([
    StructField("commodity_id", LongType()), StructField("path", StringType()), StructField("n", LongType())
])
PATHS_SCHEMA = StructType([StructField("commodity_id", LongType()), StructField("paths", StringType())])
COMMODITY_REJECT_SCHEMA = StructType([
    StructField("rec_key", LongType()), StructField("reason", StringType()), StructField("n_fields", IntegerType())
])
WINDOW_COUNT_SCHEMA = StructType([
    StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()),
    StructField("label", StringType()),
    StructField("cnt", LongType()),
])


class StreamFolders:
    """The folders of one streaming job: landing input, checkpoint and output tables."""

    def __init__(self, landing: str, state: str):
        self.landing = landing
        self.state = state

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.state, "checkpoint")

    def table(self, name: str) -> str:
        return os.path.join(self.state, name)


def read_landed(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream, oldest files first; a batch takes all that has landed unless limited."""
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(landing)


def _run(stream_writer) -> None:
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Running label counts --------------------------------------------------------

def run_label_counts(spark: SparkSession, folders: StreamFolders, files_per_batch: int | None = None) -> None:
    """Fold newly landed category dump files into running label counts (update mode)."""
    lines = read_landed(spark, folders.landing, CATEGORY_LINE_SCHEMA, files_per_batch)
    counts = labelled_lines(lines).groupBy("label").agg(F.count(F.lit(1)).alias("cnt"))
    table = folders.table("label_counts")
    _run(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", folders.checkpoint)
        .foreachBatch(lambda df, bid: changelog.write_batch(df, table, bid))
    )


def label_counts(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return changelog.read_latest(spark, folders.table("label_counts"), LABEL_COUNT_SCHEMA, ["label"])


# Running word counts ---------------------------------------------------------

def run_word_counts(spark: SparkSession, folders: StreamFolders, files_per_batch: int | None = None) -> None:
    lines = read_landed(spark, folders.landing, TEXT_LINE_SCHEMA, files_per_batch)
    counts = words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    table = folders.table("word_counts")
    _run(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", folders.checkpoint)
        .foreachBatch(lambda df, bid: changelog.write_batch(df, table, bid))
    )


def word_counts(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return changelog.read_latest(spark, folders.table("word_counts"), WORD_COUNT_SCHEMA, ["word"])


# Category ingest -------------------------------------------------------------

def run_category_ingest(spark: SparkSession, folders: StreamFolders, files_per_batch: int | None = None) -> None:
    """Route every landed line to the typed records table or the quarantine table."""
    records, rejects = folders.table("records"), folders.table("rejects")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        parsed = category_parse(batch)
        changelog.write_batch(
            parsed.where(F.col("reason").isNull()).select(*RECORD_SCHEMA.fieldNames()), records, batch_id
        )
        changelog.write_batch(
            parsed.where(F.col("reason").isNotNull()).select(*REJECT_SCHEMA.fieldNames()), rejects, batch_id
        )

    lines = read_landed(spark, folders.landing, CATEGORY_LINE_SCHEMA, files_per_batch)
    _run(lines.writeStream.option("checkpointLocation", folders.checkpoint).foreachBatch(ingest))


def ingested_records(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return changelog.read_log(spark, folders.table("records"), RECORD_SCHEMA).drop(changelog.BATCH)


def ingested_rejects(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return changelog.read_log(spark, folders.table("rejects"), REJECT_SCHEMA).drop(changelog.BATCH)


# Shop documents, upserted per batch --------------------------------------------

def run_shop_documents(spark: SparkSession, folders: StreamFolders, patterns: Sequence[str],
                       seg: Segmenter, files_per_batch: int | None = None) -> None:
    """Rewrite the document of every shop that gained accepted lines in a batch.

    Each batch's pieces are stored counted per (shop, piece); a touched
    shop's document is rebuilt from its pieces of all batches so far.
    """
    pieces_t, docs_t, rejects_t = folders.table("pieces"), folders.table("documents"), folders.table("rejects")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        cleaned = cleaned_shop_lines(batch, patterns)
        pieces = cleaned.groupBy("shop_id", join_tokens(seg("label")).alias("piece")).agg(
            F.count(F.lit(1)).alias("n")
        )
        changelog.write_batch(pieces, pieces_t, batch_id)
        changelog.write_batch(shop_line_rejects(batch), rejects_t, batch_id)
        log = changelog.read_log(spark, pieces_t, PIECE_SCHEMA).where(F.col(changelog.BATCH) <= batch_id)
        touched = log.where(F.col(changelog.BATCH) == batch_id).select("shop_id").distinct()
        history = log.join(touched, "shop_id", "left_semi")
        changelog.write_batch(concat_counted(history, "shop_id", "piece", "n", "document"), docs_t, batch_id)

    lines = read_landed(spark, folders.landing, CATEGORY_LINE_SCHEMA, files_per_batch)
    _run(lines.writeStream.option("checkpointLocation", folders.checkpoint).foreachBatch(upsert))


def shop_documents(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return changelog.read_latest(spark, folders.table("documents"), DOCUMENT_SCHEMA, ["shop_id"])


# Commodity paths, upserted per batch ----------------------------------------

def run_commodity_paths(spark: SparkSession, folders: StreamFolders, files_per_batch: int | None = None) -> None:
    """Recompute the paths of every commodity that gained valid records in a batch."""
    pieces_t, paths_t, rejects_t = folders.table("path_pieces"), folders.table("paths"), folders.table("rejects")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        parsed = commodity_parse(batch)
        valid = parsed.where(F.col("reason").isNull())
        counted = valid.groupBy("commodity_id", "path").agg(F.count(F.lit(1)).alias("n"))
        changelog.write_batch(counted, pieces_t, batch_id)
        changelog.write_batch(
            parsed.where(F.col("reason").isNotNull()).select(
                "rec_key", "reason",
                F.when(F.col("value").isNotNull(), F.col("n_fields")).cast("int").alias("n_fields"),
            ),
            rejects_t,
            batch_id,
        )
        log = changelog.read_log(spark, pieces_t, PATH_PIECE_SCHEMA).where(F.col(changelog.BATCH) <= batch_id)
        touched = log.where(F.col(changelog.BATCH) == batch_id).select("commodity_id").distinct()
        history = log.join(touched, "commodity_id", "left_semi")
        changelog.write_batch(concat_counted(history, "commodity_id", "path", "n", "paths"), paths_t, batch_id)

    dump = read_landed(spark, folders.landing, COMMODITY_SCHEMA, files_per_batch)
    _run(dump.writeStream.option("checkpointLocation", folders.checkpoint).foreachBatch(upsert))


def commodity_rejects(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return changelog.read_log(spark, folders.table("rejects"), COMMODITY_REJECT_SCHEMA).drop(changelog.BATCH)


def commodity_paths(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return changelog.read_latest(spark, folders.table("paths"), PATHS_SCHEMA, ["commodity_id"])


def compact_pieces(spark: SparkSession, table_dir: str, schema: StructType, batch_id: int) -> None:
    """Sum the counted pieces of all batches up to ``batch_id``, so later batches read one row per piece."""
    keys = [f.name for f in schema.fields if f.name != "n"]
    changelog.compact(spark, table_dir, schema, keys, batch_id, lambda log: log.groupBy(*keys).agg(F.sum("n").alias("n")))


# Windowed label counts ------------------------------------------------------

def run_windowed_label_counts(spark: SparkSession, folders: StreamFolders, window: str = "1 hour",
                              lateness: str = "2 days", files_per_batch: int | None = None) -> None:
    """Label counts per event-time window, the event time being the dump time of the file.

    Lines whose dump time is older than the watermark (the latest dump time
    seen minus ``lateness``) are dropped. A window's counts are written again
    whenever they change, so windows that are still open are there too.
    """
    lines = read_landed(spark, folders.landing, CATEGORY_LINE_SCHEMA, files_per_batch)
    day_start = F.timestamp_seconds(F.unix_date(dump_day("file_name")).cast("bigint") * 86_400)
    timed = labelled_lines(lines).withColumn("dump_time", day_start)
    counts = (
        timed.withWatermark("dump_time", lateness)
        .groupBy(F.window("dump_time", window), "label")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "label", "cnt"
        )
    )
    table = folders.table("windowed_counts")
    _run(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", folders.checkpoint)
        .foreachBatch(lambda df, bid: changelog.write_batch(df, table, bid))
    )


def windowed_label_counts(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    keys = ["window_start", "window_end", "label"]
    return changelog.read_latest(spark, folders.table("windowed_counts"), WINDOW_COUNT_SCHEMA, keys)


# Hourly label counts of the stamped feed -------------------------------------

FEED_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("file_name", StringType()),
    StructField("arrived_at", TimestampType()),
    StructField("dumped_at", TimestampType()),
    StructField("line", StringType()),
])
HOUR_COUNT_SCHEMA = StructType([
    StructField("window_start", TimestampType()), StructField("label", StringType()), StructField("cnt", LongType())
])


def run_feed_label_counts(spark: SparkSession, folders: StreamFolders, lateness_hours: int = 48,
                          files_per_batch: int | None = None) -> None:
    """Label counts per UTC hour of ``dumped_at``, without lines that arrived more than ``lateness_hours`` after it.

    Lateness is judged line by line, so batches can be counted alone and added
    up on reading: nothing depends on how files fall into batches, and no
    window is kept in memory.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("dumped_at") / 3600) * 3600)
    in_time = F.unix_micros("arrived_at") - F.unix_micros("dumped_at") <= lateness_hours * 3_600_000_000
    table = folders.table("hour_counts")

    def count(batch: DataFrame, batch_id: int) -> None:
        lines = labelled_lines(batch.where(in_time)).select(hour.alias("window_start"), "label")
        changelog.write_batch(lines.groupBy("window_start", "label").agg(F.count(F.lit(1)).alias("cnt")), table, batch_id)

    lines = read_landed(spark, folders.landing, FEED_SCHEMA, files_per_batch)
    _run(lines.writeStream.option("checkpointLocation", folders.checkpoint).foreachBatch(count))


def feed_label_counts(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    log = changelog.read_log(spark, folders.table("hour_counts"), HOUR_COUNT_SCHEMA)
    return log.groupBy("window_start", "label").agg(F.sum("cnt").alias("cnt"))


# Frequent labels of the feed in bounded memory --------------------------------

SUMMARY_LABELS = 20_000
LEAST_FREQUENT_SHARE = 0.00075
"""Labels estimated at this share of all lines are reported; with the error below it lies between 0.0005 and 0.001."""


def merged_summary(counts: DataFrame, size: int = SUMMARY_LABELS) -> DataFrame:
    """At most ``size`` labels with counts that are too low by at most ``lines / (size + 1)``, from counts of several parts.

    The count of the first label that no longer fits is taken off every label,
    so it is lost at least ``size + 1`` times whenever it is lost once. This
    bound holds for all merges together. The row with a null label, the number
    of lines, stays as it is.
    """
    total = counts.groupBy("label").agg(F.sum("cnt").alias("cnt"))
    most = total.where("label is not null").orderBy(F.desc("cnt")).limit(size + 1)
    least, n = most.agg(F.min("cnt"), F.count(F.lit(1))).first()
    left = F.col("cnt") - F.when(F.col("label").isNotNull(), F.lit(least if n > size else 0)).otherwise(0)
    return total.select("label", left.alias("cnt")).where("cnt > 0")


def run_frequent_labels(spark: SparkSession, folders: StreamFolders, files_per_batch: int | None = None, size: int = SUMMARY_LABELS) -> None:
    """Fold newly landed feed files into a summary of the most frequent labels.

    Each batch writes the whole summary, made from its own counts and the
    summary before it; a replayed batch starts from the same one again.
    """
    table = folders.table("frequent_labels")

    def fold(batch: DataFrame, batch_id: int) -> None:
        counts = labelled_lines(batch).groupBy("label").agg(F.count(F.lit(1)).alias("cnt")).persist()
        lines = counts.agg(F.lit(None).cast("string").alias("label"), F.coalesce(F.sum("cnt"), F.lit(0)).alias("cnt"))
        log = changelog.read_log(spark, table, LABEL_COUNT_SCHEMA)
        before = log.where(F.col(changelog.BATCH) == batch_id - 1).select("label", "cnt")
        changelog.write_batch(merged_summary(counts.union(lines).union(before), size), table, batch_id)
        counts.unpersist()

    lines = read_landed(spark, folders.landing, FEED_SCHEMA, files_per_batch)
    _run(lines.writeStream.option("checkpointLocation", folders.checkpoint).foreachBatch(fold))


def frequent_labels(spark: SparkSession, folders: StreamFolders, least_share: float = LEAST_FREQUENT_SHARE) -> DataFrame:
    """Labels that make up at least ``least_share`` of all lines: ``label``, ``cnt_est`` and ``feed_lines``."""
    log = changelog.read_log(spark, folders.table("frequent_labels"), LABEL_COUNT_SCHEMA)
    newest = log.where(F.col(changelog.BATCH) == log.agg(F.max(changelog.BATCH)).first()[0])
    lines = newest.where("label is null").agg(F.sum("cnt")).first()[0] or 0
    return newest.where(F.col("label").isNotNull() & (F.col("cnt") >= least_share * lines)).select(
        "label", F.col("cnt").alias("cnt_est"), F.lit(lines).cast("bigint").alias("feed_lines"))
