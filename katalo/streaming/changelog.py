"""A keyed table kept as a changelog of micro-batch outputs.

Each micro-batch writes its rows below ``<table>/batch_id=<id>``. A batch that
is replayed after a failure writes them to a new folder there, and readers take
the newest whole one, so its rows count once and no file is ever replaced.
Reading keeps, for every key, the row of the latest batch that touched it: an
upsert table that needs no transactional format.
``compact`` writes a snapshot that stands for all earlier batches.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from katalo.sources.sinks import finished_folders

BATCH = "batch_id"
ATTEMPT = "written_at"


def batch_path(table_dir: str, batch_id: int) -> str:
    return os.path.join(table_dir, f"{BATCH}={batch_id}")


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows; those of a replay of the same batch count in their place."""
    df.write.parquet(os.path.join(batch_path(table_dir, batch_id), f"{ATTEMPT}={time.time_ns()}"))


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    full = StructType(list(schema.fields) + [StructField(BATCH, LongType())])
    newest = {os.path.dirname(folder): folder for folder in finished_folders(spark, os.path.join(path, f"{BATCH}=*", f"{ATTEMPT}=*"))}
    if not newest:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(*newest.values()).select(*full.fieldNames())


def snapshots_dir(table_dir: str) -> str:
    return table_dir.rstrip("/") + "-snapshots"


def read_log(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The newest snapshot and every row written after it, with its ``batch_id``; empty when nothing has been written."""
    log, snapshots = _read(spark, table_dir, schema), _read(spark, snapshots_dir(table_dir), schema)
    newest = snapshots.agg(F.max(BATCH)).first()[0]
    if newest is None:
        return log
    return snapshots.where(F.col(BATCH) == newest).unionByName(log.where(F.col(BATCH) > newest))


def latest(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The row of the latest batch for every key."""
    newest = F.max_by(F.struct(*values), BATCH).alias("_v")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def read_latest(spark: SparkSession, table_dir: str, schema: StructType, keys: list[str]) -> DataFrame:
    values = [f.name for f in schema.fields if f.name not in keys]
    return latest(read_log(spark, table_dir, schema), keys, values)


def compact(spark: SparkSession, table_dir: str, schema: StructType, keys: list[str], batch_id: int,
            merge: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write a snapshot of the table as it is after batch ``batch_id``.

    Readers take the newest snapshot and only the batches after it, so the
    stream goes on with its next batch as if nothing had happened. Rows are
    merged to the latest per key, or by ``merge`` where they add up. The
    batches that a snapshot covers are no longer read; removing them is left
    to the table's owner.
    """
    log = read_log(spark, table_dir, schema).where(F.col(BATCH) <= batch_id)
    rows = merge(log) if merge else latest(log, keys, [f.name for f in schema.fields if f.name not in keys])
    write_batch(rows.select(*schema.fieldNames()), snapshots_dir(table_dir), batch_id)
