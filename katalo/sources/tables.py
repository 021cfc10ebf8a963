"""Loading the input tables, one Parquet dataset per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CATEGORY_LINES = "category_lines"
COMMODITY_DUMP = "commodity_dump"
TEXT_LINES = "text_lines"
LABEL_TALLIES = "label_tallies"
SKIP_PATTERNS = "skip_patterns"
SEG_DICTIONARY = "seg_dictionary"

# A table read as at most this many splits is small enough to redistribute cheaply.
SMALL_SPLITS = 4


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Catalyst prunes columns and pushes filters into the scan.

    With ``spread``, a table read as only a few splits (one small file, one
    row group) is redistributed round-robin so the per-row text work that
    follows uses every core; the extra shuffle moves at most ``SMALL_SPLITS``
    splits. Larger inputs already have many splits and are left as they are.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
        if splits <= SMALL_SPLITS and splits < cores:
            df = df.repartition(cores)
    return df
