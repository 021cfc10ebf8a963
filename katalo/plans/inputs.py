"""Shared inputs of the jobs: tables, skip lists and the segmentation dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from katalo.functions.patterns import load_skip_list
from katalo.functions.segment import Segmenter
from katalo.sources.tables import (
    CATEGORY_LINES,
    COMMODITY_DUMP,
    LABEL_TALLIES,
    SEG_DICTIONARY,
    SKIP_PATTERNS,
    TEXT_LINES,
    load,
)

DECOR = "decor"
ENTITIES = "entities"
PROMO = "promo"


def category_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, CATEGORY_LINES)


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, TEXT_LINES)


def commodity_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, COMMODITY_DUMP)


def label_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, LABEL_TALLIES)


def seg_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, SEG_DICTIONARY, spread=False)


def skip_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, SKIP_PATTERNS, spread=False)


def skip_list(spark: SparkSession, data_dir: str, list_name: str) -> list[str]:
    """The applied patterns of one skip list, in order (refused if any is invalid)."""
    return load_skip_list(skip_patterns(spark, data_dir), list_name)


def segmenter(spark: SparkSession, data_dir: str) -> Segmenter:
    return Segmenter.from_table(spark, load(spark, data_dir, SEG_DICTIONARY, spread=False))
