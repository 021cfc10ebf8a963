"""Validation of the regex skip lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from katalo.functions.patterns import check_skip_lists
from katalo.plans import inputs


def skip_list_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_skip_lists(inputs.skip_patterns(spark, data_dir))
