"""Category labels found in other text: lines that mention a label, and commodities whose title names one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from katalo.functions.segment import Segmenter
from katalo.functions.text import field, scrub, trim_controls
from katalo.operators.project import evaluate_once
from katalo.operators.records import category_records, commodity_parse
from katalo.operators.sequences import KEY, sequence_keys, sequences_found
from katalo.plans import inputs
from katalo.plans.shops import cleaned_shop_lines
from katalo.sources.sinks import through_scratch


def cleaned(text: str | Column, patterns: Sequence[str]) -> Column:
    """Lowercased, stripped at both ends, every pattern match replaced by one space."""
    return scrub(trim_controls(F.lower(text)), patterns, " ")


def label_mentions(lines: DataFrame, texts: DataFrame, patterns: Sequence[str], seg: Segmenter) -> DataFrame:
    """For each cleaned label of the shops: lines of ``texts`` that mention it, and shops that have it.

    Labels and texts (``line_id``, ``line``) are cleaned and cut into tokens
    alike. A line mentions a label if it has the label's tokens one after
    another; it counts once. Labels without a token are left out, null lines
    mention nothing.
    """
    labels = cleaned_shop_lines(lines, patterns).select("label", "shop_id").distinct().groupBy("label").agg(F.count(F.lit(1)).alias("shops"))
    keys, sizes = sequence_keys(through_scratch(evaluate_once(labels, tokens=seg("label")), "label-tokens"))
    words = evaluate_once(texts.where("line is not null").select("line_id", cleaned("line", patterns).alias("text")), tokens=seg("text"))
    counts = sequences_found(words, keys, sizes, "line_id").groupBy(*KEY).agg(F.count(F.lit(1)).alias("lines"))
    return keys.join(counts, KEY, "left").select("label", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), "shops")


def label_mentions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decor = inputs.skip_list(spark, data_dir, inputs.DECOR)
    return label_mentions(inputs.category_lines(spark, data_dir), inputs.text_lines(spark, data_dir), decor, inputs.segmenter(spark, data_dir))


def commodity_categories(dump: DataFrame, lines: DataFrame, patterns: Sequence[str], seg: Segmenter) -> DataFrame:
    """The category whose label a commodity's title names, or null.

    The title is field 1 of the commodity's latest valid record. Of several
    labels the one with most tokens counts, then the category entry with most
    lines, the smallest category id and the smallest label.
    """
    pairs = category_records(lines).groupBy("category_id", cleaned("label", patterns).alias("label")).agg(F.count(F.lit(1)).alias("lines"))
    keys, sizes = sequence_keys(through_scratch(evaluate_once(pairs, tokens=seg("label")), "label-tokens"))
    order = F.struct((-F.col("lines")).alias("order"), "category_id", "label")
    best = keys.groupBy(*KEY).agg(F.min(order).alias("best"))
    titles = (commodity_parse(dump).where(F.col("reason").isNull()).select("commodity_id", "rec_key", field("fields", 1).alias("title"))
              .groupBy("commodity_id").agg(F.max_by("title", "rec_key").alias("title")))
    titles = through_scratch(titles, "titles")
    words = evaluate_once(titles.select("commodity_id", cleaned("title", patterns).alias("title")), tokens=seg("title"))
    named = (sequences_found(words, keys, sizes, "commodity_id").join(best, KEY)
             .groupBy("commodity_id").agg(F.min(F.struct((-F.col("size")).alias("size"), "best")).alias("named")))
    return titles.join(named, "commodity_id", "left").select("commodity_id", "named.best.category_id", "named.best.label")


def commodity_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decor = inputs.skip_list(spark, data_dir, inputs.DECOR)
    return commodity_categories(inputs.commodity_dump(spark, data_dir), inputs.category_lines(spark, data_dir), decor, inputs.segmenter(spark, data_dir))
