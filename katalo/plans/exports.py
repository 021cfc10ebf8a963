"""Job runs that write their results: ordered text, quarantine tables, shards and key/value files.

Each ``export_*`` function takes a job's input, writes everything the job
leaves behind below the new folder ``out_dir`` and returns the result's rows as
they were written. The ``*_run`` functions do that for the tables of a data
folder, with a fresh folder in the shared scratch space as ``out_dir``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from katalo.functions.patterns import load_skip_lists
from katalo.functions.segment import Segmenter
from katalo.operators.records import COMMODITY_PATH_FIELDS, category_parse, commodity_parse
from katalo.plans import commodities, inputs, labels, shops, tallies, words
from katalo.session import scratch_path
from katalo.sources import sinks
from katalo.streaming import changelog


def _written(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as a table and read them back, so that what follows need not compute them again."""
    sinks.write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _ordered_text(rows: DataFrame, path: str, key: str, value: str, order: Sequence[str]) -> DataFrame:
    ordered = _written(rows, f"{path}_table").orderBy(*order)
    sinks.write_kv_text(ordered, path, key, value)
    return ordered


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``df`` and the number of its rows, counted while a later step reads them."""
    seen = Observation(name)
    return df.observe(seen, F.count(F.lit(1)).alias(name)), seen


def export_label_frequency(lines: DataFrame, out_dir: str, case_sensitive: bool = True,
                           patterns: Sequence[str] = ()) -> tuple[DataFrame, dict[str, int]]:
    """Write ``cnt<TAB>label`` lines, least frequent first; also return the lines read and accepted."""
    lines, read = _counted(lines, "lines_read")
    kept, accepted = _counted(labels.labelled_lines(lines, case_sensitive, patterns), "lines_accepted")
    counts = kept.groupBy("label").agg(F.count(F.lit(1)).alias("cnt")).select("cnt", "label")
    rows = _ordered_text(counts, os.path.join(out_dir, "label_frequency"), "cnt", "label", ["cnt", "label"])
    return rows, {**read.get, **accepted.get}


def export_word_count(lines: DataFrame, out_dir: str, case_sensitive: bool = True,
                      patterns: Sequence[str] = ()) -> tuple[DataFrame, dict[str, int]]:
    """Write ``word<TAB>cnt`` lines in word order; also return the lines read and tokens emitted."""
    lines, read = _counted(lines, "lines_read")
    found, tokens = _counted(words.words(lines, case_sensitive, patterns), "tokens")
    counts = found.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    rows = _ordered_text(counts, os.path.join(out_dir, "word_count"), "word", "cnt", ["word"])
    return rows, {**read.get, **tokens.get}


def export_ranked_tallies(counts: DataFrame, out_dir: str) -> DataFrame:
    """Write the records of earlier count files as ``cnt<TAB>label`` lines, least frequent first."""
    rows = counts.select(F.col("cnt").cast("bigint").alias("cnt"), "label")
    return _ordered_text(rows, os.path.join(out_dir, "ranked_label_tallies"), "cnt", "label", ["cnt", "label"])


def export_shop_documents(lines: DataFrame, out_dir: str, patterns: Sequence[str],
                          seg: Segmenter | None) -> tuple[DataFrame, dict[str, int]]:
    """Write the three shop-document files and the bad-shop-id quarantine; also return the lines read and accepted.

    Lines without the columns that name their place (raw text) are set aside
    with the line and reason alone.
    """
    place = [c for c in ("line_id", "file_name", "line_no") if c in lines.columns]
    lines, read = _counted(lines, "lines_read")
    parsed = _written(shops.parsed_shop_lines(lines, patterns, place), os.path.join(out_dir, "parsed_shop_lines"))
    sinks.write_table(parsed.where("shop_id is null").select(*place, F.lit("bad_shop_id").alias("reason"), "line"), os.path.join(out_dir, "shop_line_rejects"))
    kept, accepted = _counted(parsed.where("shop_id is not null"), "lines_accepted")
    docs = _written(shops.documents_from_cleaned(kept, seg), os.path.join(out_dir, "shop_documents_table"))
    sinks.write_sharded(docs, os.path.join(out_dir, "shop_documents"), "shop_id", "document", shards=shops.SHARDS)
    return docs, {**read.get, **accepted.get}


def export_shop_chunks(lines: DataFrame, out_dir: str, patterns: Sequence[str], seg: Segmenter) -> DataFrame:
    """Write shop documents as a table of numbered chunks, and the bad-shop-id quarantine."""
    place = ["line_id", "file_name", "line_no"]
    parsed = _written(shops.parsed_shop_lines(lines, patterns, place), os.path.join(out_dir, "parsed_shop_lines"))
    sinks.write_table(parsed.where("shop_id is null").select(*place, F.lit("bad_shop_id").alias("reason"), "line"), os.path.join(out_dir, "shop_line_rejects"))
    return _written(shops.document_chunks(parsed.where("shop_id is not null"), seg), os.path.join(out_dir, "shop_document_chunks"))


def export_category_records(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write typed records and the quarantine."""
    place, values = ["line_id", "file_name", "line_no"], ["category_id", "parent_id", "shop_id", "label"]
    rejected = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    parsed = _written(category_parse(lines).select(*place, "reason", rejected, *values), os.path.join(out_dir, "parsed_category_lines"))
    sinks.write_table(parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason", "line"),
                      os.path.join(out_dir, "category_line_rejects"))
    return _written(parsed.where(F.col("reason").isNull()).select("line_id", "category_id", "parent_id", "shop_id", "label"),
                    os.path.join(out_dir, "category_records"))


def _parsed_commodities(dump: DataFrame, out_dir: str) -> DataFrame:
    """Write the quarantine and return the typed valid records, both from rows that are parsed once."""
    attributes = [f"attr{i}" for i in COMMODITY_PATH_FIELDS]
    n_fields = F.when(F.col("value").isNotNull(), F.col("n_fields")).cast("int").alias("n_fields")
    parsed = _written(commodity_parse(dump).select("rec_key", "reason", n_fields, "commodity_id", *attributes, "path"), os.path.join(out_dir, "parsed_commodities"))
    sinks.write_table(parsed.where("reason is not null").select("rec_key", "reason", "n_fields"), os.path.join(out_dir, "commodity_record_rejects"))
    return parsed.where("reason is null").select("rec_key", "commodity_id", *attributes, "path")


def export_commodity_records(dump: DataFrame, out_dir: str) -> DataFrame:
    """Write typed commodity records and the quarantine."""
    return _written(_parsed_commodities(dump, out_dir), os.path.join(out_dir, "commodity_records"))


def export_commodity_paths(dump: DataFrame, out_dir: str) -> DataFrame:
    """Write the bad-record quarantine and ``commodity_id<TAB>paths`` lines in id order."""
    paths = commodities.paths_of_records(_parsed_commodities(dump, out_dir))
    return _ordered_text(paths, os.path.join(out_dir, "commodity_paths"), "commodity_id", "paths", ["commodity_id"])


def export_label_counts(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write (text label, 32-bit count) pairs as a SequenceFile and read it back; fails if a count needs 64 bits."""
    path = os.path.join(out_dir, "label_counts")
    sinks.write_sequence_file(labels.label_counts(lines), path, "label", "cnt")
    return sinks.read_sequence_file(lines.sparkSession, path)


LABEL_TOTALS_SCHEMA = StructType([
    StructField("label", StringType()),
    StructField("earlier", LongType()),
    StructField("fresh", LongType()),
    StructField("total", LongType()),
])


def upsert_label_totals(spark: SparkSession, data_dir: str, table_dir: str) -> None:
    """Merge fresh and earlier label totals into a table keyed by label.

    Existing labels are updated and new ones inserted by writing the merged
    rows as the table's next batch; readers keep the latest row per label,
    so running again on the same inputs leaves the table's content unchanged.
    """
    rows = tallies.label_totals(inputs.label_tallies(spark, data_dir), inputs.category_lines(spark, data_dir))
    log = changelog.read_log(spark, table_dir, LABEL_TOTALS_SCHEMA)
    last = log.agg(F.max(changelog.BATCH)).collect()[0][0]
    changelog.write_batch(rows, table_dir, 0 if last is None else last + 1)


def label_totals_table(spark: SparkSession, table_dir: str):
    return changelog.read_latest(spark, table_dir, LABEL_TOTALS_SCHEMA, ["label"])


def label_frequency_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_label_frequency(inputs.category_lines(spark, data_dir), scratch_path(spark, "label-frequency"))[0]


def label_frequency_cleaned_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """With whole lines lowercased and the 'decor' skip list deleted from them."""
    decor = inputs.skip_list(spark, data_dir, inputs.DECOR)
    return export_label_frequency(inputs.category_lines(spark, data_dir), scratch_path(spark, "label-frequency"), False, decor)[0]


def word_count_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_word_count(inputs.text_lines(spark, data_dir), scratch_path(spark, "word-count"))[0]


def word_count_cleaned_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """With lines lowercased and the 'entities' skip list deleted from them."""
    entities = inputs.skip_list(spark, data_dir, inputs.ENTITIES)
    return export_word_count(inputs.text_lines(spark, data_dir), scratch_path(spark, "word-count"), False, entities)[0]


def ranked_label_tallies_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_ranked_tallies(inputs.label_tallies(spark, data_dir), scratch_path(spark, "ranked-tallies"))


def shop_documents_run(spark: SparkSession, data_dir: str) -> DataFrame:
    decor = inputs.skip_list(spark, data_dir, inputs.DECOR)
    return export_shop_documents(inputs.category_lines(spark, data_dir), scratch_path(spark, "shop-documents"), decor,
                                 inputs.segmenter(spark, data_dir))[0]


def shop_documents_unsegmented_run(spark: SparkSession, data_dir: str) -> DataFrame:
    decor = inputs.skip_list(spark, data_dir, inputs.DECOR)
    return export_shop_documents(inputs.category_lines(spark, data_dir), scratch_path(spark, "shop-documents"), decor, None)[0]


def shop_document_chunks_run(spark: SparkSession, data_dir: str) -> DataFrame:
    decor = inputs.skip_list(spark, data_dir, inputs.DECOR)
    return export_shop_chunks(inputs.category_lines(spark, data_dir), scratch_path(spark, "shop-chunks"), decor, inputs.segmenter(spark, data_dir))


def category_records_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_category_records(inputs.category_lines(spark, data_dir), scratch_path(spark, "category-records"))


def commodity_records_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_commodity_records(inputs.commodity_dump(spark, data_dir), scratch_path(spark, "commodity-records"))


def commodity_paths_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_commodity_paths(inputs.commodity_dump(spark, data_dir), scratch_path(spark, "commodity-paths"))


def distinct_commodity_records_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(commodities.distinct_records(inputs.commodity_dump(spark, data_dir)), scratch_path(spark, "distinct-commodity-records"))


def label_counts_export_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_label_counts(inputs.category_lines(spark, data_dir), scratch_path(spark, "label-counts"))


def label_totals_upsert_run(spark: SparkSession, data_dir: str) -> DataFrame:
    table = os.path.join(scratch_path(spark, "label-totals"), "totals")
    upsert_label_totals(spark, data_dir, table)
    return label_totals_table(spark, table)


def joined_skip_list(spark: SparkSession, data_dir: str, *names: str) -> list[str]:
    """Several skip lists as one, each in line order, without repeats."""
    return load_skip_lists(inputs.skip_patterns(spark, data_dir), names)
