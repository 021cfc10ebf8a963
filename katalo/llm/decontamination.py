"""Benchmark passages inside training documents, found by winnowed fingerprints.

A window of ``WINDOW`` words holds ``WINDOW - GRAM + 1`` runs of ``GRAM``
words; the smallest hash among them is the window's fingerprint. Equal windows
have equal fingerprints wherever they stand, so joining the fingerprints of
documents with those of benchmark items misses no shared span that long. Each
hit is then extended to its whole window, which must be the same word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from katalo.llm.storage import count_table, stored
from katalo.llm.wordarrays import LETTERS_AND_DIGITS, Words, find_words, mix, slices
from katalo.sources.tables import table_path

WINDOW = 13
GRAM = 8
LEAST_SHARE = 0.05
"""A document is contaminated when at least this share of its words is hit."""
FILTER_BITS = 21

HIT = "struct<fingerprint: long, start: long, length: long, words: string>"


def fingerprints(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Each full window's smallest gram hash, and the word the window starts at."""
    hashes, at = words.grams(gram)
    _, starts = words.grams(window)
    if not len(starts):
        return np.empty(0, dtype=np.uint64), starts
    first = np.searchsorted(at, starts)
    least = hashes[first]
    for i in range(1, window - gram + 1):
        np.minimum(least, hashes[first + i], out=least)
    return least, starts


def _marks(fingerprint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return mix(fingerprint), mix(fingerprint + np.uint64(1))


def _item_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Rows (item_id, fingerprint, length, words): all windows of each item, or the whole of a shorter one."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["item_id"].to_pylist()
            for low, data, offsets in slices(batch["text"]):
                words = find_words(data, offsets, LETTERS_AND_DIGITS, lower=True)
                found = list(zip(*fingerprints(words, window, gram), [window] * len(words.hashes)))
                for length in range(1, window):
                    short = set(words.first[:-1][words.counts == length].tolist())
                    found += [(h, at, length) for h, at in zip(*words.grams(length)) if int(at) in short]
                owner = np.searchsorted(words.first, [at for _, at, _ in found], side="right") - 1
                yield pa.RecordBatch.from_pylist(
                    [{"item_id": ids[low + i], "fingerprint": int(h.astype(np.int64)), "length": n, "words": words.text(at, n)}
                     for (h, at, n), i in zip(found, owner, strict=True)],
                    schema=pa.schema([("item_id", pa.string()), ("fingerprint", pa.int64()), ("length", pa.int64()), ("words", pa.string())]))

    return benchmark.mapInArrow(rows, "item_id string, fingerprint long, length long, words string").distinct()


def _document_windows(documents: DataFrame, window: int, gram: int, short: list[int], table: np.ndarray) -> DataFrame:
    """Per document its number of words and the windows whose fingerprint may be an item's."""
    shift = np.uint64(64 - FILTER_BITS)

    def likely(fingerprint: np.ndarray) -> np.ndarray:
        one, two = _marks(fingerprint)
        at = np.flatnonzero(table[(one >> shift).astype(np.int64)])
        return at[table[(two[at] >> shift).astype(np.int64)]]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, data, offsets in slices(batch["text"]):
                words = find_words(data, offsets, LETTERS_AND_DIGITS, lower=True)
                hits: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
                for length in [*short, window]:
                    found, starts = fingerprints(words, window, gram) if length == window else words.grams(length)
                    keep = likely(found)
                    owner = np.searchsorted(words.first, starts[keep], side="right") - 1
                    for h, at, i in zip(found[keep].astype(np.int64).tolist(), starts[keep].tolist(), owner.tolist(), strict=True):
                        hits[i].append({"fingerprint": h, "start": at - int(words.first[i]), "length": length, "words": words.text(at, length)})
                part = batch.slice(low, len(hits))
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part["doc_id"], pa.array(words.counts, pa.int64()), pa.array(hits, _HITS)],
                    names=["row", "doc_id", "n_words", "windows"])

    return documents.mapInArrow(rows, f"row long, doc_id long, n_words long, windows array<{HIT}>")


_HITS = pa.list_(pa.struct([("fingerprint", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("words", pa.string())]))


def row_key():
    """Tells rows apart by id and text, so that an id used twice mixes nothing up."""
    return F.xxhash64("doc_id", "text")


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM,
                  least_share: float = LEAST_SHARE) -> DataFrame:
    """How much of each document stands in benchmark items.

    Words are runs of ASCII letters and digits and of all characters outside
    ASCII, with A-Z lower-cased. A document's word is hit if it lies in an
    occurrence of any ``window`` consecutive words of an item; an item with
    fewer words counts as one window.

    Returns one row per row of ``documents`` (columns ``doc_id``, ``text``):
    ``row`` (see ``row_key``), ``doc_id``, ``n_words``, ``n_hit``, ``items``
    (sorted ids of the items hit, as strings) and ``contaminated``. Null and
    empty texts have no words and are clean. Items without words hit nothing;
    those without an id hit words but are not listed. With no items, or none
    in common, all documents are clean.
    """
    documents = documents.select(row_key().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                                 F.col("text").cast("string").alias("text"))
    items = stored(_item_windows(benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")),
                                 window, gram), "benchmark-windows")
    short = [r.length for r in items.where(F.col("length") < window).select("length").distinct().collect()]  # fewer than window
    table = count_table(items.select("fingerprint"),
                        lambda batch: iter(_marks(batch["fingerprint"].to_numpy().astype(np.uint64))), FILTER_BITS, marks=True) > 0
    found = stored(_document_windows(documents, window, gram, sorted(short), table), "document-windows")

    hits = (found.where(F.size("windows") > 0).select("row", F.inline("windows"))
            .join(items, ["fingerprint", "length", "words"])
            .select("row", "start", (F.col("start") + F.col("length")).alias("end"), "item_id").distinct())
    before = Window.partitionBy("row").orderBy("start", "end", "item_id").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    per_row = (hits.withColumn("fresh", F.greatest(fresh, F.lit(0)))
               .groupBy("row").agg(F.sum("fresh").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items")))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (found.select("row", "doc_id", "n_words").join(per_row, "row", "left")
            .select("row", "doc_id", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (n_hit * round(1 / least_share) >= F.col("n_words"))).alias("contaminated")))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    bad = contamination(documents, benchmark).where("contaminated").select(F.col("row").alias("contaminated row")).distinct()
    return documents.join(bad, row_key() == F.col("contaminated row"), "left_anti")


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of all of ``documents`` by ``benchmark``, the items as a count and a digest."""
    found = contamination(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
