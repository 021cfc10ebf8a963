"""Language of web pages by fusing all evidence with Bayes' rule.

The evidence is the text itself, the language that the markup declares, the
end of the host's address and what other pages of the host are written in. A
text model learnt from documents of known language gives first guesses; grouped
sums of these say how far declarations and addresses can be trusted and give
each host a prior, which leans on that of the address above it the more, the
fewer pages the host has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from katalo.llm.page_text import blocks, host_of
from katalo.llm.storage import stored
from katalo.llm.wordarrays import LOWER, slices
from katalo.sources.tables import table_path

BINS = 1 << 14
TEXT_WEIGHT = 0.3
"""Overlapping three-byte grams repeat each other's evidence; this is the part of it that counts."""
PARENT_PAGES = 5.0
"""The address above counts for a host's prior as much as this many pages."""
DOUBT = 1.0

_DECLARED = re.compile(r"""<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", re.I)


def _grams(data: np.ndarray) -> np.ndarray:
    """Bins of all runs of three bytes, A-Z lower-cased."""
    data = LOWER[data].astype(np.uint32)
    return ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(18)).astype(np.int64)


def text_model(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order and the log likelihood of each gram bin in each, from ``lang`` and ``text`` of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for low, data, offsets in slices(batch["text"]):
                bins = _grams(data)
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                    if b - a > 2:
                        total.setdefault(langs[low + i], np.zeros(BINS, np.int64))
                        np.add.at(total[langs[low + i]], bins[a : b - 2], 1)
        for lang, counts in total.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "counts": [counts.tobytes()]})

    def add(table: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(c.as_buffer(), np.int64) for c in table["counts"])
        return pa.table({"lang": table["lang"][:1], "counts": pa.array([counts.tobytes()], pa.binary())})

    known = documents.where("lang is not null").select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    rows = sorted(known.mapInArrow(count, "lang string, counts binary").groupBy("lang").applyInArrow(add, "lang string, counts binary").collect())
    counts = np.array([np.frombuffer(r["counts"], np.int64) for r in rows]).reshape(-1, BINS) + 0.5
    return [r.lang for r in rows], np.log(counts / counts.sum(axis=1, keepdims=True))


def _read(pages: DataFrame, likelihoods: np.ndarray) -> DataFrame:
    """Per page: host, declared language, and the log likelihood of its text in each language."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, declared, text = [], [], []
            for url, page in zip(batch["url"].to_pylist(), batch["html"].to_pylist(), strict=True):
                own = " ".join(t for _, _, t in blocks(page or "")).encode()
                counts = np.bincount(_grams(np.frombuffer(own, np.uint8)), minlength=BINS) if len(own) > 2 else np.zeros(BINS)
                hosts.append(host_of(url or ""))
                declared.append(m[1].lower() if (m := _DECLARED.search(page or "")) else "")
                text.append(TEXT_WEIGHT * likelihoods @ counts)
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(hosts, pa.string()), pa.array(declared, pa.string()),
                                              pa.array(text, pa.list_(pa.float64()))], names=["page_id", "url", "host", "declared", "text"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), *(F.col(c).cast("string").alias(c) for c in ("url", "html")))
            .mapInArrow(rows, "page_id long, url string, host string, declared string, text array<double>"))


def _normal(logs: Column) -> Column:
    """Probabilities from log weights."""
    top = F.array_max(logs)
    shares = F.transform(logs, lambda x: F.exp(x - top))
    return F.transform(shares, lambda x: x / F.aggregate(shares, F.lit(0.0), lambda s, y: s + y))


def _sums(rows: DataFrame, key: str, n: int) -> DataFrame:
    """Sum of the first guesses of all rows with the same key."""
    return rows.groupBy(key).agg(F.array(*(F.sum(F.col("guess")[i]) for i in range(n))).alias(f"{key} sums"))


def _add(*logs: Column) -> Column:
    total = logs[0]
    for other in logs[1:]:
        total = F.zip_with(total, other, lambda x, y: x + y)
    return total


def page_languages(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """The language of every page.

    Returns one row per row of ``pages`` (``page_id``, ``url``, ``html``):
    ``page_id``, ``url``, ``lang``, its ``probability``, ``declared`` by the
    markup (empty if nothing is) and ``text_lang``, the guess from the text
    alone. A page without text or url is judged by what is left, in the end by
    how common each language is. Without a document of known language nothing
    can be told and ``lang`` is null.
    """
    langs, likelihoods = text_model(documents)
    n = len(langs)
    if not n:
        unknown = F.lit(None).cast("string")
        return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), unknown.alias("lang"),
                            F.lit(None).cast("double").alias("probability"), F.lit("").alias("declared"), unknown.alias("text_lang"))
    read = stored(_read(pages, likelihoods).withColumn("guess", _normal(F.col("text")))
                  .withColumn("suffix", F.substring_index("host", ".", -1)).withColumn("domain", F.substring_index("host", ".", -2)), "page-evidence")

    everything = F.array(*(F.coalesce(F.sum(F.col("guess")[i]), F.lit(0.0)) for i in range(n)))
    total = np.array(read.agg(everything.alias("s")).first()["s"]) + DOUBT / n
    overall = F.array(*map(F.lit, (total / total.sum()).tolist()))

    def lean(sums: str, parent: Column) -> Column:
        size = F.aggregate(F.col(sums), F.lit(0.0), lambda s, x: s + x)
        return F.zip_with(F.col(sums), parent, lambda x, p: (x + PARENT_PAGES * p) / (size + PARENT_PAGES))

    levels = read.select("host", "domain", "suffix").distinct()
    for key in ("suffix", "domain", "host"):
        levels = levels.join(_sums(read, key, n), key)
    priors = (levels.withColumn("above", lean("suffix sums", overall)).withColumn("above", lean("domain sums", F.col("above")))
              .select("host", F.transform(lean("host sums", F.col("above")), lambda x: F.log(x)).alias("prior")))
    # How likely each declaration is for a page of each language.
    trust = (_sums(read, "declared", n)
             .select("declared", F.transform(F.zip_with("declared sums", F.array(*map(F.lit, total.tolist())), lambda x, t: (x + DOUBT / n) / (t + DOUBT)), lambda x: F.log(x)).alias("trust")))
    best = lambda chances: F.element_at(F.array(*map(F.lit, langs)), F.array_position(chances, F.array_max(chances)).cast("int"))
    judged = read.join(priors, "host").join(trust, "declared").withColumn("chances", _normal(_add(F.col("text"), F.col("prior"), F.col("trust"))))
    return judged.select("page_id", "url", best(F.col("chances")).alias("lang"), F.array_max("chances").alias("probability"), "declared",
                         best(F.col("guess")).alias("text_lang"))


def page_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all of ``pages``, with the text model learnt from ``documents``."""
    return page_languages(*(spark.read.parquet(table_path(data_dir, t)) for t in ("pages", "documents")))
