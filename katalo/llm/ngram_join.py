"""Near duplicates by an exact Jaccard join of word shingles.

Shingles are ordered rare first. Two sets as similar as asked for must then
share a shingle among the first few of both (prefix filter), at positions that
leave room for the overlap they need (positional filter). Candidates whose
shingle counts over fixed parts of the hash range cannot overlap enough fall
next (suffix filter), and the rest are compared once with their whole sets.

A group of many near copies would give a number of pairs that grows with its
square. So each prefix shingle first links its members only to one hub, the
text that shares most of its prefix, which joins nearly all members of a
group. What is then left to compare are pairs between groups: all of them,
so no group stays apart from one that it is linked with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from katalo.llm.components import components
from katalo.llm.storage import count_table, small, stored
from katalo.llm.wordarrays import NOT_SPACE, find_words, mix, shingle_sets, slices
from katalo.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILARITY = 80
"""Least intersection in per cent of the union."""
SKETCH_BITS = 20
"""Shingle frequencies are estimated in ``2 ** SKETCH_BITS`` bins. They only set the order, never a result."""
PARTS = 32
ID_BITS = range(16, 26)
"""Documents to compare are picked by marks in a table of ``2 ** bits`` bins, sixteen to a document up to the largest size."""


def _sets(batch: pa.RecordBatch, n: int) -> Iterator[tuple[int, np.ndarray]]:
    for low, data, offsets in slices(batch["text"]):
        for i, own in enumerate(shingle_sets(find_words(data, offsets, NOT_SPACE, lower=True), n)):
            yield low + i, own


def _class(own: np.ndarray) -> int:
    """One number for a set of shingles; texts with equal sets are one class."""
    return int((mix(own + np.uint64(1)).sum(dtype=np.uint64) ^ np.uint64(len(own))).astype(np.int64))


def _classes(documents: DataFrame, n: int) -> DataFrame:
    """Per document: a hash of its text, its class, the size of its set and how the set spreads over the hash range."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, sizes, parts = [], [], []
            for _, own in _sets(batch, n):
                classes.append(_class(own))
                sizes.append(len(own))
                parts.append(np.diff(np.searchsorted(own, _PART_STARTS), append=len(own)))
            flat = np.concatenate(parts).astype(np.int32) if parts else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(classes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(parts) + 1) * PARTS, pa.int32()), pa.array(flat))],
                names=["doc_id", "text_hash", "class", "size", "parts"])

    return documents.withColumn("text_hash", F.xxhash64("text")).mapInArrow(rows, "doc_id long, text_hash long, class long, size long, parts array<int>")


_PART_STARTS = np.arange(PARTS, dtype=np.uint64) << np.uint64(64 - PARTS.bit_length() + 1)


def _prefixes(documents: DataFrame, n: int, similarity: int, counts: np.ndarray) -> DataFrame:
    """Rows (shingle, class, size, place) for the first shingles of every set, rare ones first.

    A class seen before in the same task is not repeated, so a crowd of equal
    texts gives few rows.
    """
    shift = np.uint64(64 - (len(counts).bit_length() - 1))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            keys, classes, sizes = [], [], []
            for _, own in _sets(batch, n):
                name = _class(own)
                if len(own) == 0 or name in seen:
                    continue
                seen.add(name)
                common = counts[(own >> shift).astype(np.int64)].astype(np.uint64)
                order = np.sort(common << np.uint64(56) | own >> np.uint64(8))
                keys.append(order[: len(own) - -(-similarity * len(own) // 100) + 1])
                classes.append(name)
                sizes.append(len(own))
            if keys:
                each = np.array([len(k) for k in keys])
                place = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).astype(np.int64)), pa.array(np.repeat(np.array(classes), each)),
                     pa.array(np.repeat(np.array(sizes), each)), pa.array(place)],
                    names=["shingle", "class", "size", "place"])

    return documents.mapInArrow(rows, "shingle long, class long, size long, place long")


def _fits(a: str, b: str, similarity: int) -> Column:
    """Length and positional filter for the first shingle that two sets share."""
    need = F.ceil(similarity * (F.col(f"{a}.size") + F.col(f"{b}.size")) / F.lit(100 + similarity))
    return ((F.col(f"{a}.place") <= F.col(f"{a}.size") - need) & (F.col(f"{b}.place") <= F.col(f"{b}.size") - need))


def _verified(pairs: DataFrame, documents: DataFrame, classes: DataFrame, n: int, similarity: int) -> DataFrame:
    """Those of the distinct, stored pairs of classes ``a < b`` whose whole sets are similar enough."""
    left = classes.select(F.col("class").alias("a"), F.col("size").alias("size_a"), F.col("parts").alias("parts_a"))
    right = classes.select(F.col("class").alias("b"), F.col("size").alias("size_b"), F.col("parts").alias("parts_b"))
    room = F.aggregate(F.zip_with("parts_a", "parts_b", lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
    pairs = stored(small(pairs).join(left, "a").join(right, "b")
                   .where(room * (100 + similarity) >= similarity * (F.col("size_a") + F.col("size_b")))
                   .select("a", "b"), "candidates")
    wanted = small(stored(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct(), "compared-classes"))
    wanted = stored(classes.join(wanted, "class", "left_semi").select("doc_id", "class"), "compared-documents")
    bits = min(ID_BITS[-1], max(ID_BITS[0], wanted.count().bit_length() + 4))
    marks = count_table(wanted, lambda batch: iter([_id_hash(batch["doc_id"])]), bits, marks=True) > 0
    shift = np.uint64(64 - bits)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(marks[(_id_hash(batch["doc_id"]) >> shift).astype(np.int64)]))
            if batch.num_rows:
                own = [s for _, s in _sets(batch, n)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array([_class(s) for s in own], pa.int64()),
                     pa.array([s.tobytes() for s in own], pa.binary())], names=["doc_id", "class", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch["set_a"], batch["set_b"], strict=True):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(both * 100 >= similarity * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    members = documents.where("doc_id is not null").mapInArrow(sets, "doc_id long, class long, shingles binary")
    members = stored(members.join(small(wanted), ["doc_id", "class"], "left_semi").drop("doc_id"), "shingle-sets")
    return (small(pairs).join(members.select(F.col("class").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(members.select(F.col("class").alias("b"), F.col("shingles").alias("set_b")), "b")
            .select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long"))


def _id_hash(ids: pa.Array) -> np.ndarray:
    return mix(ids.to_numpy(zero_copy_only=False).astype(np.int64).astype(np.uint64))


def _pair(a: str, b: str) -> list[Column]:
    a, b = F.col(f"{a}.class"), F.col(f"{b}.class")
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _grouped(documents: DataFrame, n: int, similarity: int) -> DataFrame:
    """Per document: ``doc_id``, ``text_hash``, ``size`` of its set and the ``first`` id and text hash of its group, null if it is alone."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    members = stored(_classes(documents, n), "classes")
    counts = count_table(documents, lambda batch: (own for _, own in _sets(batch, n)), SKETCH_BITS)
    prefixes = stored(_prefixes(documents, n, similarity, counts), "prefixes")
    common = prefixes.groupBy("shingle").count().where("count > 1").select("shingle")
    shared = stored(prefixes.join(common, "shingle").distinct(), "repeated-prefixes")
    alone = shared.groupBy("shingle").count().where("count = 1").select("shingle")  # one class, seen by several tasks
    shared = stored(shared.join(alone, "shingle", "left_anti"), "shared-prefixes")

    classes = stored(members.where("size > 0 and doc_id is not null").groupBy("class")
                     .agg(F.min_by(F.struct("doc_id", "size", "parts"), "doc_id").alias("m")).select("class", "m.*"),
                     "representatives")
    ties = shared.groupBy("class").agg((F.count("*") / F.first("size")).alias("tie"))
    hubs = (shared.join(ties, "class").groupBy("shingle")
            .agg(F.max_by(F.struct("class", "size", "place"), F.struct("tie", "class")).alias("hub"))
            .select("shingle", "hub.*"))
    stars = stored(shared.alias("x").join(hubs.alias("y"), "shingle")
                   .where((F.col("x.class") != F.col("y.class")) & _fits("x", "y", similarity))
                   .select(*_pair("x", "y")).distinct(), "star-pairs")
    links = stored(_verified(stars, documents, classes, n, similarity), "star-links")

    groups = small(components(links).select(F.col("node").alias("class"), "component"))
    grouped = (shared.join(groups, "class", "left")
               .select("shingle", "class", "size", "place", F.coalesce("component", "class").alias("component")))
    mixed = (grouped.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle")
             .agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("groups"))
             .where("groups > 1").select("shingle", "main"))
    apart = stored(grouped.join(mixed, "shingle"), "open-prefixes")
    rest = (apart.where("component <> main").alias("x").join(
                apart.alias("y"), (F.col("x.shingle") == F.col("y.shingle"))
                & (F.col("x.component") != F.col("y.component")) & _fits("x", "y", similarity))
            .select(*_pair("x", "y")).distinct().join(stars, ["a", "b"], "left_anti"))
    links = stored(_verified(stored(rest, "other-pairs"), documents, classes, n, similarity), "other-links")

    # Links found last join whole groups, so only these are followed further.
    for end in ("a", "b"):
        links = (links.join(groups, F.col(end) == F.col("class"), "left")
                 .withColumn(end, F.coalesce("component", end)).select("a", "b"))
    wider = small(components(links.distinct()).select(F.col("node").alias("group"), F.col("component").alias("wider")))
    named = (members.join(groups, "class", "left")
             .withColumn("group", F.when(F.col("size") > 0, F.coalesce("component", "class"))).drop("component")
             .join(wider, "group", "left").withColumn("group", F.coalesce("wider", "group")))
    first = (named.where("size > 0 and doc_id is not null").groupBy("group")
             .agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.count("*").alias("n")))
    first = small(stored(first.where("n > 1").select("group", F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash")), "first-copies"))
    return named.join(first, "group", "left").select("doc_id", "text_hash", "size", "first_id", "first_hash")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Group texts that are linked by near-equal sets of word shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Two documents link when ``100 * |intersection| >= similarity * |union|``
    of their distinct shingles. ``documents`` needs ``doc_id`` and ``text``;
    other columns are ignored.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable by links. Null, empty
    and blank texts have no shingles and stay alone, a text of fewer words
    than a shingle is one shingle, repeated rows link like any equal texts,
    and an empty table gives an empty one. Rows without a ``doc_id`` get their
    group's smallest one, or null.
    """
    return _grouped(documents, shingle_words, similarity).select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("first_id", "doc_id").alias("component_id"))


def one_of_each(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """The document with the smallest id of every group of near duplicates, with all its columns.

    Rows without an id stay. Rows that share an id are told apart by their
    texts; of those that repeat both, one stays.
    """
    found = stored(_grouped(documents, shingle_words, similarity), "near-duplicates")
    copies = found.where("doc_id is not null and (doc_id <> first_id or text_hash <> first_hash)")
    copies = small(stored(copies.select("doc_id", F.col("text_hash").alias("copied text")).distinct(), "copies"))
    kept = (documents.withColumn("copied text", F.xxhash64(F.col("text").cast("string"))).join(copies, ["doc_id", "copied text"], "left_anti")
            .select(*documents.columns))
    if found.where("doc_id is not null").groupBy("doc_id", "text_hash").count().where("count > 1").isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).unionByName(kept.where("doc_id is null"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all of ``documents``."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
