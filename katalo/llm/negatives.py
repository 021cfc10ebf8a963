"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Vectors become whole numbers, so scores are exact. Rows are kept as bit planes:
for each binary digit, one byte holds that digit of eight dimensions. Each
anchor gets a table of all 256 sums of its values in eight dimensions (the
method of the Four Russians). A row's score is then looked up byte by byte and
the planes are added up with shifts.

Anchors are scored in blocks of bounded size against all rows where these lie.
Every task keeps only its best rows per anchor, and those meet at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from katalo.llm.storage import stored
from katalo.operators.ranking import top_n_per_group
from katalo.session import scratch_path

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
LEAST_SHARE = 80
"""Least score of a negative, in per cent of the positive's score."""
ANCHORS_AT_ONCE = 1024
ROWS_AT_ONCE = 1024

_ROWS = "vec_id long, label long, `values` array<long>, planes binary"


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Bytes (row, plane, group of eight dimensions) of whole numbers in two's complement, highest plane first."""
    planes = values[:, None, :] >> np.arange(bits - 1, -1, -1)[None, :, None] & 1
    return np.packbits(planes.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Tables (group, byte, anchor) with the sum of an anchor's values in the dimensions that the byte marks."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    groups = padded.reshape(len(padded), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((groups.shape[0], 256, len(padded)), dtype=np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, bit, None]
    return sums


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products (row, anchor) of packed rows with the anchors of ``sums``."""
    total = np.zeros((len(planes), sums.shape[2]), dtype=np.int64)
    for plane in range(planes.shape[1]):
        total <<= 1
        for group in range(planes.shape[2]):
            part = sums[group][planes[:, plane, group]]
            total += part if plane else -part  # the highest digit of two's complement counts as negative
    return total


def _packed(vectors: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """Usable rows as whole numbers and bit planes, and the number of dimensions."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), values.alias("values")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
    rows = stored(rows, "whole-vectors")
    low, high, width = rows.agg(F.min(F.array_min("values")), F.max(F.array_max("values")), F.max(F.size("values"))).first()
    bits = max(int(high or 0).bit_length(), (-1 - min(int(low or 0), -1)).bit_length()) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [bit_planes(_matrix(batch["values"].slice(i, ROWS_AT_ONCE), width), bits) for i in range(0, batch.num_rows, ROWS_AT_ONCE)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["values"], pa.array([p.tobytes() for part in own for p in part], pa.binary())],
                                             names=["vec_id", "label", "values", "planes"])

    return stored(rows.mapInArrow(pack, _ROWS), "bit-planes"), width or 0


def _matrix(values: pa.ListArray | list[list[int]], width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    out = np.zeros((len(values), width), dtype=np.int64)
    for i, row in enumerate(values.to_pylist() if isinstance(values, pa.Array) else values):
        out[i, : len(row)] = row
    return out


def _best(rows: DataFrame, anchors: list[tuple[int, int, list[int]]], width: int, ranges: np.ndarray, same_label: bool, keep: int) -> DataFrame:
    """The best rows of each anchor: ``anchor_id``, ``slot``, ``vec_id``, ``score`` and ``rank``.

    ``ranges`` (slot, 2, anchor) are the least and greatest score that each
    slot takes. Rows have the anchor's label or, without ``same_label``, another.
    """
    ids, labels = (np.array([a[i] for a in anchors], dtype=np.int64) for i in (0, 1))
    values = _matrix([a[2] for a in anchors], width)
    nothing = -np.iinfo(np.int64).max

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = subset_sums(values)
        best_id = np.full((len(ranges), len(ids), keep), np.iinfo(np.int64).max)
        best = np.full(best_id.shape, nothing)
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(low, ROWS_AT_ONCE)
                own, label = part["vec_id"].to_numpy(), part["label"].to_numpy()
                planes = np.frombuffer(b"".join(part["planes"].to_pylist()), dtype=np.uint8).reshape(len(own), -1, sums.shape[0])
                found = scores(planes, sums).T
                allowed = ((label == labels[:, None]) == same_label) & (own != ids[:, None])
                for slot, (least, most) in enumerate(ranges):
                    fits = allowed & (found >= least[:, None]) & (found <= most[:, None])
                    for at in np.flatnonzero(fits.any(axis=1)):
                        new = np.flatnonzero(fits[at] & (found[at] >= best[slot, at, -1]))
                        if len(new):
                            all_scores, all_ids = np.append(best[slot, at], found[at, new]), np.append(best_id[slot, at], own[new])
                            order = np.lexsort((all_ids, -all_scores))[:keep]
                            best[slot, at], best_id[slot, at] = all_scores[order], all_ids[order]
        slot, at, place = np.nonzero(best > nothing)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[at], slot, best_id[slot, at, place], best[slot, at, place])],
                                         names=["anchor_id", "slot", "vec_id", "score"])

    found = rows.select("vec_id", "label", "planes").mapInArrow(search, "anchor_id long, slot long, vec_id long, score long")
    return top_n_per_group(found, ["anchor_id", "slot"], keep, [F.desc("score"), F.asc("vec_id")])


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, least_share: int = LEAST_SHARE,
                   scale: int = SCALE) -> DataFrame:
    """For each anchor and positive, the best rows of another label that score at most as high as the positive.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored. ``anchor`` says which rows are anchors. Components are multiplied
    by ``scale`` and rounded down. An anchor's positives are the other rows of
    its label with the greatest inner product; its negatives have at least
    ``least_share`` per cent of the positive's. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; nothing for anchors without
    positives or negatives. Rows without an id, a label or a vector, or with a
    component that is null or not finite, take no part. Of rows that repeat an
    id, the one with the smallest label and vector counts. Shorter vectors
    count as ending in zeros.
    """
    spark = vectors.sparkSession
    rows, width = _packed(vectors, scale)
    chosen = rows.where(anchor).select("vec_id", "label", "values")
    blocks = -(-chosen.count() // ANCHORS_AT_ONCE)
    path = scratch_path(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(f"{path}/none")
    for block in range(blocks):
        own = sorted(map(tuple, chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()))  # about ANCHORS_AT_ONCE rows
        if not own:
            continue
        place = {a[0]: i for i, a in enumerate(own)}
        every = np.full((1, 2, len(own)), np.iinfo(np.int64).max)
        every[:, 0] = -np.iinfo(np.int64).max
        near = [(r.anchor_id, r["rank"] - 1, r.vec_id, r.score) for r in _best(rows, own, width, every, True, positives).collect()]
        ranges = np.zeros((positives, 2, len(own)), dtype=np.int64)
        ranges[:, 0] = 1  # no score fits where there is no positive
        for anchor_id, slot, _, score in near:
            ranges[slot, :, place[anchor_id]] = -(-least_share * score // 100), score
        found = _best(rows, own, width, ranges, False, negatives)
        near = spark.createDataFrame(near, "anchor_id long, slot long, positive_id long, positive_score long")
        (found.join(near, ["anchor_id", "slot"])
         .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.parquet(f"{path}/block-{block}"))
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
