"""Intermediate tables and fixed-size count tables shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from katalo.session import scratch_path

BLOCK = 1 << 12
SENT_TO_ALL = 8 << 20
"""Bytes of a table that all tasks may get a copy of."""


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder of ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran and not the
    steps before them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, limit: int = SENT_TO_ALL) -> DataFrame:
    """Have a stored table sent to all tasks if its values take at most ``limit`` bytes.

    A larger one stays as it is and is joined by a shuffle.
    """
    size = F.lit(16)
    for name, kind in df.dtypes:
        column = F.col(f"`{name}`")
        own = F.octet_length(column) if kind in ("string", "binary") else 8 * F.size(column) if kind in ("array<bigint>", "array<int>") else F.lit(8)
        size = size + F.coalesce(own, F.lit(8))
    return F.broadcast(df) if (df.agg(F.sum(size.cast("long"))).first()[0] or 0) <= limit else df


def count_table(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int, marks: bool = False) -> np.ndarray:
    """How many of all hashes fall into each of ``2 ** bits`` bins, on a log scale of one byte.

    With ``marks``, only whether any does, which takes an eighth of the memory.

    ``hashes`` turns a batch of ``df`` into arrays of unsigned 64-bit hashes;
    the top bits choose the bin. Every task sums its own counts before they
    meet, and the driver gets ``2 ** bits`` bytes whatever the number of rows.
    A value is 0 for an empty bin and else ``1 + 8 * log2(count)``.
    """
    shift = np.uint64(64 - bits)
    block, kind = min(BLOCK, 1 << bits), np.uint8 if marks else np.int64

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, dtype=kind)
        waiting, size = [np.empty(0, dtype=np.int64)], 0

        def put() -> None:
            at = np.concatenate(waiting)
            if marks:
                total[at] = 1
            else:
                np.add(total, np.bincount(at, minlength=1 << bits), out=total)

        for batch in batches:
            for part in hashes(batch):
                waiting.append((part >> shift).astype(np.int64))
                size += len(part)
                if size > 1 << 20:
                    put()
                    waiting, size = waiting[:1], 0
        put()
        rows = total.reshape(-1, block)
        used = np.flatnonzero(rows.any(axis=1))
        for at in used:
            yield pa.RecordBatch.from_pydict({"block": pa.array([at], pa.int32()),
                                              "counts": pa.array([rows[at].tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch["block"].to_pylist(), batch["counts"], strict=True):
                own = np.frombuffer(counts.as_buffer(), dtype=kind)
                sums[at] = (np.maximum if marks else np.add)(sums.get(at, 0), own)
        for at, counts in sums.items():
            level = np.where(counts > 0, np.minimum(255, 1 + 8 * np.log2(np.maximum(counts, 1))), 0)
            yield pa.RecordBatch.from_pydict({"block": pa.array([at], pa.int32()),
                                              "counts": pa.array([level.astype(np.uint8).tobytes()], pa.binary())})

    schema = "block int, counts binary"
    merged = df.mapInArrow(tally, schema).repartition(8, "block").mapInArrow(add, schema)
    table = np.zeros((1 << bits) // block * block, dtype=np.uint8).reshape(-1, block)
    for row in merged.collect():  # 2 ** bits bytes in all
        table[row["block"]] = np.frombuffer(row["counts"], dtype=np.uint8)
    return table.reshape(-1)
