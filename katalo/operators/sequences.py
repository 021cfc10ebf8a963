"""Finding many token sequences in many token lists at once.

A sequence of ``n`` tokens is known by the hashes of two runs: its first and
its last ``2 ** k`` tokens, the largest power of two that fits. Together they
cover it. Run hashes of twice the length come from two of half the length, so
every one costs the same however long it is. Texts are cut into runs where they
lie, for all texts of a batch at once. A bitmap of the sequences' hashes, which
every task has, tells which runs go on; the rest is one join by hash.
Two different sequences of one length agree by chance in one of 2 ** 64 cases,
or 2 ** 128 unless ``n`` is a power of two.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

# The functions below run in Python workers; ship them by value so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY = ["size", "head", "tail"]
BUCKET_BITS = 1 << 15  # of one bitmap as Spark builds them
MOST_BUCKETS = 1 << 13  # 32 MB; with more sequences than that serves well, more runs reach the join


def _mix(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """A hash of each ordered pair of 64-bit numbers."""
    h = (a ^ (a >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + np.asarray(b).astype(np.uint64)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All token hashes one after another, the list each is in, and how many tokens follow up to the next null or end, itself included."""
    values = lists.flatten()
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    ends = np.r_[owner[1:] != owner[:-1], True] if len(owner) else np.zeros(0, bool)
    gap = values.is_null().to_numpy(zero_copy_only=False)
    place = np.arange(len(owner))
    stop = np.minimum.accumulate(np.where(gap, place, np.where(ends, place + 1, len(owner)))[::-1])[::-1]
    return values.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64), owner, stop - place


def _doubled(run: np.ndarray, half: int) -> np.ndarray:
    """Hashes of the runs of ``2 * half`` tokens by their first place, from those of ``half``; the last ones have no meaning."""
    return _mix(run, np.r_[run[half:], run[:half]]) if half < len(run) else run


@F.arrow_udf(StructType([StructField("head", LongType()), StructField("tail", LongType())]))
def _ends(hashes: pa.Array) -> pa.Array:
    """``head`` and ``tail`` of each whole list without nulls."""
    run, owner, _ = _flat(hashes)
    sizes = np.bincount(owner, minlength=len(hashes))
    first = np.cumsum(sizes) - sizes
    head, tail = np.zeros(len(hashes), np.uint64), np.zeros(len(hashes), np.uint64)
    for k in range(int(sizes.max(initial=0)).bit_length()):
        own = (sizes >> k) == 1
        head[own], tail[own] = run[first[own]], run[(first + sizes)[own] - (1 << k)]
        run = _doubled(run, 1 << k)
    return pa.StructArray.from_arrays([pa.array(head.view(np.int64)), pa.array(tail.view(np.int64))], names=["head", "tail"])


def _hashes(tokens: str) -> Column:
    return F.transform(tokens, lambda t: F.when(t.isNotNull(), F.xxhash64(t)))


def sequence_keys(sequences: DataFrame, tokens: str = "tokens") -> tuple[DataFrame, list[int]]:
    """Add ``size``, ``head`` and ``tail``, which together stand for the whole list, and give all sizes. Empty lists are left out.

    The driver gets one number per distinct size.
    """
    sequences = sequences.where(F.size(tokens) > 0)
    sizes = sorted(r[0] for r in sequences.select(F.size(tokens)).distinct().collect())
    keyed = sequences.withColumn("_ends", _ends(_hashes(tokens)))
    return keyed.select(*sequences.columns, F.size(tokens).alias("size"), "_ends.head", "_ends.tail"), sizes


@F.arrow_udf(ArrayType(LongType()))
def _marks(size: pa.Array, head: pa.Array, tail: pa.Array) -> pa.Array:
    """What stands for a sequence in the bitmap: its first run, and the whole of it."""
    n, a, b = (c.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for c in (size, head, tail))
    level = np.frexp(n.astype(np.float64))[1].astype(np.uint64)
    both = np.stack([_mix(a, level), _mix(_mix(a, b), n)], axis=1) >> np.uint64(1)
    return pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * 2, pa.array(both.ravel().view(np.int64)))


def _bitmap(keys: DataFrame) -> np.ndarray:
    """One bit per place that a sequence's marks fall on, at least 16 times as many as marks where the largest bitmap allows it."""
    marks = keys.select(*KEY).distinct().select(F.explode(_marks(*KEY)).alias("m"))
    count = keys.count()
    buckets = min(MOST_BUCKETS, 1 << max(0, 32 * count // BUCKET_BITS).bit_length())
    place = F.col("m") % (buckets * BUCKET_BITS)
    parts = marks.groupBy(F.floor(place / BUCKET_BITS).alias("bucket")).agg(F.bitmap_construct_agg(place % BUCKET_BITS).alias("bits"))
    bits = np.zeros((buckets, BUCKET_BITS // 8), np.uint8)
    for r in parts.toLocalIterator():
        bits[r["bucket"]] = np.frombuffer(r["bits"], np.uint8)
    return bits.ravel()


def _known(bits: np.ndarray, mark: np.ndarray) -> np.ndarray:
    place = (mark >> np.uint64(1)) & np.uint64(len(bits) * 8 - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def sequences_found(texts: DataFrame, keys: DataFrame, sizes: list[int], text: str, tokens: str = "tokens") -> DataFrame:
    """Runs of tokens in each text that may be one of the sequences: ``text``, ``size``, ``head`` and ``tail``, each once.

    Nearly every run is one; join with ``keys`` to leave out the others. Count
    first where only numbers matter: a sequence that stands in very many texts
    then meets its key as a few rows.

    ``text`` is the column that tells texts apart; ``keys`` and ``sizes`` come from :func:`sequence_keys`.
    """
    bitmap = texts.sparkSession.sparkContext.broadcast(_bitmap(keys))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run, owner, left = _flat(batch.column(1))
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), run[:0], run[:0])]
            for k in range(max(sizes, default=0).bit_length()):
                own = [n for n in sizes if n.bit_length() == k + 1]
                at = np.flatnonzero(left >= own[0]) if own else left[:0]
                at = at[_known(bitmap.value, _mix(run[at], k + 1))]
                for n in own:
                    at = at[left[at] >= n]
                    head, tail = run[at], run[at + n - (1 << k)]
                    real = _known(bitmap.value, _mix(_mix(head, tail), n))
                    found.append((owner[at[real]], np.full(real.sum(), n), head[real], tail[real]))
                run = _doubled(run, 1 << k)
            columns = [np.concatenate(c) for c in zip(*found, strict=True)]
            once = pd.DataFrame(dict(zip(["row", *KEY], columns, strict=True))).drop_duplicates()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(once["row"].to_numpy())), pa.array(once["size"].to_numpy(), pa.int32()),
                 *(pa.array(once[c].to_numpy().view(np.int64)) for c in ("head", "tail"))], names=[text, *KEY])

    # Rows of one text meet, a null between them, so that each of its runs comes out once.
    whole = texts.groupBy(text).agg(F.flatten(F.collect_list(F.concat(_hashes(tokens), F.array(F.lit(None).cast("long"))))).alias("hashes"))
    schema = StructType([texts.schema[text], StructField("size", IntegerType()), StructField("head", LongType()), StructField("tail", LongType())])
    return whole.mapInArrow(find, schema)
