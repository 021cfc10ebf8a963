"""Stretches of text that repeat the same words over and over.

A run is a longest stretch of words in which words one period apart are equal.
Every run of at least two periods starts a Lyndon word, its root, somewhere in
its first period. The longest Lyndon words are read off the order of suffixes;
common extensions in both directions then show how far each one repeats. Both
come from suffix trees of the words and of their reversal.

Trees are built only where a run can be: with the least length ``m``, half of
``m`` words of any run stand in it a second time, so all its words belong to
short sequences that occur twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from katalo.llm.suffixtree import Extensions
from katalo.llm.wordarrays import NOT_SPACE, Words, find_words, joined_words, mix, slices

LEAST_WORDS = 12
SLICE = 1 << 22
"""Texts of about so many bytes are searched at a time."""
ROUNDS = 4
"""How often stretches are narrowed down; more rounds leave less to search and change no result."""


def repeating_stretches(words: Words, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of all stretches that can hold runs of at least ``least`` words."""
    n = (least + 1) // 2
    grams, at = words.grams(n)
    stretch = np.repeat(np.arange(len(words.counts)), words.counts)
    for _ in range(ROUNDS):
        inside = stretch[at] >= 0
        inside &= stretch[at] == stretch[at + n - 1]
        grams, at = grams[inside], at[inside]
        keys = mix(grams + mix(stretch[at].astype(np.uint64)))
        order = np.argsort(keys)
        same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
        again = np.zeros(len(keys), dtype=bool)
        again[order[same]] = again[order[same + 1]] = True
        grams, at = grams[again], at[again]
        cover = np.zeros(len(stretch) + 1, dtype=np.int32)
        np.add.at(cover, at, 1)
        np.subtract.at(cover, at + n, 1)
        covered = np.cumsum(cover[:-1]) > 0
        new = np.ones(len(stretch), dtype=bool)
        new[1:] = ~covered[:-1] | (stretch[1:] != stretch[:-1])
        before = int((stretch >= 0).sum())
        stretch = np.where(covered, np.cumsum(new & covered), -1)
        if int(covered.sum()) == before:
            break
    edge = np.flatnonzero(np.diff(stretch, prepend=-1, append=-1))
    opens = edge[stretch[np.minimum(edge, len(stretch) - 1)] >= 0] if len(stretch) else edge
    opens = opens[opens < len(stretch)]
    closes = edge[(edge > 0) & (stretch[edge - 1] >= 0)] if len(stretch) else edge
    long = closes - opens >= least
    return opens[long], closes[long]


def _next(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the next one of smaller and of greater rank, or the length if there is none."""
    out = []
    for values in (rank.tolist(), (-rank).tolist()):
        found, waiting = [len(values)] * len(values), []
        for i, value in enumerate(values):
            while waiting and values[waiting[-1]] > value:
                found[waiting.pop()] = i
            waiting.append(i)
        out.append(np.array(found))
    return out[0], out[1]


def runs(values: np.ndarray, least: int) -> np.ndarray:
    """All runs (start, end, period) of at least ``least`` values and two periods.

    The first and last value must occur nowhere else.
    """
    n = len(values)
    ahead, back = Extensions(values.tolist()), Extensions(values[::-1].tolist())
    found = []
    for after in _next(ahead.rank):
        i = np.flatnonzero(after[1:] < n) + 1
        j = after[i]
        low, high = i - back(n - i, n - j), j + ahead(i, j)
        whole = high - low >= np.maximum(2 * (j - i), least)
        found.append(np.stack([low, high, j - i], axis=1)[whole])
    return np.unique(np.concatenate(found), axis=0)


def find_runs(words: Words, least: int = LEAST_WORDS) -> np.ndarray:
    """Runs of all texts as rows (first word, end, period), in order; words are numbered through all texts."""
    opens, closes = repeating_stretches(words, least)
    if not len(opens):
        return np.empty((0, 3), dtype=np.int64)
    length = closes - opens + 1  # with a value of its own after each stretch
    ends = np.cumsum(length) + 1
    begins = ends - length
    at = np.arange(1, ends[-1]) + np.repeat(opens - begins, length)
    values = np.empty(ends[-1], dtype=np.int64)
    own, values[1:] = np.unique(words.hashes[np.minimum(at, len(words.hashes) - 1)], return_inverse=True)
    values[ends - 1] = len(own) + np.arange(len(ends))
    values[0] = len(own) + len(ends)
    found = runs(values, least)
    shift = (opens - begins)[np.searchsorted(begins, found[:, 0], side="right") - 1]
    found[:, :2] += shift[:, None]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def without_runs(documents: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Keep one period of every run of words.

    Words are separated by ASCII white space and numbered from 0. A run has at
    least ``least`` words and two periods; its period is the smallest one. All
    words after a run's first period go.

    Returns one row per row of ``documents`` (``doc_id``, ``text``; other
    columns are ignored): ``doc_id``, ``runs`` (``start``, ``length`` and
    ``period``, in order of start and period) and ``text``, the words kept,
    joined by one space. Null and empty texts have no runs and an empty text.
    A task's memory follows its longest text.
    """
    item = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, data, offsets in slices(batch["text"], SLICE):
                words = find_words(data, offsets, NOT_SPACE, lower=False)
                found = find_runs(words, least)
                gone = np.zeros(len(words.start) + 1, dtype=np.int64)
                np.add.at(gone, found[:, 0] + found[:, 2], 1)
                np.subtract.at(gone, found[:, 1], 1)
                text, ends = joined_words(words, np.cumsum(gone[:-1]) == 0)
                cuts = np.searchsorted(found[:, 0], words.first)
                start = found[:, 0] - words.first[np.searchsorted(words.first, found[:, 0], side="right") - 1]
                parts = pa.StructArray.from_arrays([pa.array(c) for c in (start, found[:, 1] - found[:, 0], found[:, 2])], fields=list(item))
                kept = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(text))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(low, len(offsets) - 1), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), parts),
                                                  kept.cast(pa.string())], names=["doc_id", "runs", "text"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(rows, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"))
