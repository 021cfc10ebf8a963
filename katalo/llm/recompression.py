"""Repeated passages across documents, found with recompression symbols.

Rounds rewrite each text's words. The first names runs of one word; each later
one splits all symbols in two halves by a hash and names every pair of
neighbours from the first and second half. Names are hashes of their parts, so
they are the same in every document without any exchange, and an occurrence of
a passage gets the same symbols as any other but for a few at its edges.

A window of words is told by its symbols: in every round, those that depend on
nothing outside the window and are not part of one that a later round still has
inside. Equal windows have the same ones, and they spell out the window, so two
windows are equal if these symbols are. Windows meet by them, evenly spread
however common a word is, and a hash of their own words confirms each match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from katalo.llm.wordarrays import NOT_SPACE, Words, find_words, joined_words, mix, range_hashes, slices
from katalo.sources.tables import table_path

WINDOW = 13
ROUNDS = 5
SLICE = 1 << 21
PART_BYTES = 1 << 24
"""Windows of about this much text are compared at a time, and documents of an eighth of it rewritten."""

_FAR = np.int64(1 << 40)
_ROUND = np.uint64(0xA0761D6478BD642F)
_SALTS = np.arange(ROUNDS, dtype=np.uint64) * _ROUND


def symbol_levels(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Symbols of every round with the span of words, ``low`` to ``high``, that each depends on, and its first part in the round before.

    A symbol next to a text's edge that might have been joined there depends on
    more than the text holds; its span reaches outside.
    """
    value, text = words.hashes, np.repeat(np.arange(len(words.counts)), words.counts)
    low = np.arange(len(value))
    high = low + 1
    yield value, low, high, low
    if not len(value):
        return

    def neighbours() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        same = text[1:] == text[:-1]
        return same, np.concatenate([[-_FAR], np.where(same, low[:-1], -_FAR)]), np.concatenate([np.where(same, high[1:], _FAR), [_FAR]])

    same, before, after = neighbours()
    opens = np.flatnonzero(np.concatenate([[True], ~same | (value[1:] != value[:-1])]))
    closes = np.append(opens[1:], len(value)) - 1
    value = mix(value[opens] + (closes - opens).astype(np.uint64) * _ROUND)
    low, high, text = before[opens], after[closes], text[opens]
    yield value, low, high, opens

    for turn in range(1, ROUNDS):
        second = (mix(value + _SALTS[turn]) & np.uint64(1)).astype(bool)
        same, before, after = neighbours()
        pair = np.append(same & ~second[:-1] & second[1:], False)
        named = np.flatnonzero(pair)
        low, high = np.where(second, np.minimum(low, before), low), np.where(second, high, np.maximum(high, after))
        joined = mix(value[named] * _ROUND + value[named + 1])
        joined_high = high[named + 1]
        value = value.copy()
        value[named], high[named] = joined, joined_high
        rest = np.ones(len(value), dtype=bool)
        rest[named + 1] = False
        value, low, high, text = value[rest], low[rest], high[rest], text[rest]
        yield value, low, high, np.flatnonzero(rest)


def window_symbols(words: Words, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit value per window from the symbols that spell it out, and the word it starts at."""
    _, starts = words.grams(window)
    told = np.zeros(len(starts), dtype=np.uint64)
    if not len(starts):
        return told, starts
    last, first, end = None, None, None
    for value, low, high, parts in symbol_levels(words):
        low, high = np.maximum.accumulate(low), np.minimum.accumulate(high[::-1])[::-1]
        begin, stop = np.searchsorted(low, starts), np.searchsorted(high, starts + window, side="right")
        stop = np.maximum(begin, stop)
        if last is not None:
            parts = np.append(parts, len(last))
            some = begin < stop
            left, right = np.where(some, parts[begin], end), np.where(some, parts[stop], end)
            for a, b in ((first, left), (right, end)):  # what no symbol of this round stands for
                told = mix(told * _ROUND + range_hashes(last, a, b))
        last, first, end = value, begin, stop
    return mix(told * _ROUND + range_hashes(last, first, end)), starts


def window_checks(words: Words, window: int = WINDOW) -> np.ndarray:
    """16 bits from each window's own words.

    With ``n`` distinct windows, ``n * n / 2 ** 81`` pairs of different ones are
    expected to agree in these and in their symbols.
    """
    return words.grams(window)[0] >> np.uint64(48)


def _packed(values: np.ndarray) -> bytes:
    """Numbers with all their first bytes, then all second ones and so on, which compresses better."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(values: pa.Array, kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype=kind)] + [
        np.ascontiguousarray(np.frombuffer(v.as_buffer(), dtype=np.uint8).reshape(8, -1).T).view(kind).reshape(-1) for v in values])


def _cut(name: str, place: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row per value of ``place`` with its part of all columns; ``place`` must be sorted."""
    cuts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])) if len(place) else np.empty(0, np.int64)
    ends = np.append(cuts[1:], len(place))[: len(cuts)]
    return pa.table({name: pa.array(place[cuts], pa.int64())} | {
        column: pa.array([_packed(values[a:b]) for a, b in zip(cuts, ends, strict=True)], pa.binary()) for column, values in columns.items()})


def _group_of(docs: np.ndarray, groups: int) -> np.ndarray:
    return (mix(docs.astype(np.uint64)) % np.uint64(groups)).astype(np.int64)


def _marks(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """One value per window and document, to find a window again among the few of its group of documents."""
    return mix(mix(keys) + mix(docs.astype(np.uint64)))


def _by_group(keys: np.ndarray, docs: np.ndarray, groups: int) -> pa.Table:
    group, marks = _group_of(docs, groups), _marks(keys, docs)
    order = np.lexsort((marks, group))
    return _cut("group", group[order], marks=marks[order])


def _later(keys: np.ndarray, more: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the distinct windows of each document are: those of a window's smallest document, and all others."""
    order = np.lexsort((docs, more, keys))
    keys, more, docs = keys[order], more[order], docs[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (more[1:] != more[:-1])
    again = ~new
    again[1:] &= docs[1:] != docs[:-1]
    return order[new], order[again]


def repeated_windows(documents: DataFrame, parts: int, groups: int, window: int = WINDOW) -> DataFrame:
    """Windows that also start in a document with a smaller id: ``group`` of documents and packed ``marks``.

    Of equal windows in one slice of a task only the smallest document's goes
    on, so however common a passage is, few of its copies meet. Those already
    found there only pass through the comparison.
    """
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for low, data, offsets in slices(batch["text"], SLICE):
                words = find_words(data, offsets, NOT_SPACE, lower=False)
                keys, starts = window_symbols(words, window)
                more = window_checks(words, window)
                docs = ids[low + np.searchsorted(words.first, starts, side="right") - 1].astype(np.int64)
                first, later = _later(keys, more, docs)
                part = ((keys >> np.uint64(36)) * np.uint64(parts) >> np.uint64(28)).astype(np.int64)
                first = first[np.argsort(part[first], kind="stable")]
                new = _cut("part", part[first], keys=keys[first], more=more[first], docs=docs[first])
                known = _by_group(keys[later], docs[later], groups)
                known = known.append_column("part", pa.array(known["group"].to_numpy() % parts))
                yield from pa.concat_tables([new, known], promote_options="default").select(["part", "keys", "more", "docs", "group", "marks"]).to_batches()

    def compare(table: pa.Table) -> pa.Table:
        known = table["group"].is_valid()
        new = table.filter(pc.invert(known))
        keys, more, docs = _unpacked(new["keys"], np.uint64), _unpacked(new["more"], np.uint64), _unpacked(new["docs"], np.int64)
        _, later = _later(keys, more, docs)
        return pa.concat_tables([table.filter(known).select(["group", "marks"]), _by_group(keys[later], docs[later], groups)])

    return (documents.mapInArrow(file, "part long, keys binary, more binary, docs binary, group long, marks binary").groupBy("part")
            .applyInArrow(compare, "group long, marks binary"))


def without_repeats(documents: DataFrame, window: int = WINDOW, digest: bool = False) -> DataFrame:
    """Remove passages that a document with a smaller id has too.

    Words are runs of anything but ASCII white space. A word goes if any
    ``window`` consecutive words around it also start in a document with a
    smaller ``doc_id``; all windows are judged on the texts as given.

    Returns one row per row of ``documents`` (``doc_id``, ``text``):
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined
    by one space, or with ``digest`` its SHA-256 as ``kept_sha256``. Null and
    empty texts have no words. Texts shorter than a window stay whole. Rows
    without an id stay whole and do not count as an earlier copy, and rows that
    share an id do not remove each other's words.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = documents.select(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, groups = size // PART_BYTES + 1, 8 * size // PART_BYTES + 1
    repeats = repeated_windows(documents.where("doc_id is not null"), parts, groups, window)
    kept = ("kept_sha256", pa.string()) if digest else ("kept", pa.string())

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            ids, text = batch["doc_id"].fill_null(0).to_numpy(), batch["text"].fill_null("")
            packed = pa.array([codec.compress(t.as_buffer(), asbytes=True) for t in text], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(_group_of(ids, groups)), batch["doc_id"], packed, pc.binary_length(text).cast(pa.int64())],
                                             names=["group", "doc_id", "text", "size"])

    def rewrite(texts: pa.Table, found: pa.Table) -> pa.Table:
        known = np.unique(_unpacked(found["marks"], np.uint64))
        codec = pa.Codec("zstd")
        whole = pa.array([codec.decompress(t.as_buffer(), n, asbytes=True) for t, n in zip(texts["text"], texts["size"].to_pylist(), strict=True)],
                         pa.large_binary()).view(pa.large_string())
        ids, counts, gone, rest = texts["doc_id"].fill_null(0).to_numpy(), [], [], []
        valid = texts["doc_id"].is_valid().to_numpy()
        for low, data, offsets in slices(whole):
            words = find_words(data, offsets, NOT_SPACE, lower=False)
            own, starts = window_symbols(words, window)
            row = low + np.searchsorted(words.first, starts, side="right") - 1
            marks = _marks(own, ids[row])
            at = np.searchsorted(known, marks)
            hit = starts[(np.append(known, np.uint64(0))[at] == marks) & (at < len(known)) & valid[row]]
            cover = np.zeros(len(words.hashes) + 1, dtype=np.int32)
            np.add.at(cover, hit, 1)
            np.add.at(cover, hit + window, -1)
            removed = np.cumsum(cover[:-1]) > 0
            total = np.concatenate([[0], np.cumsum(removed)])[words.first]
            counts.append(words.counts)
            gone.append(np.diff(total))
            text, ends = joined_words(words, ~removed)
            text = text.tobytes()
            left = (text[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True))
            rest += [hashlib.sha256(k).hexdigest() if digest else k.decode() for k in left]
        join = lambda x: pa.array(np.concatenate([np.empty(0, np.int64), *x]), pa.int64())
        return pa.table([texts["doc_id"], join(counts), join(gone), pa.array(rest, pa.string())], names=["doc_id", "n_words", "n_removed", kept[0]])

    grouped = documents.mapInArrow(group, "group long, doc_id long, text binary, size long")
    return (grouped.groupBy("group").cogroup(repeats.groupBy("group"))
            .applyInArrow(rewrite, f"doc_id long, n_words long, n_removed long, {kept[0]} string"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages removed from all of ``documents``, with a digest of what is kept."""
    return without_repeats(spark.read.parquet(table_path(data_dir, "documents")), digest=True)
