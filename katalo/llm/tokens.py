"""Token ids of whole corpora in compressed blocks.

Ids are coded with a range asymmetric numeral system: one frequency table
counted over the whole corpus serves all blocks. A block holds whole documents
and interleaves ``LANES`` coder states, so numpy codes that many ids at a time.
Every block can be read alone, and checkpoints inside it (coder states and the
place in the code) with a checksum each let readers start at any of them.

The files are two Parquet tables: ``table`` (``id``, ``share``: its slots out of
``2 ** SLOT_BITS``) and ``blocks`` in ascending ``doc_id`` order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from katalo.llm.storage import stored
from katalo.llm.wordarrays import NOT_SPACE, Words, find_words, slices
from katalo.session import scratch_path
from katalo.sources.tables import table_path

END_ID = 2
SLOT_BITS = 20
LANES = 1024
BLOCK_IDS = 1 << 20
"""A block takes documents until it holds this many ids; a longer document has a block of its own."""
CHECKPOINT_STEPS = 256
CACHED_WORDS = 1 << 19
ENCODED_AT_ONCE = 1 << 14
WORDS_IN_TEXT = 1 << 5
BORDER = "\x01"

_LOW = np.uint64(1 << 31)
_SLOTS = np.uint64(SLOT_BITS)
_MASK = np.uint64((1 << SLOT_BITS) - 1)
_WORD = np.uint64(32)

BLOCK_SCHEMA = ("part int, block int, doc_ids array<long>, lengths array<int>, n_ids long, "
                "states binary, places array<int>, checksums array<long>, code binary")


class WordEncoder:
    """Ids of texts, each distinct word encoded once by the tokenizers library.

    This needs a tokenizer that never joins anything across white space and
    drops the white space itself. The words seen so far are kept as sorted
    arrays of their hashes and ids, up to ``CACHED_WORDS``; beyond that, the more
    frequent half stays.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.type = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        border = self.tokenizer.encode(BORDER, add_special_tokens=False).ids
        self.border_id = border[0] if len(border) == 1 else None
        self.known = np.empty(0, dtype=np.uint64)
        self.start, self.length, self.uses = (np.empty(0, dtype=np.int64) for _ in range(3))
        self.ids = np.empty(0, dtype=self.type)

    def _keep(self, kept: np.ndarray) -> None:
        """Forget all words but those at the places ``kept``, in order."""
        length = self.length[kept]
        start = np.cumsum(length) - length
        self.ids = self.ids[np.arange(length.sum()) + np.repeat(self.start[kept] - start, length)]
        self.known, self.start, self.length, self.uses = self.known[kept], start, length, self.uses[kept] >> 1

    def _ids(self, words: Words, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each of the words ``new``, and all ids.

        Many words go to the library as one text, with a control character
        between them. Where a word looks like that itself, each goes alone.
        """
        between = f" {BORDER} ".encode()
        length = words.end[new] - words.start[new] + len(between)
        ends = np.cumsum(length)
        place = np.arange(ends[-1]) - np.repeat(ends - length, length)
        inside = place < np.repeat(length - len(between), length)
        joined = np.tile(np.frombuffer(between, dtype=np.uint8), -(-len(place) // len(between)))[: len(place)]
        joined = joined[(place - np.repeat(length, length)) % len(between)]
        joined[inside] = words.data[(place + np.repeat(words.start[new], length))[inside]]
        cuts, joined = [0, *ends[WORDS_IN_TEXT - 1 :: WORDS_IN_TEXT].tolist(), int(ends[-1])], joined.tobytes()
        texts = [joined[low:high].decode("utf-8", "replace") for low, high in zip(cuts[:-1], cuts[1:], strict=True) if low < high]
        if self.border_id is not None:
            own = [i for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False) for i in encoding.ids]
            own = np.array(own, dtype=np.int64)
            borders = np.flatnonzero(own == self.border_id)
            if len(borders) == len(new):
                return np.diff(borders, prepend=-1) - 1, own[own != self.border_id]
        alone = self.tokenizer.encode_batch_fast([words.text(i, 1) for i in new], add_special_tokens=False)
        return np.array([len(e.ids) for e in alone], dtype=np.int64), np.array([i for e in alone for i in e.ids], dtype=np.int64)

    def _learn(self, hashes: np.ndarray, words: Words, new: np.ndarray) -> None:
        length, found = [], [self.ids]
        for i in range(0, len(new), ENCODED_AT_ONCE):  # the library's results take far more room than their ids
            own, ids = self._ids(words, new[i : i + ENCODED_AT_ONCE])
            length.append(own)
            found.append(ids.astype(self.type))
        length = np.concatenate(length)
        start = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate(found)
        at = np.searchsorted(self.known, hashes)
        self.known, self.start, self.length, self.uses = (np.insert(old, at, new) for old, new in (
            (self.known, hashes), (self.start, start), (self.length, length), (self.uses, 0)))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a run of texts with ``END_ID`` after each text, and the number of ids of each."""
        words = find_words(data, offsets, NOT_SPACE, lower=False)
        unique, first, where, uses = np.unique(words.hashes, return_index=True, return_inverse=True, return_counts=True)
        if len(self.known) > CACHED_WORDS:
            self._keep(np.sort(np.argsort(-self.uses, kind="stable")[: CACHED_WORDS // 2]))
        at = np.searchsorted(self.known, unique)
        new = np.ones(len(unique), dtype=bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != unique[inside]
        if new.any():
            self._learn(unique[new], words, first[new])
            at = np.searchsorted(self.known, unique)
        self.uses[at] += uses
        length, start = self.length[at][where], self.start[at][where]
        ends = np.concatenate([[0], np.cumsum(length)])
        texts = np.arange(len(offsets) - 1)
        counts = ends[words.first[1:]] - ends[words.first[:-1]] + 1
        out = np.full(counts.sum(), END_ID, dtype=self.type)
        inner = np.ones(len(out), dtype=bool)
        inner[np.cumsum(counts) - 1] = False
        out[inner] = self.ids[np.arange(ends[-1]) + np.repeat(start - ends[:-1], length)] if len(texts) else out
        return out, counts


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def tokenized(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Rows (doc_id, ids): the ids of every whole text and ``END_ID``, as little-endian numbers of 2 or 4 bytes.

    The driver reads the tokenizer's file, so executors need no copy of it.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for batch in batches:
            for low, data, offsets in slices(batch["text"]):
                ids, counts = encoder.encode(data, offsets)
                ends = np.concatenate([[0], np.cumsum(counts)]) * ids.itemsize
                column = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(low, len(counts)), pa.array([ids.itemsize] * len(counts), pa.int32()), column],
                                                 names=["doc_id", "width", "ids"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(rows, "doc_id long, width int, ids binary"))


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    """All ids of a batch in one array."""
    column = batch["ids"]
    _, offsets, data = column.buffers()
    low, high = np.frombuffer(offsets, dtype=np.int32)[[column.offset, column.offset + len(column)]]
    return np.frombuffer(data, dtype=np.uint16 if batch["width"][0].as_py() == 2 else np.uint32, count=(high - low) // batch["width"][0].as_py(), offset=low)


def frequency_table(tokens: DataFrame) -> DataFrame:
    """Rows (id, share): every id of the corpus with its slots, in all ``2 ** SLOT_BITS``, at least one each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                own = np.bincount(_ids(batch), minlength=len(total))
                own[: len(total)] += total
                total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], names=["id", "n"])

    counts = tokens.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    rows = sorted(counts.collect())  # one row per id of the vocabulary
    n = np.array([r.n for r in rows], dtype=np.float64)
    share = np.floor(n / max(n.sum(), 1) * ((1 << SLOT_BITS) - len(n))).astype(np.int64) + 1
    if len(n):
        share[n.argmax()] += (1 << SLOT_BITS) - share.sum()
    return tokens.sparkSession.createDataFrame([(r.id, int(s)) for r, s in zip(rows, share, strict=True)], "id long, share long")


class Coder:
    """Codes arrays of ids with one frequency table."""

    def __init__(self, ids: np.ndarray, share: np.ndarray):
        self.share = np.zeros(int(ids.max(initial=-1)) + 1, dtype=np.uint64)
        self.share[ids] = share
        self.below = np.cumsum(self.share) - self.share
        self.of_slot = np.repeat(np.arange(len(self.share), dtype=np.uint32), self.share.astype(np.int64))

    def encode(self, ids: np.ndarray) -> dict[str, object]:
        """States and places of all checkpoints, the checksum of each stretch and the code."""
        steps = -(-len(ids) // LANES)
        filled = np.full(steps * LANES, ids[-1], dtype=np.int64)
        filled[: len(ids)] = ids
        grid = filled.reshape(steps, LANES)
        state = np.full(LANES, _LOW)
        code, states, written, total = [], [], [], 0
        for step in range(steps - 1, -1, -1):
            share, below = self.share[grid[step]], self.below[grid[step]]
            full = state >= share << np.uint64(63 - SLOT_BITS)
            out = state[full].astype(np.uint32)
            code.append(out)
            total += len(out)
            state[full] >>= _WORD
            high = state // share
            state = (high << _SLOTS) + (state - high * share) + below
            if step % CHECKPOINT_STEPS == 0:
                states.append(state.copy())
                written.append(total)
        stretch = LANES * CHECKPOINT_STEPS
        return {"states": np.concatenate(states[::-1]).tobytes(), "places": [total - w for w in written[::-1]],
                "checksums": [checksum(ids[i : i + stretch]) for i in range(0, len(ids), stretch)],
                "code": np.concatenate(code[::-1]).tobytes()}

    def decode(self, n_ids: int, states: bytes, places: list[int], checksums: list[int], code: bytes, checkpoint: int = 0,
               stretches: int | None = None) -> np.ndarray:
        """Ids from a checkpoint on, all to the end or those of some stretches; damage raises an error."""
        words = np.frombuffer(code, dtype=np.uint32)
        all_states = np.frombuffer(states, dtype=np.uint64).reshape(-1, LANES)
        stretch, out = LANES * CHECKPOINT_STEPS, []
        last = len(places) if stretches is None else min(len(places), checkpoint + stretches)
        for c in range(checkpoint, last):
            state, place = all_states[c].copy(), places[c]
            size = min(stretch, n_ids - c * stretch)
            grid = np.empty((-(-size // LANES), LANES), dtype=np.uint32)
            for row in grid:
                slot = state & _MASK
                ids = self.of_slot[slot.astype(np.int64)]
                row[:] = ids
                state = self.share[ids] * (state >> _SLOTS) + slot - self.below[ids]
                empty = np.flatnonzero(state < _LOW)
                state[empty] = (state[empty] << _WORD) | words[place : place + len(empty)]
                place += len(empty)
            ids = grid.reshape(-1)[:size]
            after = all_states[c + 1] if c + 1 < len(places) else _LOW
            if checksum(ids) != checksums[c] or (state != after).any():
                raise ValueError(f"damaged block: stretch {c} does not match its checksum or end state")
            out.append(ids)
        return np.concatenate(out)


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, dtype="<u4"))


def _coder(table: DataFrame) -> Coder:
    rows = table.collect()  # one row per id of the vocabulary
    return Coder(np.array([r.id for r in rows], dtype=np.int64), np.array([r.share for r in rows], dtype=np.uint64))


def write_tokens(documents: DataFrame, tokenizer_path: str, path: str) -> None:
    """Tokenize every document and write the block files to the new folder ``path``.

    Null texts are empty: they have only the end id. Rows that share a
    ``doc_id`` stay next to each other, in the order of their ids; rows without
    one come first. Other columns are ignored.
    """
    tokens = stored(tokenized(documents, tokenizer_path), "token-ids")
    table = frequency_table(tokens)
    table.coalesce(1).write.parquet(f"{path}/table")
    coder = _coder(table)

    def pack(block: int, docs: list[int | None], parts: list[np.ndarray]) -> pa.RecordBatch:
        ids = np.concatenate(parts)
        row = {"part": TaskContext.get().partitionId(), "block": block, "doc_ids": docs, "lengths": [len(p) for p in parts],
               "n_ids": len(ids)} | coder.encode(ids)
        return pa.RecordBatch.from_pylist([row], schema=_BLOCK)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, docs, parts = 0, 0, [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, width = _ids(batch), batch["width"][0].as_py()
            column = batch["ids"]
            ends = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1]
            for doc, own in zip(batch["doc_id"].to_pylist(), np.split(ids, (ends[1:-1] - ends[0]) // width), strict=True):
                if size and size + len(own) > BLOCK_IDS:
                    yield pack(block, docs, parts)
                    block, size, docs, parts = block + 1, 0, [], []
                docs.append(doc)
                parts.append(own.copy())
                size += len(own)
        if docs:
            yield pack(block, docs, parts)

    (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
     .mapInArrow(rows, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks"))


_BLOCK = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
                    ("n_ids", pa.int64()), ("states", pa.binary()), ("places", pa.list_(pa.int32())), ("checksums", pa.list_(pa.int64())),
                    ("code", pa.binary())])


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode block files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and ``ids``."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    coder = _coder(spark.read.parquet(f"{path}/table"))
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written file
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)).alias("inside"))
              .join(parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "part")
              .select("part", "block", (F.col("inside") + F.col("before")).alias("first")))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = coder.decode(*(row[c] for c in ("n_ids", "states", "places", "checksums", "code")))
                lengths = np.array(row["lengths"])
                starts = np.cumsum(lengths) - lengths
                own = np.split(ids, starts[1:])
                columns = [pa.array([row["part"]] * len(own), pa.int32()), pa.array([row["block"]] * len(own), pa.int32()),
                           pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                           pa.array([checksum(i) for i in own], pa.int64())]
                names = ["part", "block", "doc_id", "offset", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(starts, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "part int, block int, doc_id long, offset long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return (blocks.mapInArrow(rows, schema).join(starts, ["part", "block"])
            .select("doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids))


def encoded_corpus(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the documents' block files to the shared scratch folder and list what stands in them."""
    path = scratch_path(documents.sparkSession, "token-files")
    write_tokens(documents, tokenizer_path, path)
    return read_tokens(documents.sparkSession, path, with_ids=False)


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all of ``documents``, read back document by document."""
    return encoded_corpus(spark.read.parquet(table_path(data_dir, "documents")), default_tokenizer())
