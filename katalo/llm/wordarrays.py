"""Words of many texts as numpy arrays: boundaries, hashes and n-gram hashes.

Everything works on the UTF-8 bytes of an Arrow string column, a bounded
slice of it at a time, so a task's memory follows its longest text and not
its number of rows. Hashes are 64-bit and depend on the words alone, so equal
words, n-grams and texts get equal values in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_GRAM_BASE = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the given inclusive byte ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
"""Bytes of words that only ASCII white space separates."""
LETTERS_AND_DIGITS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
"""Bytes of words made of ASCII letters, ASCII digits and everything outside ASCII."""

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), _BASE)
        steps[0] = 1
        backwards = np.full(len(steps), _BASE_INVERSE)
        backwards[0] = 1
        _powers[:] = [np.cumprod(steps), np.cumprod(backwards)]
    return _powers[0][:size], _powers[1][:size]


@dataclass
class Words:
    """The words of a run of texts, in order.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and
    ``end`` are byte positions in ``data``, the joined bytes of the texts.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words that stay inside one text, and the word each starts at."""
        total = len(self.hashes) - n + 1
        if total <= 0:
            return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
        value = np.zeros(total, dtype=np.uint64)
        for i in range(n):
            value *= _GRAM_BASE
            value += self.hashes[i : i + total]
        inside = np.ones(total, dtype=bool)
        for i in range(1, n):  # a run may not cross into the next text
            border = self.first[1:-1] - i
            inside[border[(border >= 0) & (border < total)]] = False
        at = np.flatnonzero(inside)
        return mix(value[at] + np.uint64(n)), at

    def text(self, word: int, n: int) -> str:
        """``n`` words from ``word`` on, joined by one space."""
        return " ".join(self.data[self.start[i] : self.end[i]].tobytes().decode("utf-8", "replace")
                        for i in range(word, word + n))


def slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``size`` bytes.

    Yields the first row, the joined bytes and the texts' offsets in them. A
    null text is an empty one.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
        high = min(high, len(column))
        yield low, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def find_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray, lower: bool) -> Words:
    """Words of texts as maximal runs of the bytes that ``letters`` marks; ``lower`` folds A-Z."""
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = letters[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    opens[borders] = inside[borders + 1]
    closes[borders - 1] = inside[borders]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    powers, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
    return Words(data, start, end, np.searchsorted(start, offsets), hashes)


def shingle_sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct ``n``-word shingles as sorted hashes.

    A text of fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    grams, at = words.grams(n)
    cuts = np.searchsorted(at, words.first)
    for i in range(len(words.first) - 1):
        own = np.sort(grams[cuts[i] : cuts[i + 1]])
        if len(own):
            keep = np.ones(len(own), dtype=bool)
            keep[1:] = own[1:] != own[:-1]
            own = own[keep]
        elif words.first[i] < words.first[i + 1]:
            own = sequence_hash(words.hashes[words.first[i] : words.first[i + 1]])
        yield own


def sequence_hash(hashes: np.ndarray) -> np.ndarray:
    """One hash for a whole word sequence, equal to what ``grams`` gives for a run of that length."""
    value = np.zeros(1, dtype=np.uint64)
    for h in hashes:
        value = value * _GRAM_BASE + h
    return mix(value + np.uint64(len(hashes)))


def joined_words(words: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text that ``kept`` marks, joined by one space: the bytes of all texts and their offsets."""
    start, end = words.start[kept], words.end[kept]
    counts = np.concatenate([[0], np.cumsum(kept)])[words.first]
    length = end - start + 1
    length[counts[1:][np.diff(counts) > 0] - 1] -= 1  # no space after a text's last word
    ends = np.concatenate([[0], np.cumsum(length)])
    change = np.zeros(len(words.data) + 1, dtype=np.int8)
    change[start] = 1
    np.subtract.at(change, end, 1)
    out = np.full(ends[-1], 0x20, dtype=np.uint8)
    place = np.ones(len(out), dtype=bool)
    space = ends[1:] - 1
    place[space[length > end - start]] = False
    out[place] = words.data[np.cumsum(change[:-1], dtype=np.int8).astype(bool)]
    return out, ends[counts]


def range_hashes(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """One hash for each range ``low`` to ``high`` of a sequence of 64-bit values; equal ranges have equal ones wherever they stand."""
    powers, inverse = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return (sums[high] - sums[low]) * inverse[low]
