"""Word segmentation of unspaced (Chinese) and mixed text.

Forward maximum matching. At each position take, in this order:

1. the longest dictionary word starting there;
2. one Han-script character;
3. the longest run of non-Han letters, marks and digits (Unicode L, M, N);
4. otherwise skip one character, so whitespace, punctuation, symbols and
   controls yield no token unless they sit inside a dictionary word.

For dictionaries of ordinary size the whole rule is one Java regular
expression evaluated by ``regexp_extract_all`` inside the JVM: the dictionary
becomes a prefix trie, so each position costs one branch per distinct first
character and the greedy optional groups return the longest word. Very large
dictionaries use an Arrow-batched pandas UDF with the dictionary shipped once
per executor as a broadcast variable.
"""

from __future__ import annotations

import sys

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

HAN = r"\p{IsHan}"
NON_HAN_RUN = r"[\p{L}\p{M}\p{N}&&[^\p{IsHan}]]+"
PLAIN_SEGMENTS = f"{HAN}|{NON_HAN_RUN}"

# The functions below run in Python workers; ship them by value so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Above this many words the regex path, whose branches are tried one by one, is slower than the broadcast path.
REGEX_DICTIONARY_LIMIT = 10_000
# The dictionary is shipped to every executor; one with more text than this is refused.
MAX_DICTIONARY_BYTES = 256 << 20


def _escape(ch: str) -> str:
    if ch.isascii() and ch.isalnum():
        return ch
    if not ch.isascii():
        return ch
    if ord(ch) < 0x20 or ord(ch) == 0x7F:
        return "\\x{%x}" % ord(ch)
    return "\\" + ch


def trie_regex(words: Iterable[str]) -> str:
    """A regex matching the longest of ``words`` that starts at the current position."""
    end = object()
    root: dict = {}
    for word in words:
        if not word:
            continue
        node = root
        for ch in word:
            node = node.setdefault(ch, {})
        node[end] = True

    def branches(node: dict) -> list[str]:
        out = []
        for ch in sorted(k for k in node if k is not end):
            out.append(_escape(ch) + tail(node[ch]))
        return out

    def tail(node: dict) -> str:
        inner = branches(node)
        if not inner:
            return ""
        group = "(?:" + "|".join(inner) + ")"
        return group + "?" if end in node else group

    top = branches(root)
    return "(?:" + "|".join(top) + ")" if top else ""


def segment_regex(words: Iterable[str] | None = None) -> str:
    """The full segmentation rule as one Java regex, dictionary first."""
    dictionary = trie_regex(words or ())
    return f"{dictionary}|{PLAIN_SEGMENTS}" if dictionary else PLAIN_SEGMENTS


def segment(c: str | Column, words: Iterable[str] | None = None) -> Column:
    """Segment a text column into an array of tokens (empty array when none)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(col, F.lit(segment_regex(words)), 0)


def load_dictionary(dictionary: DataFrame, max_bytes: int = MAX_DICTIONARY_BYTES) -> list[str]:
    """Distinct non-empty dictionary words exactly as stored (spaces and case kept)."""
    words = dictionary.where(F.col("word").isNotNull() & (F.col("word") != "")).select("word").distinct()
    size = words.agg(F.sum(F.octet_length("word"))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"dictionary has {size} bytes of words, more than {max_bytes}")
    return sorted(r["word"] for r in words.collect())


@lru_cache(maxsize=4)
def character_classes(spark: SparkSession) -> bytes:
    """One byte per Unicode code point: 1 for Han script, 2 for other letters, marks and numbers, else 0.

    The classes come from the regular expressions of the JVM, so both
    segmenting paths cut alike whatever Unicode version Python knows.
    """
    char = F.decode(F.unhex(F.lpad(F.hex("id"), 8, "0")), "UTF-32")
    kind = F.when(char.rlike(f"^{HAN}$"), 1).when(char.rlike(f"^{NON_HAN_RUN}$"), 2).otherwise(0)
    points = spark.range(sys.maxunicode + 1).where("id < 55296 or id > 57343").select("id", kind.alias("kind")).where("kind > 0")
    table = bytearray(sys.maxunicode + 1)
    for r in points.collect():  # as many rows as Unicode has letters
        table[r["id"]] = r["kind"]
    return bytes(table)


class Segmenter:
    """Segments a column with a given dictionary, choosing the regex or broadcast path by size."""

    def __init__(self, spark: SparkSession, words: list[str] | None,
                 regex_limit: int = REGEX_DICTIONARY_LIMIT):
        self.words = list(words or [])
        self.use_regex = len(self.words) <= regex_limit
        self._spark = spark
        self._udf = None

    @classmethod
    def from_table(cls, spark: SparkSession, dictionary: DataFrame | None, **kw) -> "Segmenter":
        return cls(spark, load_dictionary(dictionary) if dictionary is not None else None, **kw)

    def __call__(self, c: str | Column) -> Column:
        if self.use_regex:
            return segment(c, self.words)
        if self._udf is None:
            self._udf = broadcast_segment_udf(self._spark, self.words)
        col = F.col(c) if isinstance(c, str) else c
        return self._udf(col)


def segment_python(text: str, words: set[str], max_len: int, classes: bytes) -> list[str]:
    """Forward maximum matching in plain Python (used by the broadcast path)."""
    out = []
    i, n = 0, len(text)
    while i < n:
        end = next((j for j in range(min(n, i + max_len), i, -1) if text[i:j] in words), None)
        if end is None:
            kind, end = classes[ord(text[i])], i + 1
            while kind == 2 and end < n and classes[ord(text[end])] == 2:
                end += 1
            if kind:
                out.append(text[i:end])
        else:
            out.append(text[i:end])
        i = end
    return out


def broadcast_segment_udf(spark: SparkSession, words: list[str]):
    """An iterator pandas UDF that segments with a broadcast dictionary."""
    bc = spark.sparkContext.broadcast((sorted(set(w for w in words if w)), character_classes(spark)))

    @F.pandas_udf("array<string>")
    def _segment(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocab, classes = set(bc.value[0]), bc.value[1]
        max_len = max((len(w) for w in vocab), default=0)
        for batch in batches:
            yield batch.map(lambda t: None if t is None else segment_python(t, vocab, max_len, classes))

    return _segment
