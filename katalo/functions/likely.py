"""Word segmentation by likelihood: the cut whose words are most frequent together.

A text is cut into dictionary words, single Han characters and whole runs of
other letters, marks and digits, so that every such character is covered. Among
all these cuts the one with the greatest product of word frequencies wins. From
the end of a text to its start, each place keeps only the best way on.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from katalo.functions.segment import MAX_DICTIONARY_BYTES, character_classes

# The functions below run in Python workers; ship them by value so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sums of logarithms that differ by less than this, relative to their size, are compared exactly.
CLOSE = 1e-9


def word_weights(dictionary: DataFrame, max_bytes: int = MAX_DICTIONARY_BYTES) -> dict[str, int]:
    """Weight of every non-empty word as stored: its largest frequency, at least 1."""
    words = (dictionary.where(F.col("word") != "").groupBy("word")
             .agg(F.greatest(F.coalesce(F.max("freq"), F.lit(1)), F.lit(1)).cast("bigint").alias("weight")))
    size = words.agg(F.sum(F.octet_length("word"))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"dictionary has {size} bytes of words, more than {max_bytes}")
    return {r.word: r.weight for r in words.collect()}


def likeliest_cut(text: str, weights: dict[str, int], lengths: dict[str, list[int]], total: int, classes: bytes) -> tuple[list[str], float]:
    """The best tokens and the logarithm of their likelihood.

    ``lengths`` are those of the dictionary words by first character, ``total``
    is the sum of all weights. Of equally likely cuts, the first token that
    differs decides: the one that starts earlier, then the longer one.
    """
    n, log_total = len(text), math.log(total)
    kinds = [classes[ord(c)] for c in text] + [0]
    score = [-math.inf] * n + [0.0]
    after, weight = [0] * n, [0] * n  # the token that starts here; weight 0 where the character is skipped

    def as_likely(i: int, end: int, own: int) -> bool:
        """Whether a token from ``i`` to ``end`` is at least as good as the way on known for ``i``, both multiplied out."""
        here, there = end, after[i] if weight[i] else i + 1
        new, old, more = own, weight[i] or 1, 1 - (weight[i] > 0)
        while here != there:  # follow the one that is behind until both go the same way
            if here < there:
                if weight[here]:
                    new, more = new * weight[here], more + 1
                here = after[here] if weight[here] else here + 1
            else:
                if weight[there]:
                    old, more = old * weight[there], more - 1
                there = after[there] if weight[there] else there + 1
        return new >= old * total**more if more >= 0 else new * total**-more >= old

    run = n
    for i in range(n - 1, -1, -1):
        kind, whole = kinds[i], 0
        if kind == 0:
            score[i] = score[i + 1]
        elif kind == 1:
            whole = i + 1
        else:
            run = run if kinds[i + 1] == 2 else i + 1
            whole = run if i == 0 or kinds[i - 1] != 2 else 0
        ends = [i + size for size in lengths.get(text[i], ()) if i + size <= n]
        if whole and whole not in ends:
            ends = sorted([*ends, whole])
        for end in ends:
            own = weights.get(text[i:end], 1 if end == whole else 0)
            if own and score[end] > -math.inf:
                new, old = score[end] + math.log(own) - log_total, score[i]
                near = old > -math.inf and abs(new - old) < CLOSE * (1 - old)
                if as_likely(i, end, own) if near else new > old:
                    score[i], after[i], weight[i] = new, end, own
    tokens, i = [], 0
    while i < n:
        if weight[i]:
            tokens.append(text[i : after[i]])
        i = after[i] if weight[i] else i + 1
    return tokens, score[0]


def likely_segments(text: str | Column, spark: SparkSession, dictionary: DataFrame) -> Column:
    """``tokens`` and ``log_likelihood`` of the best cut of a text column; the dictionary is shipped once per executor."""
    weights = word_weights(dictionary)
    lengths: dict[str, set[int]] = {}
    for word in weights:
        lengths.setdefault(word[0], set()).add(len(word))
    shipped = spark.sparkContext.broadcast((weights, {c: sorted(s) for c, s in lengths.items()}, max(1, sum(weights.values())), character_classes(spark)))

    @F.pandas_udf("tokens array<string>, log_likelihood double")
    def _cut(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words, sizes, total, classes = shipped.value
        for batch in batches:
            yield pd.DataFrame([likeliest_cut(t or "", words, sizes, total, classes) for t in batch], columns=["tokens", "log_likelihood"])

    return _cut(text)
