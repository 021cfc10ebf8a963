"""Text quality by a generalised additive model with pairwise interactions.

Every feature has a lookup table over its value bins and some pairs of
features have one over both. Shallow trees learn the tables in cycles: each
step fits one tree of one or two features to what all tables still get wrong.
A score is a sum of table entries, so it can be explained entry by entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from katalo.llm.storage import stored
from katalo.llm.wordarrays import NOT_SPACE, byte_class, find_words, slices
from katalo.sources.tables import table_path

LEAST_SCORE = 0.7
TRAINING_ROWS = 20_000
"""At most this many labelled documents, chosen by a hash of their id, train the model."""
BINS, PAIR_BINS, PAIRS = 32, 8, 6
CYCLES, RATE, DEPTH, SMOOTH = 150, 0.1, 2, 1.0

_BYTES = {
    "upper": byte_class((0x41, 0x5A)),
    "lower": byte_class((0x61, 0x7A)),
    "digits": byte_class((0x30, 0x39)),
    "stops": byte_class((0x2C, 0x2C), (0x2E, 0x2E), (0x3B, 0x3B), (0x3A, 0x3A)),
    "symbols": byte_class((0x21, 0x2B), (0x2D, 0x2D), (0x2F, 0x2F), (0x3C, 0x40), (0x5B, 0x60), (0x7B, 0x7F), (0x00, 0x08)),
    "lines": byte_class((0x0A, 0x0A)),
    "others": byte_class((0x80, 0xFF)),
}
FEATURES = ["size", *_BYTES, "word_length", "repeated_next", "distinct", "commonest"]


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text: shares of its bytes and words, and its size on a log scale."""
    words = find_words(data, offsets, NOT_SPACE, lower=True)
    size, count = np.diff(offsets), words.counts
    out = np.zeros((len(size), len(FEATURES)))
    out[:, 0] = np.log1p(size)
    for i, table in enumerate(_BYTES.values(), 1):
        sums = np.concatenate([[0], np.cumsum(table[data])])
        out[:, i] = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(size, 1)
    lengths = np.concatenate([[0], np.cumsum(words.end - words.start)])
    out[:, -4] = (lengths[words.first[1:]] - lengths[words.first[:-1]]) / np.maximum(count, 1)
    for row, (low, high) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        if high > low:
            own = words.hashes[low:high]
            runs = np.diff(np.flatnonzero(np.concatenate([[True], (ordered := np.sort(own))[1:] != ordered[:-1], [True]])))
            out[row, -3:] = (own[1:] == own[:-1]).mean() if high - low > 1 else 0, len(runs) / len(own), runs.max() / len(own)
    return out


def _value(errors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return errors * errors / (weights + SMOOTH)


def _tree(errors: np.ndarray, weights: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values of a tree that cuts a row of bins into at most ``2 ** depth`` runs."""
    e, w = np.cumsum(errors), np.cumsum(weights)
    gains = _value(e[:-1], w[:-1]) + _value(e[-1] - e[:-1], w[-1] - w[:-1])
    if not depth or not len(gains) or gains.max() <= _value(e[-1], w[-1]) + 1e-9:
        return np.full(len(errors), e[-1] / (w[-1] + SMOOTH))
    cut = int(gains.argmax()) + 1
    return np.concatenate([_tree(errors[:cut], weights[:cut], depth - 1), _tree(errors[cut:], weights[cut:], depth - 1)])


def _quadrants(errors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Leaf values of the tree that cuts both axes of a grid of bins once, at the best pair of places.

    The cuts are chosen together: where only the combination of two features
    matters, neither cut helps alone.
    """
    def parts(x: np.ndarray) -> list[np.ndarray]:
        both = x.cumsum(axis=0).cumsum(axis=1)
        up, left = both[:, -1:], both[-1:, :]
        return [both, up - both, left - both, both[-1, -1] - up - left + both]

    errors, weights = parts(errors), parts(weights)
    gains = sum(_value(e, w) for e, w in zip(errors, weights, strict=True))
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    a, b, c, d = (e[i, j] / (w[i, j] + SMOOTH) for e, w in zip(errors, weights, strict=True))
    out = np.full(gains.shape, d)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1] = a, b, c
    return out


@dataclass
class AdditiveModel:
    """``terms`` are (features, their bin edges, lookup table); a score adds one entry of each table."""

    start: float
    terms: list[tuple[tuple[int, ...], list[np.ndarray], np.ndarray]]

    @staticmethod
    def _bins(values: np.ndarray, columns: tuple[int, ...], edges: list[np.ndarray]) -> np.ndarray:
        at = np.zeros(len(values), dtype=np.int64)
        for column, cuts in zip(columns, edges, strict=True):
            at = at * (len(cuts) + 1) + np.searchsorted(cuts, values[:, column], side="right")
        return at

    def score(self, values: np.ndarray) -> np.ndarray:
        total = np.full(len(values), self.start)
        for columns, edges, table in self.terms:
            total += table.reshape(-1)[self._bins(values, columns, edges)]
        return 1 / (1 + np.exp(-total))

    @classmethod
    def fit(cls, values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Learn from rows of features and labels 0 or 1; without rows every score is one half."""
        start = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        model = cls(start, [])
        if not len(labels):
            return model
        total = np.full(len(labels), start)

        def edges(column: int, bins: int) -> np.ndarray:
            return np.unique(np.quantile(values[:, column], np.linspace(0, 1, bins + 1)[1:-1]))

        def sums(at: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
            chance = 1 / (1 + np.exp(-total))
            return tuple(np.bincount(at, w, minlength=int(np.prod(shape))).reshape(shape)
                         for w in (labels - chance, chance * (1 - chance)))

        def learn(groups: list[tuple[tuple[int, ...], list[np.ndarray]]]) -> None:
            terms = [(columns, cuts, np.zeros([len(c) + 1 for c in cuts])) for columns, cuts in groups]
            places = [cls._bins(values, columns, cuts) for columns, cuts in groups]
            for _ in range(CYCLES):
                for (_, _, table), at in zip(terms, places, strict=True):
                    step = RATE * (_tree(*sums(at, table.shape), DEPTH) if table.ndim == 1 else _quadrants(*sums(at, table.shape)))
                    table += step
                    total[:] += step.reshape(-1)[at]
            model.terms += terms

        learn([((i,), [edges(i, BINS)]) for i in range(values.shape[1])])
        coarse = [edges(i, PAIR_BINS) for i in range(values.shape[1])]
        gains = {}
        for pair in combinations(range(values.shape[1]), 2):
            cuts = [coarse[i] for i in pair]
            errors, weights = sums(cls._bins(values, pair, cuts), tuple(len(c) + 1 for c in cuts))
            gains[pair] = (errors**2 / (weights + SMOOTH)).sum()
        learn([(pair, [coarse[i] for i in pair]) for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]])
        return model


def _held_out(doc_id: str = "doc_id"):
    """A quarter of all documents, by a checksum of their id; their labels are for measuring only."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def _with_features(documents: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, data, offsets in slices(batch["text"]):
                values = features(data, offsets)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(low, len(values)), _lists(values)], names=["doc_id", "features"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(rows, "doc_id long, features array<double>"))


def _lists(values: np.ndarray) -> pa.Array:
    ends = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.reshape(-1)))


def training_labels(labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """At most ``rows`` labels of documents that are not held out; those other than 0 and 1 are ignored."""
    return (labels.where(F.col("quality").isin(0, 1) & ~_held_out()).select("doc_id", F.col("quality").cast("double").alias("quality"))
            .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))


def train(found: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit a model to ``labels``, a bounded table, of the documents in ``found`` (``doc_id``, ``features``)."""
    known = found.join(F.broadcast(labels), "doc_id").select("quality", "features").collect()
    return AdditiveModel.fit(np.array([r.features for r in known]).reshape(-1, len(FEATURES)), np.array([r.quality for r in known]))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document, learnt from the labelled ones.

    Only the text gives features. Returns one row per row of ``documents``
    (``doc_id``, ``text``): ``doc_id``, ``held_out``, ``score`` from 0 to 1 and
    ``predicted``, 1 from ``LEAST_SCORE`` on. Null texts score as empty ones.
    A document without an id is never held out. Without any label all scores
    are one half.
    """
    found = stored(_with_features(documents), "quality-features")
    model = train(found, training_labels(labels))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["features"].flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(values))], names=["doc_id", "score"])

    return found.mapInArrow(rows, "doc_id long, score double").select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score ``LEAST_SCORE`` or more, with all their columns, without shuffling a text."""
    known = stored(training_labels(labels), "training-labels")
    model = train(_with_features(documents.join(F.broadcast(known), "doc_id", "left_semi")), known)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, data, offsets in slices(batch["text"]):
                good = model.score(features(data, offsets)) >= LEAST_SCORE
                yield batch.slice(low, len(good)).filter(pa.array(good))

    return documents.mapInArrow(keep, documents.schema)


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all of ``documents``, learnt from ``labels``."""
    return quality_scores(*(spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels")))
