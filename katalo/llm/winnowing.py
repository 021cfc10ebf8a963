"""Document fingerprints by winnowing, in built-in Spark functions only.

Every run of ``GRAM`` words has a hash. Of every ``WINDOW`` neighbouring runs
the smallest hash is chosen, the rightmost one if several are equal, and kept
with its position. Any passage of ``WINDOW + GRAM - 1`` words that two texts
share therefore leaves a common hash in both fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from katalo.operators.project import evaluate_once
from katalo.sources.tables import table_path

GRAM = 3
WINDOW = 8
HASH_BITS = 32
PLACE_BITS = 31
SPLITS = 4
"""Ranges of documents per shuffle partition, for comparing each document with the next."""


def chosen(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The chosen hashes of a text in order, each a number with the hash above and the place, counted down, below.

    A text of fewer words than a gram has one hash of all its words, one
    without words has none.
    """
    last = (1 << PLACE_BITS) - 1
    words = F.transform(F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    one = F.lit(1)

    def grams(words: Column) -> Column:
        ends = F.sequence(F.lit(0), F.greatest(F.size(words) - gram, F.lit(0)))
        return F.transform(ends, lambda i: F.shiftleft(F.shiftrightunsigned(F.xxhash64(*(F.get(words, i + j) for j in range(gram))), 65 - HASH_BITS),
                                                       PLACE_BITS) + (last - i).cast("long"))

    def least(hashes: Column) -> Column:
        starts = F.sequence(one, F.greatest(F.size(hashes) - window + 1, one))
        return F.array_distinct(F.transform(starts, lambda i: F.array_min(F.slice(hashes, i, window))))

    found = _let(words, lambda w: F.when(F.size(w) > 0, _let(grams(w), least)))
    return F.coalesce(found, F.array().cast("array<long>"))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def hashes(fingerprint: Column) -> Column:
    """The distinct hashes of ``chosen`` without their places."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, PLACE_BITS)))


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: per hash the words since the last one, a colon and eight hexadecimal digits."""
    last = (1 << PLACE_BITS) - 1
    place = lambda x: F.lit(last) - x.bitwiseAND(last)
    before = lambda i: F.when(i > 0, place(F.get(fingerprint, i - 1))).otherwise(0)
    return F.array_join(F.transform(fingerprint, lambda x, i: F.concat(
        (place(x) - before(i)).cast("string"), F.lit(":"), F.lpad(F.hex(F.shiftright(x, PLACE_BITS)), 8, "0"))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared part of all hashes of two fingerprints, from 0 to 1; two empty ones are equal."""
    both = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(both / F.greatest(F.size(a) + F.size(b) - both, F.lit(1)))


def in_order(documents: DataFrame, ranges: int) -> DataFrame:
    """Add ``range``, ``copy`` and ``wrapped``, with which each document can see the next by ``doc_id``.

    Documents are cut into ranges of ids of about equal numbers. The first
    document of a range also closes the range before it as a copy, and the
    first of all closes the last, so a window over one range is enough.
    """
    bounds = documents.agg(F.array_distinct(F.array_prepend(
        F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges), F.min("doc_id"))).alias("b")).first()["b"] or []
    bounds = F.lit(sorted(b for b in bounds if b is not None)).cast("array<long>")
    own = F.size(F.filter(bounds, lambda b: b <= F.col("doc_id")))
    first = F.coalesce(F.array_contains(bounds, F.col("doc_id")), F.lit(False))
    place = lambda r, copy, wrapped: F.struct(r.alias("range"), F.lit(copy).alias("copy"), wrapped.alias("wrapped"))
    return (evaluate_once(documents, own=own, first=first)
            .select("*", F.inline(F.when(~F.col("first"), F.array(place(F.col("own"), False, F.lit(False))))
                                  .when(F.col("own") > 1, F.array(place(F.col("own"), False, F.lit(False)), place(F.col("own") - 1, True, F.lit(False))))
                                  .otherwise(F.array(place(F.col("own"), False, F.lit(False)), place(F.lit(0), True, F.lit(False)),
                                                     place(F.size(bounds), True, F.lit(True)))))).drop("own", "first"))


def fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it, and how alike they are.

    In the edited copy the last quarter of the characters gives way to as many
    from the start of the next document by ``doc_id``; the first follows the
    last. Returns one row per row of ``documents`` (``doc_id``, ``text``):
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. Null texts are
    empty, and the fingerprint of a text without words is empty. Rows that share
    an id follow each other in the order of their texts; rows without an id
    come before all others.
    """
    ranges = SPLITS * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = Window.partitionBy("range").orderBy("wrapped", "doc_id", "text", "copy")
    follower = lambda column: F.coalesce(F.lead(column).over(order), column)
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - quarter), F.substring("next", F.lit(1), quarter))
    placed = in_order(texts, ranges).withColumn("next", follower(F.col("text")))
    own = evaluate_once(placed, edited=edited)
    own = evaluate_once(own, chosen=chosen(F.col("text")), edited_chosen=F.when(~F.col("copy"), chosen(F.col("edited"))))
    own = evaluate_once(own, hashes=hashes(F.col("chosen")))
    return (own.withColumn("next_hashes", follower(F.col("hashes"))).where(~F.col("copy"))
            .select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                    written(F.col("chosen")).alias("fingerprint"), written(F.col("edited_chosen")).alias("edited_fingerprint"),
                    likeness(F.col("hashes"), hashes(F.col("edited_chosen"))).alias("near_edited"),
                    likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next")))


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all of ``documents``."""
    return fingerprints(spark.read.parquet(table_path(data_dir, "documents")))
