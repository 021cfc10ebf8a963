"""Free text cut into its likeliest words, and strings in it that the dictionary lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from katalo.functions.likely import likely_segments
from katalo.functions.segment import HAN
from katalo.plans import inputs
from katalo.sources.sinks import through_scratch

LONGEST_CANDIDATE = 4
LEAST_PLACES = 5

# Stands for a line's start and end; Unicode sets it aside as no character of any text.
EDGE = "\uffff"
# Any whole character. The second half of a surrogate pair is none.
CHARACTER = r"[^\x{DC00}-\x{DFFF}]"


def likely_text_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likeliest tokens of every text line and the logarithm of their likelihood."""
    lines = inputs.text_lines(spark, data_dir).where("line is not null")
    cut = lines.select("line_id", likely_segments("line", spark, inputs.seg_dictionary(spark, data_dir)).alias("cut"))
    return cut.select("line_id", "cut.*")


def _places(line: str, longest: int) -> Column:
    """Every string of 1 to ``longest`` Han characters with the character before and after it, overlapping ones included."""
    padded = F.concat(F.lit(EDGE), F.col(line), F.lit(EDGE))
    found = [F.regexp_extract_all(padded, F.lit(f"(?s)(?=({CHARACTER}{HAN}{{{n}}}.))"), 1) for n in range(1, longest + 1)]
    return F.concat(*found)


def _entropy(strings: DataFrame, side: str) -> DataFrame:
    """Entropy of the characters in column ``side`` over the places of each string."""
    each = strings.groupBy("string", side).agg(F.sum("n").alias("n"))
    return each.groupBy("string").agg((F.ln(F.sum("n")) - F.sum(F.col("n") * F.ln("n")) / F.sum("n")).alias(f"{side}_entropy"))


def new_word_candidates(texts: DataFrame, words: DataFrame, longest: int = LONGEST_CANDIDATE, least: int = LEAST_PLACES) -> DataFrame:
    """Strings of 2 to ``longest`` Han characters that behave like words and are not among ``words``.

    ``cohesion`` is how much more often the string occurs than its two parts
    would meet by chance, at the weakest cut. ``freedom`` is the entropy of the
    character before or after it, whichever is lower. Texts are counted place by
    place first, so that common strings meet as few rows.
    """
    places = texts.select(F.explode(_places("line", longest)).alias("place")).groupBy("place").agg(F.count(F.lit(1)).alias("n"))
    size = F.char_length("place")
    strings = through_scratch(places.select(F.substring("place", F.lit(2), size - 2).alias("string"), F.substring("place", 1, 1).alias("before"),
                                            F.substring("place", size, F.lit(1)).alias("behind"), "n"), "han-strings")
    counts = through_scratch(strings.groupBy("string").agg(F.sum("n").alias("cnt")), "han-counts")
    characters = counts.where(F.char_length("string") == 1).agg(F.sum("cnt")).first()[0] or 0
    known = words.select(F.regexp_replace("word", r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "").alias("string"))
    new = counts.where((F.char_length("string") > 1) & (F.col("cnt") >= least)).join(known, "string", "left_anti")
    cuts = new.withColumn("cut", F.explode(F.sequence(F.lit(1), F.char_length("string") - 1)))
    parts = cuts.select("string", "cnt", F.substring("string", F.lit(1), F.col("cut")).alias("a"), F.substring("string", F.col("cut") + 1, F.char_length("string")).alias("b"))
    frequent = counts.where(F.col("cnt") >= least)  # a part is at least as frequent as the whole
    cohesion = (parts.join(frequent.select(F.col("string").alias("a"), F.col("cnt").alias("n_a")), "a")
                .join(frequent.select(F.col("string").alias("b"), F.col("cnt").alias("n_b")), "b")
                .groupBy("string", "cnt").agg(F.min(F.ln(F.col("cnt").cast("double") * characters / (F.col("n_a").cast("double") * F.col("n_b")))).alias("cohesion")))
    around = strings.join(new.select("string"), "string", "left_semi")
    freedom = F.least("before_entropy", "behind_entropy")
    found = (cohesion.join(_entropy(around, "before"), "string").join(_entropy(around, "behind"), "string")
             .select(F.col("string").alias("candidate"), "cnt", "cohesion", freedom.alias("freedom")))
    return found.select("candidate", "cnt", F.round("cohesion", 6).alias("cohesion"), F.round("freedom", 6).alias("freedom"),
                        F.round(F.col("cohesion") * F.col("freedom"), 6).alias("score"))


def new_word_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_word_candidates(inputs.text_lines(spark, data_dir).where("line is not null"), inputs.seg_dictionary(spark, data_dir))
