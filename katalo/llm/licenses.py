"""License notices in texts, found by an exact set-similarity join with templates.

A text holds a template if some stretch of as many words as the template has
contains enough of its distinct words. Template words are ordered by how many
texts have them, rare first. A stretch that meets the threshold must have one
of the template's first words in that order (prefix filter), so only places of
those words are joined with the templates. The words around such a place must
number enough of the template's words (length filter), counting from the
joined one on, as each stretch is found at its rarest shared word (positional
filter). What is left is compared stretch by stretch.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from katalo.llm.storage import stored
from katalo.sources.tables import table_path

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CONTAINMENT = 80
"""Least share of a template's distinct words, in per cent."""

# Phrases that name a license wherever they stand, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The customary notices of common licenses, with the family each belongs to: versions differ in a word or two.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "apache",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met": "bsd",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "creative-commons",
    "Licensed under CC BY-NC 4.0": "creative-commons",
    "This work is licensed under the GNU General Public License, version 3": "gnu",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
    "Foundation, either version 3 of the License, or (at your option) any later version": "gnu",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
    "to deal in the Software without restriction": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mozilla",
}


def words_of(text: Column) -> Column:
    """Words of ASCII letters, ASCII digits and everything outside ASCII, with A-Z lower-cased; none for null."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(WORD), 0)


def _literals(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _phrase_places(words: Column, phrases: Mapping[str, str]) -> Column:
    """``start`` and ``label`` of every place where a phrase's words stand one after another."""
    found = []
    for phrase, label in phrases.items():
        own = phrase.split()

        def at(word: Column, i: Column) -> Column:
            here = word == own[0]
            for k, other in enumerate(own[1:], 1):
                here = here & (F.get(words, i + k) == other)
            return F.when(here, F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))

        places = F.filter(F.transform(words, at), lambda x: x.isNotNull())
        found.append(F.when(F.array_contains(words, own[0]) & F.array_contains(words, own[-1]), places))
    none = F.array().cast("array<struct<start: long, label: string>>")
    return F.concat(*[F.coalesce(f, none) for f in found])


def template_words(documents: DataFrame, templates: Mapping[str, str], containment: int) -> DataFrame:
    """One row per template: ``label``, ``length`` in words, ``tokens`` rare first, and how many of them are ``needed``.

    ``documents`` has the array column ``words``. The driver gets one number
    per word of the templates.
    """
    spark = documents.sparkSession
    split = spark.createDataFrame(list(templates.items()), "text string, label string").select("label", words_of(F.col("text")).alias("words"))
    own = split.collect()
    vocabulary = sorted({w for r in own for w in r.words})
    seen = documents.select(F.explode(F.array_intersect("words", _literals(vocabulary))).alias("word")).groupBy("word").count()
    count = {r.word: r["count"] for r in seen.collect()}  # one row per word of the templates
    rows = []
    for label, words in own:
        tokens = sorted(set(words), key=lambda w: (count.get(w, 0), w))
        rows.append((label, len(words), tokens, -(-containment * len(tokens) // 100)))
    return spark.createDataFrame(rows, "label string, length int, tokens array<string>, needed int")


def license_notices(documents: DataFrame, templates: Mapping[str, str] = TEMPLATES, phrases: Mapping[str, str] = PHRASES,
                    containment: int = CONTAINMENT) -> DataFrame:
    """Licenses that each text names or whose notice it contains.

    Returns one row per row of ``documents`` (``doc_id``, ``text``; other
    columns are ignored): ``doc_id``, ``n_words``, ``places`` (word number
    ``start`` and ``label`` of every phrase), ``notices`` (``label`` and the largest
    ``share`` of a template's words in one stretch) and ``labels``, all distinct
    ones in order. Null and empty texts have no words and no labels. A text
    shorter than a template is one stretch. Repeated rows get equal results.
    """
    words = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    wanted = template_words(words, templates, containment)
    rows = wanted.collect()
    first = sorted({t for r in rows for t in r.tokens[: len(r.tokens) - r.needed + 1]})
    reach = max((r.length for r in rows), default=1) - 1

    def around(word: Column, i: Column) -> Column:
        low = F.greatest(i - reach, F.lit(0))
        return F.when(word.isin(first), F.struct(word.alias("word"), (i - low).alias("at"), F.slice("words", low + 1, i - low + reach + 1).alias("near")))

    rare = F.when(F.arrays_overlap("words", _literals(first)), F.filter(F.transform("words", around), lambda x: x.isNotNull()))
    texts = stored(words.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"),
                                _phrase_places(F.col("words"), phrases).alias("places"), rare.alias("rare")), "license-words")

    prefixes = wanted.select("*", F.explode(F.slice("tokens", F.lit(1), F.size("tokens") - F.col("needed") + 1)).alias("word"))
    low = F.greatest(F.col("at") - F.col("length") + 1, F.lit(0))
    near = texts.select("row", F.inline("rare")).join(F.broadcast(prefixes), "word")  # as many rows as the templates have words
    near = near.withColumn("near", F.slice("near", low + 1, F.col("at") - low + F.col("length")))
    shared = F.array_intersect("tokens", "near")
    near = near.where(F.size(shared) - F.array_position(shared, F.col("word")) + 1 >= F.col("needed"))
    stretch = lambda i: F.size(F.array_intersect("tokens", F.slice("near", i, F.col("length"))))
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.greatest(F.size("near") - F.col("length") + 1, F.lit(1))), stretch))
    notices = (near.withColumn("best", best).where("best >= needed").groupBy("row", "label")
               .agg(F.max(F.col("best") / F.size("tokens")).alias("share"))
               .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("label", "share"))).alias("notices")))
    found = texts.drop("rare").join(notices, "row", "left").drop("row")
    found = found.withColumn("notices", F.coalesce("notices", F.array().cast("array<struct<label: string, share: double>>")))
    return found.withColumn("labels", F.array_sort(F.array_distinct(F.concat("places.label", "notices.label"))))


def license_notices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses in all of ``documents``, in one row of plain columns each.

    ``score`` is 1 where a phrase names a license, else the largest share of a
    template's words.
    """
    found = license_notices(spark.read.parquet(table_path(data_dir, "documents")))
    starts = F.col("places.start")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))
