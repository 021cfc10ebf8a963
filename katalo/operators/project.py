"""Projections that keep expensive per-row expressions from being evaluated twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, each computed exactly once per row.

    Catalyst substitutes a projected expression into every filter and
    projection above it that references its alias, so a regex chain used by
    a filter and by the output would run once for each. Emitting the values
    through a one-element ``inline`` generator makes them real columns that
    later operators read instead of recompute; the generator stays inside
    whole-stage code generation.
    """
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
