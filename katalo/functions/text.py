"""Scalar column transforms used by every job.

All of them are built from Spark SQL built-ins, so they stay inside
whole-stage code generation and never call into Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, functions as F

TAB = "\t"
RECORD_SEP = "\x01"

# Characters U+0000 through U+0020: the set Java's String.trim removes from both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# An optional sign then ASCII digits only, anchored at the very ends of the text.
STRICT_INTEGER = r"\A[+-]?[0-9]+\z"

# A whitespace token: a maximal run of characters other than space, tab, LF, CR and form feed.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"

# The dump day, taken from a 'dt=YYYY-MM-DD' path segment.
DUMP_DAY = r"(?:^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: str | Column, sep: str = TAB) -> Column:
    """Split on a one-character separator, dropping trailing empty fields.

    No quoting or escaping. A text made only of separators, or empty, has no
    fields. Leading and inner empty fields stay.
    """
    if len(sep) != 1:
        raise ValueError("split_fields takes a one-character separator")
    col = _col(c)
    stripped = F.rtrim(col, F.lit(sep))
    return F.when(col.isNull(), F.lit(None)).when(
        stripped == "", F.array().cast("array<string>")
    ).otherwise(F.split(stripped, re.escape(sep), -1))


def field(fields: str | Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split record, or NULL when the record is shorter."""
    return F.get(_col(fields), index)


def trim_controls(c: str | Column) -> Column:
    """Strip every character at or below U+0020 from both ends; U+00A0 and U+3000 stay."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def fold_case(c: str | Column, case_sensitive: bool = False) -> Column:
    """Lowercase (Unicode, locale-independent) unless ``case_sensitive``."""
    return _col(c) if case_sensitive else F.lower(_col(c))


def parse_int(c: str | Column, dtype: str = "int") -> Column:
    """Strict decimal parse: optional sign and ASCII digits within range, else NULL.

    ``007`` and ``+7`` give 7; padding, other digits, decimals and overflow give NULL.
    """
    col = _col(c)
    return F.when(col.rlike(STRICT_INTEGER), col.try_cast(dtype))


def scrub(c: str | Column, patterns: Iterable[str], replacement: str = "") -> Column:
    """Apply each Java regular expression in turn, replacing every match.

    Patterns run one after another, so later patterns see the output of
    earlier ones; that differs from one combined alternation. Each pattern is
    a literal in the plan and is compiled once per task.
    """
    col = _col(c)
    for pattern in patterns:
        col = F.regexp_replace(col, F.lit(pattern), F.lit(replacement))
    return col


def whitespace_tokens(c: str | Column) -> Column:
    """Tokens split on space, tab, LF, CR and form feed; never an empty token."""
    return F.regexp_extract_all(_col(c), F.lit(WHITESPACE_TOKEN), 0)


def attribute_path(f60: Column, f61: Column, f62: Column, f63: Column, f64: Column) -> Column:
    """``f60/f61/f62f63f64``: two slashes, no separator among the last three fields.

    ``concat`` (not ``concat_ws``) so a missing field makes the whole path NULL.
    """
    return F.concat(f60, F.lit("/"), f61, F.lit("/"), f62, f63, f64)


def join_tokens(tokens: str | Column) -> Column:
    """Join tokens with single spaces; a NULL list gives ''."""
    return F.coalesce(F.array_join(_col(tokens), " "), F.lit(""))


def dump_day(file_name: str | Column) -> Column:
    """The date of the ``dt=YYYY-MM-DD`` segment of a dump file path, else NULL."""
    raw = F.regexp_extract(_col(file_name), DUMP_DAY, 1)
    return F.when(raw != "", F.try_to_date(raw, "yyyy-MM-dd"))


def code_points(c: str | Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(c))
