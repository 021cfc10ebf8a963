"""Properties: the Spark column functions agree with plain-Python statements of the same rules.

Inputs are random strings over an alphabet chosen to hit the edge cases
(separators, controls, U+3000, digits, signs, Han characters, dictionary
pieces); each example is one batch of strings, evaluated in one Spark job.
"""

from __future__ import annotations

import regex
from hypothesis import HealthCheck, given, settings, strategies as st

from katalo.functions.segment import Segmenter, character_classes, segment_python
from katalo.functions.text import parse_int, split_fields, trim_controls, whitespace_tokens

ALPHABET = ["a", "B", "7", "0", "+", "-", "\t", "\x01", " ", "\x02", "\x0b", "\x0c", "\n", "　",
            " ", "红", "色", "雨", "伞", "é", "́", ".", "★", "9"]
texts = st.lists(st.text(alphabet=st.sampled_from(ALPHABET), max_size=12), min_size=30, max_size=30)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def run(spark, values, column):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[1] for r in df.select("i", column.alias("out")).orderBy("i").collect()]


def py_split(s, sep):
    fields = s.split(sep)
    while fields and fields[-1] == "":
        fields.pop()
    return fields


def py_trim(s):
    start, end = 0, len(s)
    while start < end and ord(s[start]) <= 0x20:
        start += 1
    while end > start and ord(s[end - 1]) <= 0x20:
        end -= 1
    return s[start:end]


def py_int(s, bits=32):
    if not regex.fullmatch(r"[+-]?[0-9]+", s, flags=regex.ASCII):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


@SETTINGS
@given(texts)
def test_split_fields(spark, values):
    assert run(spark, values, split_fields("s", "\t")) == [py_split(v, "\t") for v in values]
    assert run(spark, values, split_fields("s", "\x01")) == [py_split(v, "\x01") for v in values]


@SETTINGS
@given(texts)
def test_trim_controls(spark, values):
    assert run(spark, values, trim_controls("s")) == [py_trim(v) for v in values]


@SETTINGS
@given(texts)
def test_parse_int(spark, values):
    assert run(spark, values, parse_int("s", "int")) == [py_int(v) for v in values]


@SETTINGS
@given(texts)
def test_whitespace_tokens(spark, values):
    want = [regex.findall(r"[^ \t\n\r\f]+", v) for v in values]
    assert run(spark, values, whitespace_tokens("s")) == want


@SETTINGS
@given(texts)
def test_segmentation_regex_matches_python(spark, values):
    words = ["红色", "雨伞", "色雨", "a7", " 红", "红色雨伞"]
    classify = character_classes(spark)
    want = [segment_python(v, set(words), 4, classify) for v in values]
    assert run(spark, values, Segmenter(spark, words)("s")) == want
