"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLES = ("category_lines", "commodity_dump", "text_lines", "label_tallies", "skip_patterns", "seg_dictionary")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    from katalo.session import build_session

    session = build_session("local[8]", app_name="katalo-tests", shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="katalo-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(data: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data, t + '.parquet')}')")
    return con


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows):
    return [tuple(norm_value(v) for v in r) for r in rows]


def as_multiset(rows):
    return sorted(norm_rows(rows), key=repr)
