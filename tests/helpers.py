"""Comparison helpers: DuckDB views over a table folder and order-insensitive row equality."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["metals", "feed_responses", "gold_prices", "silver_prices", "price_loads", "chat_messages", "topic_records", "consumer_commits"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows(records):
    return [tuple(norm(v) for v in r) for r in records]


def _key(row):
    return tuple((0,) if v is None else (1, type(v).__name__, round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_same(got, want, ordered=False, rel=1e-6):
    got, want = rows(got), rows(want)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for a, b in zip(got, want):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
