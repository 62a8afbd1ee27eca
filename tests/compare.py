"""Multiset comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "raw_files", "adzuna_pages", "ft_offers", "geo_regions", "geo_departments", "geo_communes", "referentials",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"{a} != {b}"
