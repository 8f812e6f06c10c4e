"""Helpers for comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from encore.sources.schemas import STORE_TABLES


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STORE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (decimal.Decimal, float)):
        return float(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return value


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, float) else f"{v:.4f}") for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    index = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in index) for row in rel.fetchall()]


def assert_same_rows(got, want, tol=1e-9, label=""):
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    got_sorted = sorted(got, key=_key)
    want_sorted = sorted(want, key=_key)
    for g, w in zip(got_sorted, want_sorted):
        if not all(_close(a, b, tol) for a, b in zip(g, w)):
            raise AssertionError(f"{label}: row {g} differs from expected {w}")
