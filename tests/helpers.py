"""Comparison helpers for the test suite."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from functools import cache

import duckdb
import pandas as pd
from plain_results import RESULTS, Feeds

from fleetstats.reference_sql import reference_sql

FEEDS = [
    "host_meta",
    "metric_export",
    "access_log",
    "alert_ticket",
    "zbx_items",
    "zbx_history",
    "metric_rules",
    "shipped_logs",
]


def duck_for(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for feed in FEEDS:
        path = f"{source_dir}/{feed}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False, tol: float = 1e-9):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    bad = [(a, e) for a, e in zip(actual, expected) if not _close(a, e, tol)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"


_feeds = cache(Feeds)


def expected(source_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    """Columns and rows that a job must return for a source folder, in plain Python or by its reference SQL."""
    if name in RESULTS:
        columns, rows = RESULTS[name]
        return columns.split(), [tuple(map(_norm, r)) for r in rows(_feeds(source_dir))]
    return rows_of_duck(duck_for(source_dir), reference_sql()[name])


def assert_as_expected(df, source_dir: str, name: str, ordered: bool = False, tol: float = 1e-9):
    names, rows = expected(source_dir, name)
    assert df.columns == names, f"columns {df.columns} != {names}"
    assert_same_rows(rows_of_spark(df), rows, ordered=ordered, tol=tol)
