"""Multiset comparison of a Spark DataFrame with rows produced by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import duckdb

TABLES = ["order_lines_raw", "order_updates", "order_pages", "rate_quotes", "rate_responses"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (2, str(v)) for v in row)


# Sums of money may differ by a cent, where rounding meets another order of addition.
MONEY = re.compile(r"eur|total|revenue|spend|amount|refunded|price")
NOT_MONEY = re.compile(r"share|rate|count|customers|rows|lines")


def tolerance(column: str) -> float:
    return 0.011 if MONEY.search(column) and not NOT_MONEY.search(column) else 1e-7


def rows_equal(a, b, tolerances) -> bool:
    for x, y, abs_tol in zip(a, b, tolerances):
        if x is None or y is None:
            if x is not y:
                return False
        elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
            if not math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=abs_tol):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(spark_df, sql: str, folder: str, columns: list[str] | None = None) -> int:
    """Compare a DataFrame with SQL output as multisets; returns the row count."""
    cols = columns or spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    con = duck(folder)
    res = con.sql(sql)
    names = res.columns
    want_raw = res.fetchall()
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in want_raw]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    tolerances = [tolerance(c) for c in cols]
    got.sort(key=_key)
    want.sort(key=_key)
    bad = [(g, w) for g, w in zip(got, want) if not rows_equal(g, w, tolerances)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(got)
