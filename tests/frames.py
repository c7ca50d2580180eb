"""Compare a Spark result with an expected pandas frame as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLE_NAMES = ["schemes", "scheme_metadata", "historical_data_status", "nav_history",
               "crawl_tasks", "fetch_attempts", "nav_payloads", "metadata_loads", "orders"]


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        # DuckDB dates arrive in pandas as midnight timestamps
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return tuple(_norm(x) for x in list(v))
    if pd.isna(v) if not isinstance(v, (list, tuple, str)) else False:
        return None
    return v


def rows_of(df: pd.DataFrame, columns):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    def one(v):
        if v is None:
            return (0, "", 0)
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (1, "num", round(float(v), 6))
        return (1, repr(type(v)), v)
    return tuple(one(v) for v in row)


def _same(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, columns=None, ordered=False,
                     rel=1e-9):
    columns = columns or list(expected.columns)
    assert list(got.columns) == columns, (list(got.columns), columns)
    g, e = rows_of(got, columns), rows_of(expected, columns)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    for i, (a, b) in enumerate(zip(g, e)):
        assert _same(a, b, rel), f"row {i}: {a} != {b}"
