"""Order-insensitive comparison of query results, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("price_obs", "forecast_messages", "obs_csv_lines")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, f"{v:.6e}" if abs(v) > 1e-300 else "0")
    if isinstance(v, tuple):
        return (2, tuple(_sort_key(x) for x in v))
    return (3, str(v))


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(
            _close(x, y, rel, abs_tol) for x, y in zip(a, b)
        )
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual, expected, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Both are (columns, rows); compares column names and the multiset of rows."""
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert list(a_cols) == list(e_cols), f"columns differ: {a_cols} != {e_cols}"
    assert len(a_rows) == len(e_rows), f"row counts differ: {len(a_rows)} != {len(e_rows)}"
    a_sorted = sorted((tuple(_norm(v) for v in r) for r in a_rows), key=lambda r: tuple(_sort_key(v) for v in r))
    e_sorted = sorted((tuple(_norm(v) for v in r) for r in e_rows), key=lambda r: tuple(_sort_key(v) for v in r))
    for i, (ra, re) in enumerate(zip(a_sorted, e_sorted)):
        assert all(_close(x, y, rel, abs_tol) for x, y in zip(ra, re)), f"row {i} differs:\n{ra}\n{re}"
