"""Helpers for comparing Spark results with DuckDB reference queries and with plain Python."""

from __future__ import annotations

import datetime

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ["user_behavior", "access_log", "ad_clicks", "app_events", "login_events", "order_events", "receipts", "csv_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per raw table."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, (float, np.floating)) and np.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if isinstance(v, (bytes, bytearray)):
        return v.hex()
    if isinstance(v, (int, float, np.integer, np.floating)) and not isinstance(v, (bool, np.bool_)):
        return float(v)
    return str(v)


def rows(df: pd.DataFrame) -> list[tuple]:
    """Rows as sorted tuples of comparable cells (timestamps as UTC text, numbers as floats)."""
    out = [tuple(_cell(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((c is None, str(c)) for c in r))


def assert_same(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert list(got.columns) == list(want.columns)
    a, b = rows(got), rows(want)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    if a != b:
        diff = [r for r in a if r not in set(b)][:5]
        missing = [r for r in b if r not in set(a)][:5]
        raise AssertionError(f"extra {diff}\nmissing {missing}")
