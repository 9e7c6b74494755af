"""Comparison of Spark results with DuckDB results, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("order_messages", "bronze_orders", "silver_windows", "bronze_history", "product_catalog",
          "archived_messages", "order_status_events")


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    """Rows of a DuckDB statement over views of the tables in ``folder`` (null kept apart from NaN)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return _rows(con.execute(sql).fetchall())


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return ("0null",)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return ("3ts", v.to_datetime64().astype("datetime64[us]").astype("int64"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("3ts", int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000))
    if isinstance(v, dt.date):
        return ("4date", v.toordinal())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("5bin", bytes(v))
    if isinstance(v, bool):
        return ("6bool", v)
    if isinstance(v, int):
        return ("2num", float(v))
    if pd.isna(v):
        return ("0null",)
    return ("7str", str(v))


def _rows(values) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in row) for row in values), key=repr)


def spark_rows(df) -> list[tuple]:
    return _rows([tuple(r) for r in df.collect()])


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "2num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-6):
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_close(a, b, rel, abs_tol) for a, b in zip(g, w)), f"{g} != {w}"
