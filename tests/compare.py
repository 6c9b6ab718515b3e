"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLE_NAMES = ["feed_pages", "movements", "carriers", "forecast_log", "eda_extract"]


def duck_with_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm_value(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "item"):
        return _norm_value(v.item(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm_value(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return _norm_value(v.asDict(recursive=True), digits)
    if type(v) is pd.NaT.__class__:
        return None
    return v


def normalized_rows(rows: list[dict], columns: list[str], digits: int = 6) -> list[tuple]:
    out = [tuple(_norm_value(r.get(c), digits) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[dict]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [dict(zip(cols, t)) for t in rel.fetchall()]


def assert_same(df, con, sql: str, digits: int = 6, columns: list[str] | None = None) -> int:
    """Assert that a Spark DataFrame and a DuckDB query hold the same multiset of rows."""
    cols, ref = duck_rows(con, sql)
    cols = columns or cols
    got = spark_rows(df)
    a = normalized_rows(got, cols, digits)
    b = normalized_rows(ref, cols, digits)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:5]
        only_ref = [r for r in b if r not in sa][:5]
        raise AssertionError(f"rows differ: spark {len(a)} vs reference {len(b)}\n"
                             f"only in spark: {only_spark}\nonly in reference: {only_ref}")
    return len(a)
