"""Comparing a DataFrame with DuckDB SQL over the same Parquet tables, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("doc_versions", "json_feed", "employee_view", "credit_ratings", "forest_layout", "uri_lookups", "doc_arrivals", "export_runs", "export_records")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    """A comparable, hashable form: floats rounded, timestamps as naive UTC text, nested values as tuples."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(tables_dir: str, sql: str) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in duck(tables_dir).execute(sql).fetchall()), key=repr)


def difference(df, tables_dir: str, sql: str) -> str | None:
    """None when the DataFrame and the SQL give the same multiset of rows, else a short description."""
    got, want = spark_rows(df), sql_rows(tables_dir, sql)
    if got == want:
        return None
    got_set, want_set = set(got), set(want)
    return (
        f"{len(got)} rows vs {len(want)} from SQL; only in DataFrame: {[r for r in got if r not in want_set][:3]}; "
        f"only in SQL: {[r for r in want if r not in got_set][:3]}"
    )
