"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = (
    "drink_bookings", "billed_ledger", "court_bookings", "court_ledger", "roster",
    "contacts", "contact_groups", "issued_invoices", "billing_runs", "run_invoices", "run_contacts",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, t + ".parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A comparable, hashable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return ("dec", str(decimal.Decimal(v).normalize()) if v != 0 else "0")
    if isinstance(v, float):
        return ("dec", str(decimal.Decimal(repr(v)).normalize()) if v != 0 else "0")
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    return v


def rows_key(r):
    return repr(r)


def spark_rows(df):
    return sorted((norm(r) for r in df.collect()), key=rows_key)


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, sorted((norm(r) for r in rel.fetchall()), key=rows_key)


def assert_same(df, con, sql, check_columns=True):
    cols, expected = duck_rows(con, sql)
    if check_columns:
        assert df.columns == list(cols), (df.columns, cols)
    got = spark_rows(df)
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:5]
        extra = [r for r in got if r not in set(expected)][:5]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(expected)} expected; "
            f"missing {missing}; unexpected {extra}"
        )
