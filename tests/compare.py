"""Comparing a Spark result with a DuckDB reference query, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("flight_bookings", "load_runs", "customer_records", "job_postings", "dashboard_slices")


def run_reference(sql: str, source_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, sql: str, source_dir: str, rel: float = 1e-9):
    """The Spark result equals the DuckDB result: same columns, same rows in any order."""
    ref_cols, ref_rows = run_reference(sql, source_dir)
    got_cols = spark_df.columns
    assert list(got_cols) == list(ref_cols), (got_cols, ref_cols)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    ref = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    assert len(got) == len(ref), f"{len(got)} rows from Spark, {len(ref)} from DuckDB"
    for g, r in zip(got, ref):
        assert all(_close(a, b, rel) for a, b in zip(g, r)), f"spark {g} != duckdb {r}"
