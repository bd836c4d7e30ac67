"""Helpers shared by the tests: DuckDB over the stored tables and row comparison."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("orders_placed", "orders_shipped", "page_views", "dead_letters", "event_messages",
          "lake_writes", "metric_samples", "lag_samples")


def duck(base_dir: str, sql: str):
    """Run SQL on DuckDB over the stored tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.10g}")
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(spark_df, cols, expected_rows, ordered: bool = False):
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = rows_of(spark_df)
    want = [tuple(_norm(v) for v in r) for r in expected_rows]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
