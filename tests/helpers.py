"""Comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``base_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, digits: int = 9):
    """Hashable, order-free form of a value; floats rounded, times in naive UTC."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(norm(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    return value


def rows_of_spark(df, digits: int = 9) -> list:
    return sorted((norm(tuple(r), digits) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str, digits: int = 9) -> list:
    return sorted((norm(tuple(r), digits) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(spark_df, con, sql: str, digits: int = 9):
    got = rows_of_spark(spark_df, digits)
    want = rows_of_sql(con, sql, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"rows differ; missing {missing}; unexpected {extra}")
