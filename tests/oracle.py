"""Comparing a Spark result with the same query written in SQL for DuckDB."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duckdb_result(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if not isinstance(x, float) else round(x, 6))
                 if not isinstance(x, tuple) else (False, "tuple", str(x)) for x in row)


def _close(a, b, rel=1e-6, abs_tol=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if a == "nan" or b == "nan":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, tables_dir: str, sql: str, rel: float = 1e-6) -> None:
    """Assert equal column names and equal rows (as multisets, doubles within a tolerance)."""
    cols, expected = duckdb_result(tables_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(exp), (len(got), len(exp), got[:5], exp[:5])
    for g, e in zip(got, exp):
        assert _close(g, e, rel), (g, e)
