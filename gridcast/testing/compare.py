"""Multiset comparison of two result tables with a tolerance for doubles.

Rows are matched after sorting on every column (NULLs first, doubles
rounded for the sort only), then compared value by value: doubles within a
relative and absolute tolerance, NaN equal to NaN, NULL equal only to NULL,
everything else exactly.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("readings", "upload_lines", "scalers", "drift", "networks", "notes")


def duckdb_tables(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB connection with each table as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((2, str(v)))
    return out


def rows_of(records, columns) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=_sort_key)


def _equal(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "nan" or b == "nan":
            return a == b
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, int) and isinstance(b, int):
        return a == b
    return a == b


def diff_tables(left: list[tuple], right: list[tuple], rel: float = 1e-9, abs_: float = 1e-9, limit: int = 5) -> list[str]:
    """Human-readable differences between two sorted row lists (empty when equal)."""
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_equal(x, y, rel, abs_) for x, y in zip(a, b)):
            problems.append(f"row {i}: {a} != {b}")
            if len(problems) >= limit:
                break
    return problems


def compare_spark_duckdb(df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB query over the same tables."""
    columns = df.columns
    spark_rows = rows_of([r.asDict() for r in df.collect()], columns)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    missing = [c for c in columns if c not in names]
    if missing:
        return [f"reference lacks columns {missing}"]
    duck_rows = rows_of([dict(zip(names, r)) for r in cur.fetchall()], columns)
    return diff_tables(spark_rows, duck_rows, rel, abs_)
