"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ["purchases", "shoppers", "landing_lines", "calendar_days", "order_adjustments", "contact_choices"]


def duckdb_for_folder(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables registered as views."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _canon(v.item())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, (int, decimal.Decimal)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, decimal.Decimal)) and isinstance(b, (int, decimal.Decimal)):
        return decimal.Decimal(a) == decimal.Decimal(b)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def compare_rows(spark_df, duck_rel_rows, duck_columns, tol: float = 1e-9, ordered: bool = False):
    """Return a list of differences (empty when the results match)."""
    cols = spark_df.columns
    missing = [c for c in cols if c not in duck_columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    idx = [duck_columns.index(c) for c in cols]
    left = [tuple(_canon(v) for v in r) for r in spark_df.collect()]
    right = [tuple(_canon(r[i]) for i in idx) for r in duck_rel_rows]
    if len(left) != len(right):
        return [f"row count {len(left)} != {len(right)}"]
    if not ordered:
        left.sort(key=_sort_key)
        right.sort(key=_sort_key)
    diffs = []
    for a, b in zip(left, right):
        for c, x, y in zip(cols, a, b):
            if not _close(x, y, tol):
                diffs.append(f"{c}: {x!r} != {y!r} in {a}")
                break
        if len(diffs) > 5:
            break
    return diffs


def compare_with_sql(spark_df, con, sql: str, tol: float = 1e-9, ordered: bool = False):
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    rows = rel.fetchall()
    return compare_rows(spark_df, rows, columns, tol, ordered)
