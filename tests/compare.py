"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("debt_wide", "country_meta", "series_meta")


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, Decimal):
        return ("n", float(value))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, (int, float)):
        if isinstance(value, float) and math.isnan(value):
            return ("nan",)
        return ("n", float(value))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    return ("s", str(value))


def _close(a, b) -> bool:
    if a == b:
        return True
    if a is None or b is None:
        return False
    if a[0] == "n" and b[0] == "n":
        x, y = a[1], b[1]
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l" and len(a[1]) == len(b[1]):
        return all(_close(x, y) for x, y in zip(a[1], b[1]))
    return False


def _key(row):
    return tuple((v is None, "" if v is None else (round(v[1], 6) if v[0] == "n" else str(v))) for v in row)


def rows_match(spark_rows, duck_rows) -> tuple[bool, str]:
    """Multiset equality with a relative tolerance on numbers."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(left) != len(right):
        return False, f"row count {len(left)} != {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"row {i}: {a} != {b}"
    return True, ""


def compare(df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    spark_rows = [tuple(r) for r in df.collect()]
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    duck_rows = result.fetchall()
    if names != list(df.columns):
        return False, f"columns {list(df.columns)} != {names}"
    return rows_match(spark_rows, duck_rows)
