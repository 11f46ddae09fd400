"""Comparison of a Spark result with expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb

TABLES = ("book_lines", "log_lines", "friend_lines", "incident_lines", "link_lines", "matrix_lines", "draws")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with every Parquet table of the folder as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(value):
    """A hashable, order-free form of a value for set comparison."""
    if value is None:
        return None
    if isinstance(value, dict):
        return tuple(normal(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normal(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple(round(v, 6) if isinstance(v, float) else (repr(v) if v is not None else "") for v in row)


def same_rows(spark_rows, sql_rows, rel: float = 1e-9) -> tuple[bool, str]:
    """Whether two row collections are equal as multisets, doubles within ``rel``."""
    left = sorted((normal(tuple(r)) for r in spark_rows), key=_key)
    right = sorted((normal(tuple(r)) for r in sql_rows), key=_key)
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        if not _close(a, b, rel):
            return False, f"first difference: {a!r} vs {b!r}"
    return True, "same"
