"""Helpers to compare job results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every landing table as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}") if v != 0 else 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return norm(v.item())
    return v


def _key(t):
    return tuple((x is None, type(x).__name__, repr(x)) for x in t)


def as_bag(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)


def close(a, b, tol: float = 1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, duck_rows, limit: int = 5) -> list:
    """Differences between two bags, as a short list (empty when equal)."""
    a, b = as_bag(spark_rows), as_bag(duck_rows)
    if len(a) != len(b):
        sa, sb = set(a), set(b)
        return [("count", len(a), len(b)), ("only spark", list(sa - sb)[:limit]), ("only duck", list(sb - sa)[:limit])]
    out = [(x, y) for x, y in zip(a, b) if not close(x, y)]
    return out[:limit]
