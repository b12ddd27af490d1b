"""Comparison of a Spark result with a DuckDB result as multisets of rows.

Lists become tuples, decimals become floats, and floats are compared with a
small relative tolerance after both sides are sorted the same way.
"""

from __future__ import annotations

import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            if math.isnan(v):
                out.append((2, "nan"))
            elif math.isinf(v):
                out.append((2, repr(v)))
            else:
                out.append((1, f"{v:.6e}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((3, repr(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def diff(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Differences between the two results; empty when they agree."""
    a, b = normalize(spark_rows), normalize(duck_rows)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs duckdb {len(b)}")
    for x, y in zip(a, b):
        if not _close(x, y):
            problems.append(f"spark {x!r} != duckdb {y!r}")
            if len(problems) >= limit:
                break
    return problems
