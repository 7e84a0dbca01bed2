"""Order-insensitive comparison of result rows, tolerant of float rounding.

Used to check a Spark result against the same question stated in SQL and run
by DuckDB over the same Parquet tables.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Sequence


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in (_norm(v) for v in row))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, _dt.datetime) and isinstance(b, _dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def diff_rows(left: Sequence[Sequence], right: Sequence[Sequence], rel: float = 1e-9,
              abs_: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two row lists, compared as multisets; empty when equal."""
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    a = sorted((tuple(r) for r in left), key=_key)
    b = sorted((tuple(r) for r in right), key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(u, v, rel, abs_) for u, v in zip(x, y)):
            problems.append(f"{x} != {y}")
            if len(problems) >= limit:
                break
    return problems
