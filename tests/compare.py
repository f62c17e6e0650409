"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if isinstance(v, float) else v) if not isinstance(v, float)
                 else (1, round(v, 6)) for v in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def same_rows(spark_df, duck_rel, columns=None) -> tuple[bool, str]:
    """True when both results hold the same rows (as multisets), doubles compared with tolerance."""
    cols = columns or spark_df.columns
    left = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    names = duck_rel.columns
    idx = [names.index(c) for c in cols]
    right = [tuple(_norm(r[i]) for i in idx) for r in duck_rel.fetchall()]
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs sql {len(right)}"
    left.sort(key=_key)
    right.sort(key=_key)
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"first differing row: spark {a} vs sql {b}"
    return True, ""
