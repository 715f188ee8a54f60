"""Comparing a Spark result with rows from another engine, up to float rounding."""

from __future__ import annotations

import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 9) if isinstance(x, float) else x)) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns: list[str], rel: float = 1e-9) -> None:
    """Rows equal as multisets, floats compared with a relative tolerance."""
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} != {len(expected)}"
    a_sorted = sorted(actual, key=_key)
    e_sorted = sorted(expected, key=_key)
    for ra, re_ in zip(a_sorted, e_sorted):
        for name, x, y in zip(columns, ra, re_):
            assert _close(x, y, rel), f"{name}: {x!r} != {y!r} in {ra} vs {re_}"
