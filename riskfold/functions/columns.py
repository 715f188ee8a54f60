"""Column expressions shared by the recipes.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day value the raw tables use for "never" / "not employed".
DAY_SENTINEL = 365243

POS_INF = float("inf")
NEG_INF = float("-inf")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def divide(a, b) -> Column:
    """``a / b`` with the semantics of floating division in the feature recipes.

    A NULL operand gives NULL, ``x / 0`` gives +Infinity or -Infinity by the sign of ``x``, and
    ``0 / 0`` gives NULL (NaN is not used as a value anywhere in the library).
    """
    a, b = _c(a).cast("double"), _c(b).cast("double")
    return (F.when(b == 0, F.when(a > 0, F.lit(POS_INF)).when(a < 0, F.lit(NEG_INF)))
            .otherwise(F.try_divide(a, b)))


def sentinel_to_null(c, sentinel: float = DAY_SENTINEL) -> Column:
    """NULL where the column equals the sentinel; every other value, NULL included, unchanged."""
    return F.nullif(_c(c), F.lit(sentinel))


def clipped_positive(c) -> Column:
    """The value where it is above 0, else 0; NULL also becomes 0."""
    c = _c(c)
    return F.when(c > 0, c).otherwise(F.lit(0.0))


def nan_as_null(c) -> Column:
    """NULL where a floating result is NaN (for example a variance over an infinite value)."""
    return F.nanvl(_c(c), F.lit(None).cast("double"))


def row_mean(cols: list) -> Column:
    """Mean across columns of one row, skipping NULLs; NULL when all are NULL."""
    vals = [_c(c).cast("double") for c in cols]
    present = sum((F.when(v.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for v in vals), F.lit(0))
    total = sum((F.coalesce(v, F.lit(0.0)) for v in vals), F.lit(0.0))
    return F.when(present > 0, total / present)


def row_var(cols: list) -> Column:
    """Sample variance across columns of one row, skipping NULLs; NULL below two values."""
    vals = [_c(c).cast("double") for c in cols]
    present = sum((F.when(v.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for v in vals), F.lit(0))
    mean = row_mean(cols)
    sq = sum((F.coalesce((v - mean) * (v - mean), F.lit(0.0)) for v in vals), F.lit(0.0))
    return F.when(present >= 2, sq / (present - 1))


def row_std(cols: list) -> Column:
    return F.sqrt(row_var(cols))


def row_product(cols: list) -> Column:
    """Product across columns; NULL if any is NULL."""
    out = None
    for c in cols:
        out = _c(c).cast("double") if out is None else out * _c(c).cast("double")
    return out
