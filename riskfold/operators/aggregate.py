"""Aggregation building blocks: statistic specs, segments, unpivots and attaching blocks to parents.

Statistics follow the missing-value rules of the feature recipes:

* MIN, MAX, MEAN skip NULLs and are NULL when no value is left;
* SUM skips NULLs and is 0 when the group (or segment) has rows but no value;
* VAR is the sample variance, NULL below two values and NULL when a value is infinite;
* NUNIQUE counts distinct non-NULL values, SIZE counts rows.

Each recipe compiles its spec into one ``agg`` so a child table is scanned and shuffled once,
with map-side partial aggregation absorbing keys that own a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.functions.columns import nan_as_null

def stat(fn: str, column: str, segment: Column | None = None) -> Column:
    """One statistic of ``column``, optionally over the rows where ``segment`` holds."""
    fn = fn.upper()
    c = F.col(quoted(column))
    v = c if segment is None else F.when(segment, c)
    if fn == "MIN":
        return F.min(v)
    if fn == "MAX":
        return F.max(v)
    if fn == "MEAN":
        return nan_as_null(F.avg(v.cast("double")))
    if fn == "SUM":
        has_rows = F.lit(True) if segment is None else F.count_if(segment) > 0
        return F.when(has_rows, nan_as_null(F.coalesce(F.sum(v), F.lit(0.0))))
    if fn == "VAR":
        return nan_as_null(F.var_samp(v.cast("double")))
    if fn == "NUNIQUE":
        return F.count_distinct(v)
    if fn == "SIZE":
        return F.count(F.lit(1)) if segment is None else F.count_if(segment)
    if fn == "COUNT":
        return F.count(v)
    raise ValueError(f"unknown statistic {fn}")


def quoted(name: str) -> str:
    """A column name quoted for ``F.col``, so dots, spaces and colons in names are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def compile_spec(spec: dict[str, list[str]], prefix: str = "", segment: Column | None = None,
                 cast: str | None = "double") -> list[Column]:
    """``{column: [stat, ...]}`` to aliased aggregate columns named ``<prefix><column>_<STAT>``."""
    out = []
    for column, fns in spec.items():
        for fn in fns:
            expr = stat(fn, column, segment)
            if cast and fn.upper() not in ("NUNIQUE", "SIZE", "COUNT"):
                expr = expr.cast(cast)
            out.append(expr.alias(f"{prefix}{column}_{fn.upper()}"))
    return out


def unpivot(df: DataFrame, id_cols: list[str], value_cols: list[str], name_col: str = "column_name",
            value_col: str = "value", value_type: str | None = None) -> DataFrame:
    """Wide to long: one row per input row and listed column, keeping NULL values."""
    items = [F.struct(F.lit(c).alias(name_col),
                      (F.col(quoted(c)).cast(value_type) if value_type else F.col(quoted(c))).alias(value_col))
             for c in value_cols]
    return (df.select(*id_cols, F.explode(F.array(*items)).alias("_u"))
            .select(*id_cols, F.col(f"_u.{name_col}").alias(name_col), F.col(f"_u.{value_col}").alias(value_col)))


def attach(parent: DataFrame, block: DataFrame, key: str | list[str]) -> DataFrame:
    """Left-join a per-key block onto its parent; the parent's row count is unchanged.

    Blocks are aggregated to one row per key before the join, so the join never fans out; a name
    other than the key present on both sides is an error rather than a silent suffix.
    """
    keys = [key] if isinstance(key, str) else list(key)
    clash = (set(parent.columns) & set(block.columns)) - set(keys)
    if clash:
        raise ValueError(f"columns on both sides of the join: {sorted(clash)}")
    return parent.join(block, keys, "left")


def missing_flag(marker: str) -> Column:
    """1 where a left join found no block row (``marker`` NULL), else 0."""
    return F.when(F.col(marker).isNull(), F.lit(1)).otherwise(F.lit(0))


def attach_group_count(df: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """Put on every row the number of non-NULL ``column`` values of its ``key`` group.

    The counts are aggregated (partial aggregation first) and joined back by key instead of a
    window over the key, which would put every row of a large group in one task; the join of a
    large group is split by adaptive execution's skew handling. Inside a per-key rollup the
    count of the group is simply ``count(column)``.
    """
    counts = df.groupBy(key).agg(F.count(quoted(column)).alias(name))
    return df.join(counts, key, "left")
