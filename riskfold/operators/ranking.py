"""Exact global ranks without putting a whole column in one task.

A window such as ``row_number().over(Window.orderBy(v))`` runs in a single task, so it cannot rank
a column of billions of rows. ``exact_positions`` instead

1. range-partitions the rows by (group, order keys) so every task holds a contiguous slice of the
   global order (a large block of tied values is split because the order keys end in a unique
   tie-breaker),
2. sorts each slice and numbers its rows with ``monotonically_increasing_id`` (partition id in the
   high bits, row index in the low bits), and checkpoints that once, because range bounds are
   sampled and would differ between two evaluations,
3. counts rows per (slice, group) - a table of at most ``partitions + groups`` rows - and turns the
   counts into per-slice offsets,
4. adds each row's offset to its index inside the slice.

Only step 1 shuffles the data; the offsets are counted and broadcast unless there are very many groups.
The number of slices is ``spark.sql.shuffle.partitions`` unless a caller gives one.

``approximate_positions`` does without that shuffle where ranks may be off by a thousandth of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.session import ensure_checkpoint_dir

_PID, _MONO, _N, _FIRST, _BEFORE, _TOTAL = "_rk_pid", "_rk_mono", "_rk_n", "_rk_first", "_rk_before", "_rk_total"

# Offset rows (a few numbers each) that are broadcast at most; more are joined by a shuffle.
BROADCAST_ROWS = 200_000


def _as_sort(c) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def exact_positions(df: DataFrame, partition_by: list[str], order_by: list, name: str = "pos",
                    size_name: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add the zero-based position of each row within its ``partition_by`` group in ``order_by`` order.

    ``order_by`` holds column names or sort expressions (``F.col('v').asc_nulls_last()``) and should
    end with a unique tie-breaker so positions are deterministic. ``size_name`` optionally adds the
    number of rows of the row's group. NULL group values form their own group.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sort_exprs = [F.col(c).asc_nulls_last() for c in partition_by] + [_as_sort(c) for c in order_by]
    slices = [num_partitions] if num_partitions else []
    ranged = (df.repartitionByRange(*slices, *sort_exprs)
              .sortWithinPartitions(*sort_exprs)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_MONO, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    stats = ranged.groupBy(_PID, *partition_by).agg(F.count(F.lit(1)).alias(_N), F.min(_MONO).alias(_FIRST))
    by_group = Window.partitionBy(*partition_by) if partition_by else Window.partitionBy()
    stats = stats.withColumn(
        _BEFORE,
        F.coalesce(F.sum(_N).over(by_group.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    renamed = {c: f"_rk_g{i}" for i, c in enumerate(partition_by)}
    keep = [F.col(_PID).alias("_rk_spid"), F.col(_FIRST), F.col(_BEFORE)]
    keep += [F.col(c).alias(renamed[c]) for c in partition_by]
    if size_name:
        stats = stats.withColumn(_TOTAL, F.sum(_N).over(by_group))
        keep.append(F.col(_TOTAL))
    stats = stats.select(*keep)
    if partition_by:
        stats = stats.checkpoint(eager=True)
    # At most one row per (slice, group): never larger than the number of slices plus groups.
    if not partition_by or stats.count() <= BROADCAST_ROWS:
        stats = F.broadcast(stats)
    cond = [F.col(_PID) == F.col("_rk_spid")] + [F.col(c).eqNullSafe(F.col(renamed[c])) for c in partition_by]
    joined = ranged.join(stats, cond, "inner")
    out_cols = [F.col(c) for c in df.columns]
    out_cols.append((F.col(_BEFORE) + (F.col(_MONO) - F.col(_FIRST))).alias(name))
    if size_name:
        out_cols.append(F.col(_TOTAL).alias(size_name))
    return joined.select(*out_cols)


def global_rank_long(long_df: DataFrame, key: str, group: str, value: str, name: str = "rank",
                     size_name: str | None = None, nulls_last: bool = True) -> DataFrame:
    """Zero-based rank of ``value`` within ``group`` of a long table, ties broken by ascending ``key``."""
    order = [F.col(value).asc_nulls_last() if nulls_last else F.col(value).asc_nulls_first(), F.col(key).asc()]
    return exact_positions(long_df, [group], order, name=name, size_name=size_name)


def exact_median(df: DataFrame, group_cols: list[str], value: str, tie: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an even count).

    Rows with NULL ``value`` are ignored; groups without values are absent from the result.
    Uses ranks rather than collecting a group's values, so a group holding a third of all rows
    is spread over many tasks.
    """
    vals = df.where(F.col(value).isNotNull()).select(*group_cols, value, tie)
    ranked = exact_positions(vals, group_cols, [F.col(value).asc(), F.col(tie).asc()], name="_md_pos",
                             size_name="_md_n")
    lo = F.floor((F.col("_md_n") - 1) / 2)
    hi = F.floor(F.col("_md_n") / 2)
    middle = ranked.where((F.col("_md_pos") == lo) | (F.col("_md_pos") == hi))
    return middle.groupBy(*group_cols).agg(F.avg(F.col(value).cast("double")).alias(name))


#: Cut points of each column, and ranges of the key, that approximate ranks are counted between.
CUTS, KEY_RANGES = 4000, 1000


def approximate_positions(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Long table of ``key, column_name, rank, size``: about the position of each value in its column, without sorting.

    Positions are zero-based, with ties in the order of the numeric ``key``, and at most 0.001 of ``size``
    (the table's rows) from the exact ones. Equal positions are possible, but a larger value never has a smaller one.
    NULL values have no rank.

    A first pass takes quantiles of the columns and the key from mergeable sketches. A second counts the rows
    at and between them. Values that many rows share are split by ranges of the key. The middle of a count is the rank of all its rows.
    """
    spark = df.sparkSession
    rows = df.select(F.col(key), *[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(columns)])
    names = rows.columns[1:]

    def quantiles(column: str, n: int) -> Column:
        return F.percentile_approx(column, [i / n for i in range(n + 1)], 100_000).alias(column)

    sketched = rows.agg(F.count(F.lit(1)).alias("_n"), quantiles(key, KEY_RANGES), *[quantiles(c, CUTS) for c in names]).first()
    ranges = np.unique(sketched[key] or [])
    cuts, often = [], []
    for name in names:
        values, times = np.unique(np.array(sketched[name] or [], float), return_counts=True)
        cuts.append(values)
        often.append(times > 3)  # held by about a thousandth of the rows or more
    shared = spark.sparkContext.broadcast((ranges, cuts, often))

    def cells(batch: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each column, the rows with a value and the number of the cell that each falls in, in rising order."""
        ranges, cuts, often = shared.value
        part = np.searchsorted(ranges, batch.iloc[:, 0].to_numpy())
        for i, (points, split) in enumerate(zip(cuts, often)):
            values = batch.iloc[:, i + 1].to_numpy(float)
            known = np.flatnonzero(~np.isnan(values))
            if len(known):
                at = np.searchsorted(points, values[known])
                inside = np.minimum(at, len(points) - 1)
                equal = points[inside] == values[known]
                yield i, known, (2 * at + equal) * (len(ranges) + 1) + np.where(equal & split[inside], part[known], 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, _, cell in cells(batch):
                found, n = np.unique(cell, return_counts=True)
                yield pd.DataFrame({"column": i, "cell": found, "n": n})

    # The cells are bounded by the cut points and key ranges, whatever the number of rows.
    counted = rows.mapInPandas(count, "column int, cell long, n long").groupBy("column", "cell").agg(F.sum("n").alias("n")).toPandas().sort_values(["column", "cell"])
    middles = {}
    for i, own in counted.groupby("column"):
        n = own["n"].to_numpy()
        middles[i] = own["cell"].to_numpy(), np.cumsum(n) - (n + 1) / 2
    table = spark.sparkContext.broadcast(middles)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ranks = np.full((len(columns), len(batch)), np.nan)
            for i, known, cell in cells(batch):
                found, middle = table.value[i]
                ranks[i, known] = middle[np.searchsorted(found, cell)]
            for name, own in zip(columns, ranks):
                yield pd.DataFrame({key: batch.iloc[:, 0], "column_name": name, "rank": own})

    kind = rows.schema[key].dataType.simpleString()
    placed = rows.mapInPandas(place, f"`{key}` {kind}, column_name string, rank double")
    return placed.select(key, "column_name", F.nanvl("rank", F.lit(None).cast("double")).alias("rank"), F.lit(sketched["_n"]).cast("long").alias("size"))
