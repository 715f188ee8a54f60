"""Seeded, partitioning-independent sampling: stratified folds, epoch batches and swap noise.

Randomness comes from hashing ``(seed, key)``, never from ``rand()``, whose stream depends on how
rows happen to be partitioned; so the same seed gives the same folds, batches and noise however
the data is laid out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.operators.ranking import exact_positions

_MASK53 = (1 << 53) - 1


def seeded_hash(seed, *cols) -> Column:
    """A 64-bit hash of the seed and the given columns."""
    seed_col = seed if isinstance(seed, Column) else F.lit(seed)
    return F.xxhash64(seed_col, *[F.col(c) if isinstance(c, str) else c for c in cols])


def seeded_uniform(seed, *cols) -> Column:
    """A uniform number in [0, 1) derived from the seed and the given columns."""
    return seeded_hash(seed, *cols).bitwiseAND(F.lit(_MASK53)).cast("double") / F.lit(float(1 << 53))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 10, seed=1, fold_col: str = "fold",
                     by: list[str] | None = None) -> DataFrame:
    """Assign each row to one of ``k`` folds so that every label value is spread evenly.

    Within each label value (and each ``by`` group, for example a run), rows are put in a seeded
    random order by an exact global rank and dealt out round-robin, so per label the fold sizes
    differ by at most one. ``seed`` may be a column (one seed per ``by`` group).
    """
    groups = list(by or []) + [label]
    hashed = df.withColumn("_sf_h", seeded_hash(seed, key))
    ranked = exact_positions(hashed, groups, [F.col("_sf_h").asc(), F.col(key).asc()], name="_sf_pos")
    return ranked.withColumn(fold_col, (F.col("_sf_pos") % k).cast("int")).drop("_sf_h", "_sf_pos")


def epoch_batches(df: DataFrame, key: str, seed, batch_size: int = 128, batch_col: str = "batch") -> DataFrame:
    """Seeded permutation of the rows cut into full batches; the last ``N mod batch_size`` are dropped."""
    hashed = df.withColumn("_eb_h", seeded_hash(seed, key))
    ranked = exact_positions(hashed, [], [F.col("_eb_h").asc(), F.col(key).asc()], name="_eb_pos",
                             size_name="_eb_n")
    full = F.floor(F.col("_eb_n") / batch_size) * batch_size
    return (ranked.where(F.col("_eb_pos") < full)
            .withColumn(batch_col, F.floor(F.col("_eb_pos") / batch_size).cast("bigint"))
            .drop("_eb_h", "_eb_pos", "_eb_n"))


def swap_noise_long(df: DataFrame, key: str, columns: list[str], p: float, seed) -> DataFrame:
    """Swap noise on a matrix, as a long table ``(key, column_name, original, value, swapped)``.

    Each cell is swapped with probability ``p``; a swapped cell takes the same column's value of
    a uniformly drawn row (with replacement, itself included). Rows are numbered 0..N-1 once by an
    exact rank, the donor number is drawn from a hash of ``(seed, key, column)``, and the donor
    value is fetched by an equi-join on ``(column, number)``: a shuffle join, never a broadcast of
    the matrix. Only swapped cells are joined, as the others have no donor and would all meet in one task.
    """
    numbered = exact_positions(df.select(key, *columns), [], [F.col(key).asc()], name="_sn_pos",
                               size_name="_sn_n")
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("original"))
                      for c in columns])
    cells = numbered.select(key, "_sn_pos", "_sn_n", F.explode(items).alias("_i")).select(
        key, "_sn_pos", "_sn_n", F.col("_i.column_name").alias("column_name"), F.col("_i.original").alias("original"))
    seed_col = F.lit(str(seed))
    cells = (cells.withColumn("swapped", seeded_uniform(F.concat(seed_col, F.lit(":mask")), key, "column_name") < p)
             .withColumn("_sn_donor",
                         F.when(F.col("swapped"),
                                F.floor(seeded_uniform(F.concat(seed_col, F.lit(":donor")), key, "column_name")
                                        * F.col("_sn_n")).cast("bigint"))))
    donors = cells.select(F.col("column_name").alias("_d_col"), F.col("_sn_pos").alias("_d_pos"),
                          F.col("original").alias("_d_value"))
    # Spark takes the exploded cells for as small as the matrix, so the kind of join is given.
    taken = cells.where("swapped").join(donors.hint("merge"), (F.col("column_name") == F.col("_d_col")) & (F.col("_sn_donor") == F.col("_d_pos")), "left")
    kept = cells.where(~F.col("swapped")).withColumn("_d_value", F.col("original"))
    names = [key, "column_name", "original", F.col("_d_value").alias("value"), "swapped"]
    return taken.select(*names).unionByName(kept.select(*names))


def noise_rate(epoch: int, begin: float = 0.6, end: float = 0.1, reduce_from: int = 200,
               reduce_until: int = 300) -> float:
    """Swap-noise rate of an epoch: ``begin`` until ``reduce_from``, then linearly down to ``end``."""
    if reduce_until <= reduce_from:
        raise ValueError("the noise must stop falling after it starts")
    span = reduce_until - reduce_from
    done = min(max(epoch - reduce_from + 1, 0), span)
    return begin - (begin - end) * done / span
