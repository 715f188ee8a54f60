"""Ranking metrics and calibration summaries computed as distributed jobs.

``exact_auc`` is the Mann-Whitney statistic: rows are ranked exactly by score with the
range-partitioned rank operator, each tie group gets the mean rank of its members, and the rank
sum of the positives gives the AUC with ties counting one half. ``approx_auc`` trades exactness
for one pass: scores are bucketed at approximate quantiles and the AUC is computed from bucket
counts, pairs inside a bucket counting one half.
"""

from __future__ import annotations

import functools
import json
import operator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.operators.ranking import exact_positions


def exact_auc(df: DataFrame, group_cols: list[str], score: str, label: str, tie: str) -> DataFrame:
    """Per group: ``rows``, ``positives`` and the exact AUC of ``score`` against a 0/1 ``label``.

    Rows with a NULL score are ignored. The AUC is NULL when either class is absent; a group
    without any score has 0 ``rows``.
    """
    rows = df.where(F.col(score).isNotNull()).select(*group_cols, score, label, tie)
    ranked = exact_positions(rows, group_cols, [F.col(score).asc(), F.col(tie).asc()], name="_au_pos")
    per_value = ranked.groupBy(*group_cols, score).agg(
        F.min("_au_pos").alias("_less"), F.count(F.lit(1)).alias("_cnt"),
        F.sum(F.col(label).cast("long")).alias("_pos"))
    mean_rank = F.col("_less") + (F.col("_cnt") + 1) / 2.0
    per_group = per_value.groupBy(*group_cols).agg(
        F.sum(F.col("_cnt")).alias("rows"), F.sum("_pos").alias("positives"),
        F.sum(F.col("_pos") * mean_rank).alias("_rank_sum"))
    p, n = F.col("positives").cast("double"), (F.col("rows") - F.col("positives")).cast("double")
    auc = F.when((p > 0) & (n > 0), (F.col("_rank_sum") - p * (p + 1) / 2.0) / (p * n))
    scored = per_group.select(*group_cols, "rows", "positives", auc.alias("auc"))
    if not group_cols:
        return scored
    groups = df.select(*[F.col(c).alias(f"_group_{c}") for c in group_cols]).distinct()
    same = functools.reduce(operator.and_, (F.col(f"_group_{c}").eqNullSafe(F.col(c)) for c in group_cols))
    return groups.join(scored, same, "left").select(
        *[F.col(f"_group_{c}").alias(c) for c in group_cols], F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"), "auc")


def approx_auc(df: DataFrame, group_cols: list[str], score: str, label: str, buckets: int = 2000,
               accuracy: int = 20000) -> DataFrame:
    """Per group: exact ``rows`` and ``positives`` and an AUC from ``buckets`` quantile buckets.

    Bucket bounds are approximate quantiles per group (one small array per group); a row's bucket
    is the number of bounds below its score, found by binary search inside a Pandas UDF. Pairs in
    one bucket count one half, so the error is at most half the largest share of non-tied rows in
    a bucket (about ``1 / buckets``).
    """
    rows = df.where(F.col(score).isNotNull()).select(*group_cols, score, label)
    probs = [i / buckets for i in range(1, buckets)]
    bounds_rows = rows.groupBy(*group_cols).agg(
        F.percentile_approx(score, probs, accuracy).alias("_bounds")).collect()
    bounds = {tuple(r[c] for c in group_cols): np.unique(np.asarray(r["_bounds"], dtype="float64"))
              for r in bounds_rows}
    group_key = F.to_json(F.array(*[F.col(c).cast("string") for c in group_cols])) if group_cols else F.lit("[]")
    by_json = {json.dumps([None if v is None else str(v) for v in k], separators=(",", ":")): b
               for k, b in bounds.items()}

    @F.pandas_udf("long")
    def bucket_of(keys: pd.Series, values: pd.Series) -> pd.Series:
        out = np.zeros(len(values), dtype="int64")
        for k in keys.unique():
            mask = (keys == k).to_numpy()
            out[mask] = np.searchsorted(by_json[k], values[mask].to_numpy(), side="left")
        return pd.Series(out)

    bucketed = rows.withColumn("_bk", bucket_of(group_key, F.col(score).cast("double")))
    counts = bucketed.groupBy(*group_cols, "_bk").agg(
        F.count(F.lit(1)).alias("_cnt"), F.sum(F.col(label).cast("long")).alias("_pos"))
    # Buckets per group are bounded by ``buckets``: small enough to finish on the driver.
    table = counts.collect()
    acc: dict = {tuple(r): [] for r in df.select(*group_cols).distinct().collect()} if group_cols else {}
    for r in table:
        acc.setdefault(tuple(r[c] for c in group_cols), []).append((r["_bk"], r["_cnt"], r["_pos"]))
    out_rows = []
    for k, items in acc.items():
        items.sort()
        total = sum(c for _, c, _ in items)
        pos_total = sum(p for _, _, p in items)
        neg_total = total - pos_total
        auc = None
        if pos_total > 0 and neg_total > 0:
            neg_before, s = 0, 0.0
            for _, c, p in items:
                neg = c - p
                s += p * (neg_before + neg / 2.0)
                neg_before += neg
            auc = s / (pos_total * neg_total)
        out_rows.append((*k, int(total), int(pos_total), auc))
    spark = df.sparkSession
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name in group_cols]
                       + ["rows bigint", "positives bigint", "auc double"])
    return spark.createDataFrame(out_rows, schema)


def log_loss(df: DataFrame, prediction: str, label: str, eps: float = 1e-7) -> DataFrame:
    """Mean binary cross-entropy of probabilities clipped to ``[eps, 1 - eps]``: one row."""
    p = F.least(F.greatest(F.col(prediction).cast("double"), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col(label).cast("double")
    term = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    rows = df.where(F.col(prediction).isNotNull() & F.col(label).isNotNull())
    return rows.agg(F.count(F.lit(1)).alias("rows"), F.avg(term).alias("log_loss"))


def histogram_bin(value: str, lower: float, upper: float, bins: int) -> F.Column:
    """1-based bin of ``value`` in equal-width bins over ``[lower, upper]``; the top edge joins the last.

    Bin ``b`` covers ``[lower + (b - 1) w, lower + b w)`` with the edges compared as doubles.
    NULL outside the range.
    """
    v = F.col(value).cast("double")
    span = upper - lower

    def edge(b):
        # Lower edge of bin b: an exact product divided once, so it equals (b - 1) / 100 for [0, 0.5].
        return F.lit(lower) + ((b - 1).cast("double") * F.lit(span)) / F.lit(float(bins))

    guess = F.floor((v - F.lit(lower)) * F.lit(float(bins)) / F.lit(span)).cast("int") + 1
    fixed = F.when(v >= edge(guess + 1), guess + 1).when(v < edge(guess), guess - 1).otherwise(guess)
    return F.when((v >= lower) & (v <= upper), F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)))
