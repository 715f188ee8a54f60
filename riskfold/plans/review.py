"""Reviews of the applicant and history features: which repeat each other, which a model needs, and their scaled form.

All three work on one stored table with the numeric applicant columns and the mean profiles of the history tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions.columns import sentinel_to_null
from riskfold.functions.normal import with_rank_gauss
from riskfold.operators.aggregate import unpivot
from riskfold.operators.boosting import BoostingConfig, bin_features, fit, tree_values
from riskfold.operators.metrics import exact_auc
from riskfold.operators.ranking import exact_positions
from riskfold.operators.sampling import seeded_hash, stratified_folds
from riskfold.plans.applicant import MATRIX_COLUMNS, write_matrix
from riskfold.plans.profiles import (bureau_mean_profile, card_mean_profile, installment_mean_profile, pos_mean_profile,
                                     previous_mean_profile)
from riskfold.session import job_folder
from riskfold.sources.tables import KEY, SPLIT, applicants, numeric_columns

LABEL = "TARGET"
#: Values whose relative spread is smaller count as one value.
SAME = 1e-9
#: Trees of a fixed number, so that no held-out label has a part in them.
IMPORTANCE = BoostingConfig(learning_rate=0.05, bins=64, max_rounds=120, patience=120, column_share=0.5, trees_per_pass=4, keep_best=False)


def review_table(spark: SparkSession, data_dir: str, path: str) -> tuple[DataFrame, list[str], list[str], list[str]]:
    """Stores the features of all applicants, and returns them with the names of applicant features, history features and flags."""
    table = applicants(spark, data_dir)
    own = numeric_columns(table, exclude=(KEY, LABEL))
    table = table.select(KEY, SPLIT, LABEL, *[(sentinel_to_null(c) if c == "DAYS_EMPLOYED" else F.col(c)).cast("double").alias(c) for c in own])
    history, flags = [], []
    for profile in (bureau_mean_profile, previous_mean_profile, pos_mean_profile, card_mean_profile, installment_mean_profile):
        block = profile(spark, data_dir).drop(SPLIT)
        flags += [c for c in block.columns if c.endswith("flag_missing")]
        history += [c for c in block.columns if c != KEY and c not in flags]
        table = table.join(block, KEY, "left")
    table = table.select(KEY, SPLIT, LABEL, *own, *[F.col(c).cast("double").alias(c) for c in history], *flags)
    return write_matrix(table, path), own, history, flags


_SUMS = ["n", "a", "b", "aa", "bb", "ab"]
_LIMITS = ["a_low", "a_high", "b_low", "b_high"]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([np.asarray(c.cast(pa.float64()).fill_null(np.nan)) for c in batch.columns], 1)


def pair_sums(table: DataFrame, columns: list[str]) -> DataFrame:
    """Sums, products and limits of every pair of columns over the rows that have both, as (i, j) with i < j.

    A task multiplies its rows as matrices and passes on one row per pair, so a single pass over the data serves all pairs.
    Values are centred and scaled first, which keeps the sums exact; the limits are of the values as they are.
    """
    moments = table.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)], *[F.stddev(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    centre = np.array([moments[f"m{i}"] or 0.0 for i in range(len(columns))])
    scale = np.array([moments[f"s{i}"] or 1.0 for i in range(len(columns))])
    first, second = np.triu_indices(len(columns), 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(columns)
        n, one, two, both = (np.zeros((size, size)) for _ in range(4))
        low, high = np.full((size, size), np.inf), np.full((size, size), -np.inf)  # of the row's column, where the other column is known
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _matrix(batch)
            known = ~np.isnan(values)
            x = np.where(known, (values - centre) / scale, 0.0)
            mask = known.astype(float)
            n, one, two, both = n + mask.T @ mask, one + x.T @ mask, two + (x * x).T @ mask, both + x.T @ x
            patterns, which = np.unique(known, axis=1, return_inverse=True)  # many columns have the same gaps
            for p, rows in enumerate(patterns.T):
                if rows.any():
                    part = values[rows]
                    least, most = (f(np.where(np.isnan(part), e, part), axis=0) for f, e in ((np.min, np.inf), (np.max, -np.inf)))
                    same = np.flatnonzero(which.ravel() == p)
                    low[:, same] = np.minimum(low[:, same], least[:, None])
                    high[:, same] = np.maximum(high[:, same], most[:, None])
        found = [n[first, second], one[first, second], one[second, first], two[first, second], two[second, first], both[first, second],
                 low[first, second], high[first, second], low[second, first], high[second, first]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (first, second, *found)], ["i", "j", *_SUMS, *_LIMITS])

    schema = "i long, j long, " + ", ".join(f"{c} double" for c in _SUMS + _LIMITS)
    limits = [F.min(c).alias(c) if c.endswith("low") else F.max(c).alias(c) for c in _LIMITS]
    return table.select(*columns).mapInArrow(add, schema).groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in _SUMS], *limits)


def correlations(table: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every pair of columns over the rows that have both; NULL where one of them is constant there."""
    columns = sorted(columns)
    names = F.array(*[F.lit(c) for c in columns])
    varies = [F.col(f"{c}_high") - F.col(f"{c}_low") > SAME * F.greatest(F.abs(f"{c}_high"), F.abs(f"{c}_low")) for c in "ab"]
    spread = F.sqrt((F.expr("n * aa - a * a")) * F.expr("n * bb - b * b"))
    value = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.expr("n * ab - a * b"), spread)))
    return pair_sums(table, columns).select(names[F.col("i").cast("int")].alias("feature_a"), names[F.col("j").cast("int")].alias("feature_b"),
                                            F.col("n").cast("long").alias("rows"), F.when((F.col("n") >= 2) & varies[0] & varies[1], value).alias("correlation"))


def redundant_feature_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Linear correlation of every pair of numeric applicant and history features over all applicants."""
    table, own, history, _ = review_table(spark, data_dir, job_folder(spark, "feature_pairs", out_dir))
    return correlations(table, own + history)


def scale_features(table: DataFrame, columns: list[str]) -> DataFrame:
    """Long table of every applicant and column: whether the value is missing, the value with gaps filled by the mean, and that scaled by rank."""
    cells = unpivot(table, [KEY, SPLIT], columns, value_type="double")
    means = F.broadcast(cells.groupBy("column_name").agg(F.avg("value").alias("mean")))  # one row per column
    filled = cells.join(means, "column_name").select(KEY, SPLIT, "column_name", F.col("value").isNull().cast("int").alias("missing"),
                                                     F.coalesce("value", "mean").alias("imputed"))
    ranked = exact_positions(filled, ["column_name"], [F.asc_nulls_last("imputed"), F.asc(KEY), F.asc(SPLIT)], name="rank", size_name="of")
    known = ranked.withColumn("rank", F.when(F.col("imputed").isNotNull(), F.col("rank")))
    return with_rank_gauss(known, "rank", "of", "value").select(KEY, SPLIT, "column_name", "missing", "imputed", "value")


def scale_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Neural-model input from the whole feature table, history included, fitted over both splits.

    The folder ``matrix`` gets one row per applicant: every scaled feature, missing flags of the applicant features, and the history
    tables' own flags as they are. A flag with a gap fails the job. The scaled cells are returned with what they were made from.
    """
    root = job_folder(spark, "scaled_features", out_dir)
    table, _, history, flags = review_table(spark, data_dir, f"{root}/features")
    columns = MATRIX_COLUMNS + history
    cells = write_matrix(scale_features(table, columns), f"{root}/cells")
    wide = cells.groupBy(KEY, SPLIT).agg(F.map_from_entries(F.collect_list(F.struct("column_name", F.struct("value", "missing")))).alias("of"))
    wide = wide.select(KEY, SPLIT, *[F.col("of")[c]["value"].alias(c) for c in columns], *[F.col("of")[c]["missing"].alias(f"flag_missing_{c}") for c in MATRIX_COLUMNS])
    matrix = write_matrix(wide.join(table.select(KEY, SPLIT, LABEL, *flags), [KEY, SPLIT]), f"{root}/matrix")
    all_flags = [*flags, *[f"flag_missing_{c}" for c in MATRIX_COLUMNS]]
    gaps = matrix.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in all_flags]).first().asDict()
    if any(gaps.values()):
        raise ValueError(f"missing values in flag columns: {[c for c, n in gaps.items() if n]}")
    return cells


def with_lent_features(rows: DataFrame) -> DataFrame:
    """Every row with ``lent``, the features of the row of its fold that it is paired with."""
    takes, gives = (exact_positions(rows.select("fold", F.col("key").alias(name), seeded_hash(seed, "key").alias("order")), ["fold"], ["order", name], name="place").drop("order")
                    for seed, name in ((1, "key"), (2, "donor")))
    lent = rows.select(F.col("key").alias("donor"), F.col("features").alias("lent"))
    # Spark takes an array for a single value: without the hints it would broadcast the features of all rows.
    pairs = takes.join(gives, ["fold", "place"]).select("key", "donor").hint("merge")
    return rows.join(pairs, "key").join(lent.hint("merge"), "donor").select("features", "lent", "fold", "key", "label")


def shuffled_aucs(rows: DataFrame, names: list[str], folds: int, boosting: BoostingConfig) -> DataFrame:
    """Held-out AUC of cross-validated trees, and the same after one feature's values changed places within each fold.

    ``rows`` has ``key``, ``label``, ``fold`` and ``features``. Every row is paired with one other row of its fold, which lends it
    one feature at a time. Only trees that use the feature are scored again.
    """
    rows = rows.checkpoint()
    forest = fit(rows.withColumn("folds", F.array("fold")), [(0, k) for k in range(folds)], boosting)
    paired = with_lent_features(rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, other, fold = bin_features(batch.column(0), forest.edges), bin_features(batch.column(1), forest.edges), np.asarray(batch.column(2))
            scores = np.zeros((batch.num_rows, len(names) + 1))  # the last column is the score as it is
            for k in np.unique(fold):
                own = np.flatnonzero(fold == k)
                scores[own] = forest.base[k]
                for tree in zip(*forest.trees[k]):
                    value = tree_values(codes[own], *tree)
                    scores[own] += value[:, None]
                    for f in np.unique(tree[0]):
                        changed = codes[own]
                        changed[:, f] = other[own, f]
                        scores[own, f] += tree_values(changed, *tree) - value
            column = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * scores.shape[1], pa.int32()), pa.array(np.round(scores.ravel(), 9)))
            yield pa.RecordBatch.from_arrays([batch.column(3), batch.column(4), column], ["key", "label", "scores"])

    scored = paired.mapInArrow(score, f"key {rows.schema['key'].dataType.simpleString()}, label int, scores array<double>")
    aucs = exact_auc(scored.select("key", "label", F.posexplode("scores").alias("feature", "score")), ["feature"], "score", "label", "key").checkpoint()
    whole = aucs.where(F.col("feature") == len(names)).first()
    labels = F.array(*[F.lit(n) for n in names])
    auc = F.lit(whole["auc"] if whole else None).cast("double")
    return aucs.where(F.col("feature") < len(names)).select(labels[F.col("feature")].alias("feature"), auc.alias("auc"), F.col("auc").alias("shuffled_auc"), (auc - F.col("auc")).alias("importance"))


def feature_importance(spark: SparkSession, data_dir: str, out_dir: str | None = None, folds: int = 10, boosting: BoostingConfig = IMPORTANCE) -> DataFrame:
    """How much every applicant and history feature adds to the held-out AUC of boosted trees trained on all of them."""
    table, own, history, _ = review_table(spark, data_dir, job_folder(spark, "feature_importance", out_dir))
    names = own + history
    train = table.where(F.col(SPLIT) == "train").select(F.col(KEY).alias("key"), F.col(LABEL).cast("int").alias("label"), F.array(*names).alias("features"))
    return shuffled_aucs(stratified_folds(train, "key", "label", k=folds), names, folds, boosting)
