"""Prediction tables: outside-model scores, metrics, blends, histograms, store and submissions.

Predictions are kept long, ``(SK_ID_CURR, split, model, run, prediction)``, so averaging runs,
blending models and scoring are aggregations keyed by applicant rather than wide pivots.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.functions.columns import row_mean
from riskfold.operators.metrics import approx_auc, exact_auc, histogram_bin, log_loss as log_loss_of
from riskfold.operators.ranking import exact_positions
from riskfold.session import ensure_checkpoint_dir, job_folder
from riskfold.sources.store import read_predictions, read_submission, write_predictions, write_submission
from riskfold.sources.tables import KEY, SPLIT, applicants, numeric_columns, read_table

log = logging.getLogger(__name__)

PRED = "lightGBM_prediction"
EXT_SCORES = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]

# Starting blend weights of the three model families: net, trees, trees on activations.
START_WEIGHTS = (0.1, 1.0, 0.1)
BLEND_MODELS = ("net", "trees", "activations")


def outside_scores(preds: DataFrame) -> DataFrame:
    """Per applicant: mean non-NULL outside prediction over its rows, exact copies counted once.

    ``folds`` is the number of folds with a non-NULL prediction. One applicant and fold carrying
    two different predictions fails the job.
    """
    distinct = preds.select(KEY, "fold_id", PRED).dropDuplicates()
    per_fold = distinct.groupBy(KEY, "fold_id").agg(
        F.count_distinct(PRED).alias("_nd"), F.avg(PRED).alias("_p"))
    per_key = per_fold.groupBy(KEY).agg(
        F.max("_nd").alias("_max_nd"), F.avg("_p").alias("_pred"), F.count("_p").alias("_folds"))
    clash = F.raise_error(F.concat(F.lit("two different predictions for one applicant and fold: "),
                                   F.col(KEY).cast("string")))
    return per_key.select(KEY, F.when(F.col("_max_nd") > 1, clash).otherwise(F.col("_pred")).cast("double")
                          .alias("prediction"), F.col("_folds").cast("int").alias("folds"))


def _outside(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return outside_scores(read_table(spark, data_dir, table, [KEY, "fold_id", PRED]))


def pivot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean outside prediction per applicant and split ('valid' or 'test'), with its fold count."""
    valid = _outside(spark, data_dir, "outside_preds_valid").withColumn(SPLIT, F.lit("valid"))
    test = _outside(spark, data_dir, "outside_preds_test").withColumn(SPLIT, F.lit("test"))
    return valid.unionByName(test).select(KEY, SPLIT, "prediction", "folds")


def outside_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every sample-submission id with the outside model's fold-averaged test prediction.

    Writes the gzip CSV (header ``SK_ID_CURR,TARGET``) and returns the written rows.
    """
    ids = read_table(spark, data_dir, "sample_submission", [KEY])
    scores = _outside(spark, data_dir, "outside_preds_test").select(KEY, F.col("prediction").alias("TARGET"))
    path = job_folder(spark, "outside_submission", out_dir)
    write_submission(ids.join(scores, KEY, "left"), path)
    return read_submission(spark, path)


def own_stand_in_score(df: DataFrame) -> F.Column:
    """Stand-in own score: mean of the present values among ``1 - EXT_SOURCE_i``."""
    return row_mean([F.lit(1.0) - F.col(c) for c in EXT_SCORES])


def blend_with_outside(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Average the own score and the outside score one to one per applicant; submit the test part."""
    apps = applicants(spark, data_dir, columns=EXT_SCORES, with_target=False)
    own = apps.select(KEY, SPLIT, own_stand_in_score(apps).alias("own_score"))
    outside = (_outside(spark, data_dir, "outside_preds_valid").withColumn(SPLIT, F.lit("train"))
               .unionByName(_outside(spark, data_dir, "outside_preds_test").withColumn(SPLIT, F.lit("test")))
               .select(KEY, SPLIT, F.col("prediction").alias("outside_score")))
    out = own.join(outside, [KEY, SPLIT], "left").withColumn(
        "blended", (F.col("own_score") + F.col("outside_score")) / 2.0)
    ids = read_table(spark, data_dir, "sample_submission", [KEY])
    test_scores = out.where(F.col(SPLIT) == "test").select(KEY, F.col("blended").alias("TARGET"))
    write_submission(ids.join(test_scores, KEY, "left"), job_folder(spark, "blend_submission", out_dir))
    return out.select(KEY, SPLIT, "own_score", "outside_score", "blended")


def stand_in_runs(spark: SparkSession, data_dir: str, model: str = "ext") -> DataFrame:
    """Stand-in predictions: run r (1, 2, 3) predicts ``1 - EXT_SOURCE_r`` for every applicant."""
    apps = applicants(spark, data_dir, columns=EXT_SCORES, with_target=False)
    runs = F.array(*[F.struct(F.lit(i + 1).alias("run"), (F.lit(1.0) - F.col(c)).alias("prediction"))
                     for i, c in enumerate(EXT_SCORES)])
    return (apps.select(KEY, SPLIT, F.explode(runs).alias("_r"))
            .select(F.lit(model).alias("model"), F.col("_r.run").alias("run"), KEY, SPLIT,
                    F.col("_r.prediction").alias("prediction")))


def average_runs_of(preds: DataFrame) -> DataFrame:
    """Per applicant and split: mean prediction over runs, NULL if any run's prediction is NULL."""
    return preds.groupBy(KEY, SPLIT).agg(
        F.when(F.count("prediction") == F.count(F.lit(1)), F.avg("prediction")).alias("prediction"),
        F.count(F.lit(1)).cast("int").alias("runs"))


def average_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each applicant's run predictions (stand-in runs from the outside scores)."""
    return average_runs_of(stand_in_runs(spark, data_dir))


def weighted_blend_of(preds: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Per applicant: ``sum(w * p) / sum(w)`` over the weighted models, NULL if one is missing."""
    wmap = F.create_map(*[x for m, w in weights.items() for x in (F.lit(m), F.lit(float(w)))])
    rows = preds.where(F.col("model").isin(list(weights))).withColumn("_w", wmap[F.col("model")])
    return rows.groupBy(KEY, SPLIT).agg(
        F.when(F.count("prediction") == F.lit(len(weights)),
               F.sum(F.col("_w") * F.col("prediction")) / F.sum("_w")).alias("blended"))


def stand_in_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in scores of the three model families: ``1 - EXT_SOURCE_1..3``."""
    apps = applicants(spark, data_dir, columns=EXT_SCORES, with_target=False)
    items = F.array(*[F.struct(F.lit(m).alias("model"), (F.lit(1.0) - F.col(c)).alias("prediction"))
                      for m, c in zip(BLEND_MODELS, EXT_SCORES)])
    return apps.select(KEY, SPLIT, F.explode(items).alias("_m")).select(KEY, SPLIT, "_m.model", "_m.prediction")


def weighted_blend(spark: SparkSession, data_dir: str, weights=START_WEIGHTS) -> DataFrame:
    """Blend of the three model scores with the starting weights 0.1, 1.0 and 0.1."""
    return weighted_blend_of(stand_in_models(spark, data_dir), dict(zip(BLEND_MODELS, weights)))


def _train_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long table ``(score, SK_ID_CURR, value, TARGET)`` of the outside scores of train applicants."""
    train = read_table(spark, data_dir, "application_train", [KEY, "TARGET", *EXT_SCORES])
    items = F.array(*[F.struct(F.lit(c).alias("score"), F.col(c).alias("value")) for c in EXT_SCORES])
    ext = train.select(KEY, "TARGET", F.explode(items).alias("_s")).select("_s.score", KEY, "_s.value", "TARGET")
    outside = (_outside(spark, data_dir, "outside_preds_valid")
               .join(train.select(KEY, "TARGET"), KEY)
               .select(F.lit("outside").alias("score"), KEY, F.col("prediction").alias("value"), "TARGET"))
    return ext.unionByName(outside)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of each outside score (EXT_SOURCE_1..3 and the outside model) on train applicants."""
    return exact_auc(_train_scores(spark, data_dir), ["score"], "value", "TARGET", KEY)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of each outside score from quantile buckets: one pass, error about 1 / 2000."""
    return approx_auc(_train_scores(spark, data_dir), ["score"], "value", "TARGET")


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy of the outside model's validation predictions against TARGET."""
    train = read_table(spark, data_dir, "application_train", [KEY, "TARGET"])
    joined = _outside(spark, data_dir, "outside_preds_valid").join(train, KEY)
    return log_loss_of(joined, "prediction", "TARGET")


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per score: train AUC, and row counts and mean scores on train and test applicants."""
    apps = applicants(spark, data_dir, columns=EXT_SCORES, with_target=True)
    items = F.array(*[F.struct(F.lit(c).alias("score"), F.col(c).alias("value")) for c in EXT_SCORES])
    ext = apps.select(KEY, SPLIT, "TARGET", F.explode(items).alias("_s")).select(
        "_s.score", KEY, SPLIT, "TARGET", "_s.value")
    outside = (_outside(spark, data_dir, "outside_preds_valid").withColumn(SPLIT, F.lit("train"))
               .unionByName(_outside(spark, data_dir, "outside_preds_test").withColumn(SPLIT, F.lit("test"))))
    outside = (apps.select(KEY, SPLIT, "TARGET").join(outside, [KEY, SPLIT])
               .select(F.lit("outside").alias("score"), KEY, SPLIT, "TARGET", F.col("prediction").alias("value")))
    long_df = ext.unionByName(outside)
    scored = F.col("value").isNotNull()
    summary = long_df.groupBy("score").agg(
        F.count_if(scored & (F.col(SPLIT) == "train")).alias("valid_rows"),
        F.count_if(scored & (F.col(SPLIT) == "test")).alias("test_rows"),
        F.avg(F.when(F.col(SPLIT) == "train", F.col("value"))).alias("valid_mean"),
        F.avg(F.when(F.col(SPLIT) == "test", F.col("value"))).alias("test_mean"))
    aucs = exact_auc(long_df.where(F.col(SPLIT) == "train"), ["score"], "value", "TARGET", KEY).select("score", "auc")
    return summary.join(aucs, "score", "left").select("score", "valid_rows", "test_rows", "auc", "valid_mean",
                                                      "test_mean")


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of every numeric training-applicant column against TARGET."""
    train = read_table(spark, data_dir, "application_train")
    cols = numeric_columns(train, exclude=(KEY, "TARGET"))
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
    long_df = train.select(KEY, "TARGET", F.explode(items).alias("_c")).select("_c.column_name", KEY, "_c.value",
                                                                                "TARGET")
    return exact_auc(long_df, ["column_name"], "value", "TARGET", KEY).select("column_name", "rows", "auc")


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 50, lower: float = 0.0,
                    upper: float = 0.5) -> DataFrame:
    """Density histogram of the averaged outside predictions per split over ``[lower, upper]``."""
    scores = pivot_mean(spark, data_dir).withColumn("bin", histogram_bin("prediction", lower, upper, bins))
    in_range = scores.where(F.col("bin").isNotNull())
    counts = in_range.groupBy(SPLIT, "bin").agg(F.count(F.lit(1)).alias("count"))
    totals = in_range.groupBy(SPLIT).agg(F.count(F.lit(1)).alias("_total"))
    # The grid is two splits by ``bins`` bins, a fixed-size side.
    grid = (scores.sparkSession.createDataFrame([(s,) for s in ("valid", "test")], "split string")
            .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))))
    width = (upper - lower) / bins
    out = (grid.join(counts, [SPLIT, "bin"], "left").join(totals, SPLIT, "left")
           .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint")))
    span = F.lit(upper - lower)
    return out.select(
        SPLIT, F.col("bin").cast("int"),
        (F.lit(lower) + ((F.col("bin") - 1).cast("double") * span) / F.lit(float(bins))).alias("lower"),
        (F.lit(lower) + (F.col("bin").cast("double") * span) / F.lit(float(bins))).alias("upper"),
        "count",
        F.when(F.col("_total") > 0, F.col("count") / (F.col("_total") * F.lit(width))).alias("density"))


def _blend_candidates(weights: tuple[int, int, int]) -> list[tuple[int, int, int]]:
    out = []
    for i in range(3):
        for step in (1, -1):
            w = list(weights)
            w[i] += step
            if min(w) < 0 or sum(w) == 0:
                continue
            out.append(tuple(w))
    return out


def greedy_blend_search(scores: DataFrame, key: str, label: str, models: list[str],
                        start: tuple[float, ...], step: float = 0.01, min_gain: float = 1e-12) -> list[tuple]:
    """Greedy coordinate search for blend weights maximising the exact training AUC.

    Each round scores every candidate (one weight moved by ``+step`` or ``-step``, no negative or
    all-zero weights) in one distributed AUC job and moves to the first best candidate if it
    beats the current AUC by more than ``min_gain``. Weights are held as integer multiples of
    ``step`` so they never drift. Returns ``(round, weights, auc, rows)`` per round reached.
    """
    ensure_checkpoint_dir(scores.sparkSession)
    base = scores.select(key, label, *models).checkpoint(eager=True)
    units = tuple(int(round(w / step)) for w in start)

    def evaluate(cands: list[tuple[int, ...]]) -> dict:
        arr = F.array(*[F.struct(F.lit(i).alias("cand"),
                                 sum((F.lit(w * step) * F.col(m) for w, m in zip(c, models)), F.lit(0.0))
                                 .alias("score")) for i, c in enumerate(cands)])
        long_df = base.select(key, label, F.explode(arr).alias("_c")).select("_c.cand", key, label, "_c.score")
        res = exact_auc(long_df, ["cand"], "score", label, key).collect()
        return {r["cand"]: (r["auc"], r["rows"]) for r in res}

    current_auc, rows = evaluate([units]).get(0, (None, 0))
    history = [(0, units, current_auc, rows)]
    rnd = 0
    while current_auc is not None:
        cands = _blend_candidates(units)
        res = evaluate(cands)
        best_i, best_auc = None, None
        for i in range(len(cands)):
            auc = res.get(i, (None, 0))[0]
            if auc is not None and (best_auc is None or auc > best_auc):
                best_i, best_auc = i, auc
        if best_i is None or best_auc <= current_auc + min_gain:
            break
        rnd += 1
        units, current_auc = cands[best_i], best_auc
        history.append((rnd, units, current_auc, rows))
        log.info("blend round %d weights %s auc %.6f", rnd, units, current_auc)
    return [(r, tuple(u * step for u in w), a, n) for r, w, a, n in history]


def blend_greedy_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy blend-weight search on stand-in model scores from the start weights 0.1, 1.0, 0.1."""
    train = read_table(spark, data_dir, "application_train", [KEY, "TARGET", *EXT_SCORES])
    scores = train.select(KEY, "TARGET", *[(F.lit(1.0) - F.col(c)).alias(m) for m, c in zip(BLEND_MODELS, EXT_SCORES)])
    scores = scores.dropna(subset=list(BLEND_MODELS))
    history = greedy_blend_search(scores, KEY, "TARGET", list(BLEND_MODELS), START_WEIGHTS)
    rows = [(r, round(w[0], 10), round(w[1], 10), round(w[2], 10), a, int(n)) for r, w, a, n in history]
    return spark.createDataFrame(rows, "round int, w_net double, w_trees double, w_activations double, "
                                       "auc double, rows bigint")


def prediction_store_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exercise the prediction store: write runs 1-3, rewrite run 2, rewrite run 3 for train only.

    Returns the store's final content: runs 1 and 2 hold every applicant, run 3 only train ones.
    """
    store = job_folder(spark, "prediction_store", out_dir)
    runs = stand_in_runs(spark, data_dir)
    for r in (1, 2, 3):
        write_predictions(runs.where(F.col("run") == r), store)
    write_predictions(runs.where(F.col("run") == 2), store)
    write_predictions(runs.where((F.col("run") == 3) & (F.col(SPLIT) == "train")), store)
    return read_predictions(spark, store).select("model", "run", KEY, SPLIT, "prediction")


def cv_fold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, run and fold of the stored cross-validation: predictions, positives and exact AUC of the held-out applicants.

    Repeated rows count once; predictions that are missing or belong to no training applicant don't count.
    """
    stored = read_table(spark, data_dir, "cv_predictions", ["model", "run", "fold", KEY, "prediction"]).distinct()
    labels = read_table(spark, data_dir, "application_train", [KEY, "TARGET"])
    scored = stored.join(labels, KEY, "left").withColumn("prediction", F.when(F.col("TARGET").isNotNull(), F.col("prediction")))
    return exact_auc(scored, ["model", "run", "fold"], "prediction", "TARGET", KEY)


def gains_table(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Bands of equal size from the highest ``score`` to the lowest: default rate, lift, and share of all defaults up to the band.

    ``scored`` has ``SK_ID_CURR``, ``score`` and ``TARGET``. Bands are cut by exact rank, and only one row per band is summed up further.
    """
    ranked = exact_positions(scored, [], [F.desc("score"), F.asc(KEY)], name="place", size_name="of")
    banded = (ranked.groupBy((1 + F.floor(bands * F.col("place") / F.col("of"))).cast("int").alias("band"))
              .agg(F.count(F.lit(1)).alias("applicants"), F.count_if(F.col("TARGET") == 1).alias("defaults"), F.min("score").alias("min_score"), F.max("score").alias("max_score")))
    whole = Window.partitionBy(F.lit(0))
    defaults, rate = F.sum("defaults").over(whole), F.col("defaults") / F.col("applicants")
    caught = F.sum("defaults").over(whole.orderBy("band").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return banded.select("*", rate.alias("default_rate"), F.try_divide(rate, defaults / F.sum("applicants").over(whole)).alias("lift"),
                         F.try_divide(caught, defaults).alias("captured"))


def score_gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gains table of the training applicants by the outside model's held-out score."""
    scores = read_table(spark, data_dir, "outside_preds_valid", [KEY, "fold_id", PRED]).distinct().groupBy(KEY).agg(F.avg(PRED).alias("score"))
    labels = read_table(spark, data_dir, "application_train", [KEY, "TARGET"])
    return gains_table(scores.where("score is not null").join(labels, KEY))
