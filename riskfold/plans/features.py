"""The wide feature table: every history-table block joined onto the applicants of both splits.

Each history table is read once and reduced to one row per applicant by a single aggregation
that carries all of its blocks (mean profile, category means, segment statistics), so the scans
and shuffles grow with the number of tables, not with the number of features. All blocks are
keyed by ``SK_ID_CURR`` and joined onto the applicants in turn; the joins share that key, so the
accumulated side keeps its partitioning. Column names follow the recipe's naming
(``avg_buro_*``, ``BURO_*_MEAN``, ``flag_ohe_*``, ``<a>_DIV_<b>``) so the prune list applies.
"""

from __future__ import annotations

from itertools import combinations
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions.columns import divide, sentinel_to_null
from riskfold.operators.aggregate import compile_spec
from riskfold.operators.encoding import fit_vocabulary, one_hot, unique_name
from riskfold.plans.applicant import RATIO_COLUMNS, application_features, downcast
from riskfold.plans.encodings import target_encode_oof
from riskfold.plans.statistics import BUREAU_SPEC, INSTALMENT_SPEC, PREVIOUS_SPEC, instalment_derived
from riskfold.session import job_folder
from riskfold.sources.files import with_roles
from riskfold.sources.tables import KEY, SPLIT, read_table, stack_splits, string_columns

PRUNE_LIST = Path(__file__).with_name("pruned_features.txt")


def bureau_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bureau and balance features per applicant: mean profile, category means, BURO/ACT/CLS statistics."""
    bureau = read_table(spark, data_dir, "bureau")
    balance = read_table(spark, data_dir, "bureau_balance")
    # Per credit: balance mean profile and rollup of months and statuses.
    statuses = fit_vocabulary(balance, ["STATUS"])["STATUS"]
    bal, bal_status = one_hot(balance, ["STATUS"], vocabulary={"STATUS": statuses}, prefix="buro_bal_status_",
                              keep_original=True)
    status = F.col("STATUS")
    bal_taken: set[str] = {"sk_id_bureau"}
    bal_status2 = [unique_name(f"STATUS_{v}_MEAN", bal_taken)[:-5] for v in statuses] + ["STATUS_nan"]
    status_means = [F.avg(status.eqNullSafe(F.lit(v)).cast("double")).alias(f"{n}_MEAN")
                    for v, n in zip(statuses, bal_status2)]
    status_means.append(F.avg(status.isNull().cast("double")).alias("STATUS_nan_MEAN"))
    profile_cols = ["avg_buro_bal_MONTHS_BALANCE", *[f"avg_buro_bal_{s}" for s in bal_status],
                    "avg_buro_bal_buro_count", "avg_buro_bal_flag_missing"]
    # One aggregation of the balance table per credit: mean profile, month range and status means.
    per_credit = bal.groupBy("SK_ID_BUREAU").agg(
        F.avg(F.col("MONTHS_BALANCE").cast("double")).alias("avg_buro_bal_MONTHS_BALANCE"),
        *[F.avg(F.col(f"`{s}`").cast("double")).alias(f"avg_buro_bal_{s}") for s in bal_status],
        F.count("MONTHS_BALANCE").cast("double").alias("avg_buro_bal_buro_count"),
        F.max(F.lit(0.0)).alias("avg_buro_bal_flag_missing"),
        F.min("MONTHS_BALANCE").cast("double").alias("MONTHS_BALANCE_MIN"),
        F.max("MONTHS_BALANCE").cast("double").alias("MONTHS_BALANCE_MAX"),
        F.count(F.lit(1)).cast("double").alias("MONTHS_BALANCE_SIZE"),
        *status_means)
    text = ["CREDIT_ACTIVE", "CREDIT_CURRENCY", "CREDIT_TYPE"]
    short = {"CREDIT_ACTIVE": "ca__", "CREDIT_CURRENCY": "cu__", "CREDIT_TYPE": "ty__"}
    vocab = fit_vocabulary(bureau, text)
    credits = bureau.join(per_credit, "SK_ID_BUREAU", "left")
    num = [c for c, t in bureau.dtypes if t in ("double", "bigint", "int") and c not in (KEY, "SK_ID_BUREAU")]
    taken: set[str] = set()
    aggs = [F.count(F.lit(1)).cast("double").alias(unique_name("avg_buro_SK_ID_BUREAU", taken))]
    aggs += [F.avg(c).alias(unique_name(f"avg_buro_{c}", taken)) for c in num]
    for c in text:
        aggs += [F.avg(F.col(c).eqNullSafe(F.lit(v)).cast("double")).alias(unique_name(f"avg_buro_{short[c]}{v}", taken))
                 for v in vocab[c]]
    aggs += [F.avg(c).alias(f"avg_buro_{c}") for c in profile_cols]
    aggs.append(F.max(F.lit(0.0)).alias("avg_buro_flag_missing"))
    aggs += compile_spec(BUREAU_SPEC, prefix="BURO_")
    for c in text:
        aggs += [F.avg(F.col(c).eqNullSafe(F.lit(v)).cast("double")).alias(unique_name(f"BURO_{c}_{v}_MEAN", taken))
                 for v in vocab[c]]
        aggs.append(F.avg(F.col(c).isNull().cast("double")).alias(f"BURO_{c}_nan_MEAN"))
    aggs += [F.avg(f"{s}_MEAN").alias(f"BURO_{s}_MEAN_MEAN") for s in bal_status2]
    aggs += compile_spec(BUREAU_SPEC, prefix="ACT_", segment=F.col("CREDIT_ACTIVE") == "Active")
    aggs += compile_spec(BUREAU_SPEC, prefix="CLS_", segment=F.col("CREDIT_ACTIVE") == "Closed")
    aggs += [F.sum("AMT_ANNUITY").alias("_annuity")]
    for v in ["Active", "Bad debt", "Closed", "Sold"]:
        aggs.append(F.count_if(F.col("CREDIT_ACTIVE") == v).alias(f"count_credit_active_{v}"))
    block = credits.groupBy(KEY).agg(*aggs)
    return block.withColumn("credit_active_frac_active",
                            divide(F.col("count_credit_active_Active"),
                                   F.col("count_credit_active_Bad debt") + F.col("count_credit_active_Closed")
                                   + F.col("count_credit_active_Sold")))


def previous_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier-application features per applicant: mean profile with category means, PREV/APR/REF statistics."""
    prev = read_table(spark, data_dir, "previous_application")
    text = string_columns(prev)
    vocab = fit_vocabulary(prev, text)
    num = [c for c, t in prev.dtypes if t in ("double", "bigint", "int") and c not in (KEY, "SK_ID_PREV")]
    taken: set[str] = set()
    aggs = [F.count(F.lit(1)).cast("double").alias(unique_name("avg_prev_SK_ID_PREV", taken))]
    aggs += [F.avg(c).alias(unique_name(f"avg_prev_{c}", taken)) for c in num]
    for c in text:
        aggs += [F.avg(F.col(c).eqNullSafe(F.lit(v)).cast("double")).alias(unique_name(f"avg_prev_{c}_{v}", taken))
                 for v in vocab[c]]
    aggs.append(F.max(F.lit(0.0)).alias("avg_prev_flag_missing"))
    # The statistic columns hold no sentinel day column, so means and statistics share one pass.
    prev = prev.withColumn("APP_CREDIT_PERC", divide("AMT_APPLICATION", "AMT_CREDIT"))
    aggs += compile_spec(PREVIOUS_SPEC, prefix="PREV_")
    aggs += compile_spec(PREVIOUS_SPEC, prefix="APR_", segment=F.col("NAME_CONTRACT_STATUS") == "Approved")
    aggs += compile_spec(PREVIOUS_SPEC, prefix="REF_", segment=F.col("NAME_CONTRACT_STATUS") == "Refused")
    return prev.groupBy(KEY).agg(*aggs)


def pos_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-of-sale mean profile per applicant, status shares named by the status itself."""
    pos = read_table(spark, data_dir, "pos_cash_balance")
    vocab = fit_vocabulary(pos, ["NAME_CONTRACT_STATUS"])
    num = [c for c, t in pos.dtypes if t in ("double", "bigint", "int") and c not in (KEY, "SK_ID_PREV")]
    taken: set[str] = {KEY.lower(), "sk_id_prev", *[c.lower() for c in num]}
    aggs = [F.count(F.lit(1)).cast("double").alias("SK_ID_PREV")] + [F.avg(c).alias(c) for c in num]
    aggs += [F.avg(F.col("NAME_CONTRACT_STATUS").eqNullSafe(F.lit(v)).cast("double")).alias(unique_name(v, taken))
             for v in vocab["NAME_CONTRACT_STATUS"]]
    return pos.groupBy(KEY).agg(*aggs)


def card_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card features per applicant: mean profile, and MIN/MAX/SUM/VAR of every column with status dummies."""
    cc = read_table(spark, data_dir, "credit_card_balance")
    vocab = fit_vocabulary(cc, ["NAME_CONTRACT_STATUS"])["NAME_CONTRACT_STATUS"]
    num = [c for c, t in cc.dtypes if t in ("double", "bigint", "int") and c not in (KEY, "SK_ID_PREV")]
    status = F.col("NAME_CONTRACT_STATUS")
    taken: set[str] = {c.lower() for c in cc.columns}
    dummies = {unique_name(f"NAME_CONTRACT_STATUS_{v}", taken): status.eqNullSafe(F.lit(v)).cast("double")
               for v in vocab}
    dummies["NAME_CONTRACT_STATUS_nan"] = status.isNull().cast("double")
    cc = cc.select("*", *[e.alias(n) for n, e in dummies.items()])
    aggs = [F.count(F.lit(1)).cast("double").alias("avg_cc_bal_SK_ID_PREV")]
    aggs += [F.avg(c).alias(f"avg_cc_bal_{c}") for c in num]
    aggs += [F.avg(status.eqNullSafe(F.lit(v)).cast("double")).alias(unique_name(f"avg_cc_bal_cc_bal_status__{v}", taken))
             for v in vocab]
    aggs.append(F.max(F.lit(0.0)).alias("avg_cc_bal_flag_missing"))
    spec = {c: ["MIN", "MAX", "SUM", "VAR"] for c in num + list(dummies)}
    aggs += compile_spec(spec, prefix="CC_")
    aggs.append(F.count(F.lit(1)).cast("double").alias("CC_COUNT"))
    return cc.groupBy(KEY).agg(*aggs)


def instalment_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalment features per applicant: mean profile and the INSTAL statistics."""
    ins = read_table(spark, data_dir, "installments_payments")
    num = [c for c, t in ins.dtypes if t in ("double", "bigint", "int") and c not in (KEY, "SK_ID_PREV")]
    derived = instalment_derived(ins)
    aggs = [F.count(F.lit(1)).cast("double").alias("avg_inst_SK_ID_PREV")]
    aggs += [F.avg(c).alias(f"avg_inst_{c}") for c in num]
    aggs.append(F.max(F.lit(0.0)).alias("avg_inst_flag_missing"))
    aggs += compile_spec(INSTALMENT_SPEC, prefix="INSTAL_")
    aggs.append(F.count(F.lit(1)).cast("double").alias("INSTAL_COUNT"))
    return derived.groupBy(KEY).agg(*aggs)


def target_mean_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold target means of the applicant text columns, one ``target_mean_<col>`` column each."""
    long_df = target_encode_oof(spark, data_dir)
    cols = sorted({c for c in string_columns(read_table(spark, data_dir, "application_train"))})
    return (long_df.groupBy(KEY).pivot("column_name", cols).agg(F.first("target_mean"))
            .select(KEY, *[F.col(c).alias(f"target_mean_{c}") for c in cols]))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All blocks joined onto the one-hot encoded applicants of both splits (not pruned)."""
    apps = stack_splits(spark, data_dir)
    text = string_columns(apps, exclude=(SPLIT,))
    apps, _ = one_hot(apps, text, prefix="flag_ohe_{column}_")
    apps = apps.withColumn("DAYS_EMPLOYED", sentinel_to_null("DAYS_EMPLOYED"))
    feats = application_features(spark, data_dir).drop(SPLIT).withColumnRenamed("ANNUITY_LENGTH", "ANNUITY LENGTH")
    feats = feats.withColumn("NEW_CREDIT_TO_ANNUITY_RATIO", F.col("`ANNUITY LENGTH`"))
    out = apps
    for block in (bureau_block(spark, data_dir), previous_block(spark, data_dir), pos_block(spark, data_dir),
                  card_block(spark, data_dir), instalment_block(spark, data_dir), feats,
                  target_mean_block(spark, data_dir)):
        out = out.join(block, KEY, "left")
    # One projection for the fills and derived columns: every extra select on a plan this wide
    # costs a full analysis pass.
    flags = {c for c in out.columns if "_flag_missing" in c}
    annuity = F.coalesce(F.col("_annuity"), F.lit(0.0))
    exprs = [F.coalesce(F.col(f"`{c}`"), F.lit(1.0)).alias(c) if c in flags else F.col(f"`{c}`")
             for c in out.columns if c != "_annuity"]
    exprs += [annuity.alias("bureau_sum_annuity"),
              divide(annuity, F.col("AMT_INCOME_TOTAL")).alias("sum_annuity_div_income")]
    exprs += [divide(a, b).alias(f"{a}_DIV_{b}") for a, b in combinations(RATIO_COLUMNS, 2)]
    return out.select(*exprs)


def pruned_names() -> list[str]:
    """The fixed list of weak or redundant feature names, one per line of ``pruned_features.txt``."""
    return [line.rstrip("\n") for line in PRUNE_LIST.read_text().splitlines() if line.strip()]


def prune(df: DataFrame, names: list[str], fragments: tuple[str, ...] = ("FLAG_DOCUMENT",),
          keep: tuple[str, ...] = (KEY, SPLIT, "TARGET")) -> DataFrame:
    """Drop the listed columns and those containing a fragment; unknown names are ignored."""
    drop = set(names)
    return df.select(*[F.col(f"`{c}`") for c in df.columns
                       if c in keep or (c not in drop and not any(f in c for f in fragments))])


def prune_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table without the fixed list of weak or redundant columns; every row kept."""
    return prune(feature_table(spark, data_dir), pruned_names())


def build_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build, prune and downcast the feature table of both splits and write it for the models.

    The key, split and label stay on every row and every column carries its role (key, split,
    label, flag, feature) as field metadata; the written table is read back so later jobs start
    from storage rather than from the whole join plan.
    """
    table = feature_table(spark, data_dir)
    drop = set(pruned_names())
    kept = [f for f in table.schema.fields
            if f.name in (KEY, SPLIT, "TARGET") or (f.name not in drop and "FLAG_DOCUMENT" not in f.name)]
    # Prune, downcast and tag roles in a single projection.
    narrow = downcast(table.select(*[F.col(f"`{f.name}`") for f in kept]), keep=(KEY,))
    roles = {c: ("key" if c == KEY else "split" if c == SPLIT else "label" if c == "TARGET"
                 else "flag" if "flag" in c.lower() else "feature") for c in narrow.columns}
    table = with_roles(narrow, roles)
    path = job_folder(spark, "feature_table", out_dir)
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)



def feature_table_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per column of the stored feature table: role, type, NULL share over both splits and the
    exact training AUC against TARGET, to review which features carry signal and which to prune.

    The AUC screen runs on a long ``(column, key, value, TARGET)`` table through the exact rank
    operator, so every feature is scored in one distributed job.
    """
    from riskfold.operators.aggregate import unpivot
    from riskfold.operators.metrics import exact_auc
    from riskfold.sources.files import ROLE

    table = build_feature_table(spark, data_dir, out_dir)
    fields = [f for f in table.schema.fields if f.name not in (KEY, SPLIT, "TARGET")]
    numeric = [f.name for f in fields if f.dataType.typeName() in ("double", "float", "integer", "long", "short",
                                                                     "byte")]
    rows = table.count()
    nulls = table.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)])
    items = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.metadata.get(ROLE)).alias("role"),
                               F.lit(f.dataType.simpleString()).alias("type"), F.col(f"_n{i}").alias("nulls"))
                      for i, f in enumerate(fields)])
    meta = nulls.select(F.explode(items).alias("_m")).select(
        "_m.column_name", "_m.role", "_m.type", (F.col("_m.nulls") / F.lit(rows)).alias("null_share"))
    train = table.where(F.col(SPLIT) == "train").select(KEY, "TARGET", *[F.col(f"`{c}`") for c in numeric])
    long_df = unpivot(train, [KEY, "TARGET"], numeric, value_type="double")
    aucs = exact_auc(long_df, ["column_name"], "value", "TARGET", KEY).select("column_name", "auc")
    return meta.join(aucs, "column_name", "left").select("column_name", "role", "type", "null_share", "auc")
