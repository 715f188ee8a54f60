"""Data-quality reports, portfolio summaries and the compact applicant risk view.

Reports over all raw tables are unions of one aggregation per table, so they run as a single
Spark job with one scan per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.sources.tables import KEY, RAW_TABLES, SPLIT, applicant_keys, numeric_columns, read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def missing_value_report(spark: SparkSession, data_dir: str, tables=RAW_TABLES) -> DataFrame:
    """Per raw table and column: row count, NULL count and NULL share."""
    frames = []
    for t in tables:
        df = read_table(spark, data_dir, t)
        aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                                                     for i, c in enumerate(df.columns)]
        items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                          for i, c in enumerate(df.columns)])
        frames.append(df.agg(*aggs).select(F.lit(t).alias("table_name"), F.col("_rows").alias("rows"),
                                           F.explode(items).alias("_c"))
                      .select("table_name", "_c.column_name", "rows", "_c.nulls",
                              (F.col("_c.nulls") / F.col("rows")).alias("null_share")))
    return _union(frames)


def duplicate_row_report(spark: SparkSession, data_dir: str, tables=RAW_TABLES) -> DataFrame:
    """Per raw table: rows, distinct rows (NULL equal to NULL), extra copies and repeated rows."""
    frames = []
    for t in tables:
        df = read_table(spark, data_dir, t)
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        frames.append(groups.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("_copies") > 1).alias("repeated_groups"))
            .select(F.lit(t).alias("table_name"), "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated_copies"), "repeated_groups"))
    return _union(frames)


APPLICANT_PARENTS = ("application_train", "application_test")

# (child table, child column, parent tables) of every reference between raw tables.
REFERENCES = [
    ("bureau", "SK_ID_CURR", APPLICANT_PARENTS),
    ("previous_application", "SK_ID_CURR", APPLICANT_PARENTS),
    ("pos_cash_balance", "SK_ID_CURR", APPLICANT_PARENTS),
    ("credit_card_balance", "SK_ID_CURR", APPLICANT_PARENTS),
    ("installments_payments", "SK_ID_CURR", APPLICANT_PARENTS),
    ("bureau_balance", "SK_ID_BUREAU", ("bureau",)),
    ("pos_cash_balance", "SK_ID_PREV", ("previous_application",)),
    ("credit_card_balance", "SK_ID_PREV", ("previous_application",)),
    ("installments_payments", "SK_ID_PREV", ("previous_application",)),
    ("outside_preds_valid", "SK_ID_CURR", ("application_train",)),
    ("outside_preds_test", "SK_ID_CURR", ("application_test",)),
    ("sample_submission", "SK_ID_CURR", ("application_test",)),
]

PARENT_KEYS = {"application_train": "SK_ID_CURR", "application_test": "SK_ID_CURR", "bureau": "SK_ID_BUREAU",
               "previous_application": "SK_ID_PREV"}


def parent_keys(spark: SparkSession, data_dir: str, parents) -> DataFrame:
    frames = [read_table(spark, data_dir, p, [PARENT_KEYS[p]]).select(F.col(PARENT_KEYS[p]).alias("_pk"))
              for p in parents]
    return _union(frames).distinct()


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reference: child rows, rows pointing to no parent (or NULL), and distinct missing keys."""
    frames = []
    for child, column, parents in REFERENCES:
        rows = read_table(spark, data_dir, child, [column])
        keys = parent_keys(spark, data_dir, parents).withColumn("_found", F.lit(True))
        joined = rows.join(keys, rows[column] == keys["_pk"], "left")
        orphan = F.col("_found").isNull()
        frames.append(joined.agg(
            F.count(F.lit(1)).alias("child_rows"), F.count_if(orphan).alias("orphan_rows"),
            F.count_distinct(F.when(orphan, F.col(column))).alias("orphan_keys"))
            .select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                    F.lit(",".join(parents)).alias("parent_table"), "child_rows", "orphan_rows", "orphan_keys"))
    return _union(frames)


def card_utilisation_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per balance month: rows, distinct cards, balance and limit totals and their ratio."""
    cc = read_table(spark, data_dir, "credit_card_balance",
                    ["MONTHS_BALANCE", "SK_ID_PREV", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL"])
    ok = F.col("AMT_BALANCE").isNotNull() & F.col("AMT_CREDIT_LIMIT_ACTUAL").isNotNull() & (
        F.col("AMT_CREDIT_LIMIT_ACTUAL") > 0)
    out = cc.groupBy("MONTHS_BALANCE").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("SK_ID_PREV").alias("cards"),
        F.sum(F.when(ok, F.col("AMT_BALANCE"))).alias("balance_sum"),
        F.sum(F.when(ok, F.col("AMT_CREDIT_LIMIT_ACTUAL"))).alias("limit_sum"))
    return out.withColumn("utilisation", F.when(F.col("limit_sum") > 0, F.col("balance_sum") / F.col("limit_sum")))


def installment_lateness_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 30-day due period: payments, late and unpaid rows, late share and applicants."""
    ins = read_table(spark, data_dir, "installments_payments", [KEY, "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT"])
    period = F.floor(F.col("DAYS_INSTALMENT") / 30).cast("bigint")
    out = ins.groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT")).alias("late"),
        F.count_if(F.col("DAYS_ENTRY_PAYMENT").isNull()).alias("unpaid"),
        F.count_distinct(KEY).alias("applicants"))
    return out.select("period", "rows", "late", "unpaid", (F.col("late") / F.col("rows")).alias("late_share"),
                      "applicants")


def bureau_overdue_by_credit_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per credit type: credits, overdue credits and amount, overdue share and applicants."""
    b = read_table(spark, data_dir, "bureau", [KEY, "CREDIT_TYPE", "CREDIT_DAY_OVERDUE", "AMT_CREDIT_SUM_OVERDUE"])
    out = b.groupBy("CREDIT_TYPE").agg(
        F.count(F.lit(1)).alias("credits"), F.count_if(F.col("CREDIT_DAY_OVERDUE") > 0).alias("overdue_credits"),
        F.coalesce(F.sum("AMT_CREDIT_SUM_OVERDUE"), F.lit(0.0)).alias("overdue_amount"),
        F.count_distinct(KEY).alias("applicants"))
    return out.select("CREDIT_TYPE", "credits", "overdue_credits", "overdue_amount",
                      (F.col("overdue_credits") / F.col("credits")).alias("overdue_share"), "applicants")


def previous_approval_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product combination: applications, approvals and refusals and their rates."""
    p = read_table(spark, data_dir, "previous_application", ["PRODUCT_COMBINATION", "NAME_CONTRACT_STATUS"])
    out = p.groupBy("PRODUCT_COMBINATION").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("NAME_CONTRACT_STATUS") == "Approved").alias("approved"),
        F.count_if(F.col("NAME_CONTRACT_STATUS") == "Refused").alias("refused"))
    return out.select("PRODUCT_COMBINATION", "applications", "approved", "refused",
                      (F.col("approved") / F.col("applications")).alias("approval_rate"),
                      (F.col("refused") / F.col("applications")).alias("refusal_rate"))


def _column_profile(df: DataFrame, cols: list[str], tag: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}"), F.avg(v).alias(f"_m{i}"),
                 F.stddev_samp(v).alias(f"_s{i}")]
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"),
                               F.col(f"_m{i}").alias("mean"), F.col(f"_s{i}").alias("std"))
                      for i, c in enumerate(cols)])
    return (df.agg(*aggs).select(F.col("_rows").alias(f"{tag}_rows"), F.explode(items).alias("_c"))
            .select("_c.column_name", f"{tag}_rows",
                    (F.col("_c.nulls") / F.col(f"{tag}_rows")).alias(f"{tag}_null_share"),
                    F.col("_c.mean").alias(f"{tag}_mean"), F.col("_c.std").alias(f"{tag}_std")))


def train_test_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column of both applicant tables: row counts, NULL shares, means and deviations."""
    train = read_table(spark, data_dir, "application_train")
    test = read_table(spark, data_dir, "application_test")
    cols = [c for c in numeric_columns(train, exclude=(KEY, "TARGET")) if c in numeric_columns(test)]
    out = _column_profile(train, cols, "train").join(_column_profile(test, cols, "test"), "column_name")
    return out.select("column_name", "train_rows", "test_rows", "train_null_share", "test_null_share",
                      "train_mean", "test_mean", "train_std", "test_std")


def risk_partials(bureau: DataFrame, prev: DataFrame, ins: DataFrame, pos: DataFrame,
                  card: DataFrame) -> dict[str, DataFrame]:
    """Per-key partial aggregates of each history table for the risk view.

    Every partial is a count, a sum or a maximum, so partials of separate increments merge by
    adding counts and sums and taking maxima.
    """
    util = F.when(F.col("AMT_BALANCE").isNotNull() & F.col("AMT_CREDIT_LIMIT_ACTUAL").isNotNull()
                  & (F.col("AMT_CREDIT_LIMIT_ACTUAL") > 0),
                  F.col("AMT_BALANCE") / F.col("AMT_CREDIT_LIMIT_ACTUAL"))
    return {
        "bureau": bureau.groupBy(KEY).agg(
            F.count(F.lit(1)).alias("bureau_credits"),
            F.count_if(F.col("CREDIT_ACTIVE") == "Active").alias("bureau_active"),
            F.coalesce(F.sum("AMT_CREDIT_SUM_DEBT"), F.lit(0.0)).alias("bureau_debt_sum")),
        "previous_application": prev.groupBy(KEY).agg(
            F.count(F.lit(1)).alias("prev_count"),
            F.count_if(F.col("NAME_CONTRACT_STATUS") == "Refused").alias("prev_refused")),
        "installments_payments": ins.groupBy(KEY).agg(
            F.count(F.lit(1)).alias("inst_rows"),
            F.count_if(F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT")).alias("inst_late")),
        "pos_cash_balance": pos.groupBy(KEY).agg(F.max("SK_DPD").alias("pos_max_dpd")),
        "credit_card_balance": card.groupBy(KEY).agg(
            F.max("SK_DPD").alias("card_max_dpd"), F.max(util).alias("card_max_utilisation")),
    }


RISK_COLUMNS = ["bureau_credits", "bureau_active", "bureau_debt_sum", "prev_count", "prev_refused_share",
                "inst_rows", "inst_late_share", "pos_max_dpd", "card_max_dpd", "card_max_utilisation"]


def risk_summary(keys: DataFrame, partials: dict[str, DataFrame]) -> DataFrame:
    """Join per-key partials onto the applicants and finish the shares."""
    out = keys
    for block in partials.values():
        out = out.join(block, KEY, "left")
    out = (out.withColumn("prev_refused_share", F.col("prev_refused") / F.col("prev_count"))
           .withColumn("inst_late_share", F.col("inst_late") / F.col("inst_rows")))
    return out.select(KEY, SPLIT, *RISK_COLUMNS)


RISK_INPUTS = {
    "bureau": [KEY, "CREDIT_ACTIVE", "AMT_CREDIT_SUM_DEBT"],
    "previous_application": [KEY, "NAME_CONTRACT_STATUS"],
    "installments_payments": [KEY, "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT"],
    "pos_cash_balance": [KEY, "SK_DPD"],
    "credit_card_balance": [KEY, "SK_DPD", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL"],
}


def applicant_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: bureau exposure, refusals, late payments, days past due and card utilisation."""
    tables = {t: read_table(spark, data_dir, t, cols) for t, cols in RISK_INPUTS.items()}
    partials = risk_partials(tables["bureau"], tables["previous_application"], tables["installments_payments"],
                             tables["pos_cash_balance"], tables["credit_card_balance"])
    return risk_summary(applicant_keys(spark, data_dir), partials)
