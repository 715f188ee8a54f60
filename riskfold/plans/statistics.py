"""Per-applicant statistic blocks of the bureau, earlier-application and instalment tables.

Segments (all rows, active/closed credits, approved/refused applications) are produced by
exploding each child row into the segments it belongs to and grouping by ``(key, segment)``, so
all segments come out of one scan and one shuffle of the child table. Applicants are expanded
to one row per segment with a literal array, and the blocks are left-joined onto that.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions.columns import clipped_positive, divide
from riskfold.operators.aggregate import compile_spec
from riskfold.sources.tables import KEY, SPLIT, applicant_keys, read_table

# Statistics per bureau column, in output order (balance columns come from the per-credit rollup).
BUREAU_SPEC = {
    "DAYS_CREDIT": ["MIN", "MAX", "MEAN", "VAR"],
    "CREDIT_DAY_OVERDUE": ["MAX", "MEAN"],
    "DAYS_CREDIT_ENDDATE": ["MIN", "MAX", "MEAN"],
    "AMT_CREDIT_MAX_OVERDUE": ["MEAN"],
    "CNT_CREDIT_PROLONG": ["SUM"],
    "AMT_CREDIT_SUM": ["MAX", "MEAN", "SUM"],
    "AMT_CREDIT_SUM_DEBT": ["MAX", "MEAN", "SUM"],
    "AMT_CREDIT_SUM_OVERDUE": ["MEAN"],
    "AMT_CREDIT_SUM_LIMIT": ["MEAN", "SUM"],
    "DAYS_CREDIT_UPDATE": ["MIN", "MAX", "MEAN"],
    "AMT_ANNUITY": ["MAX", "MEAN"],
    "MONTHS_BALANCE_MIN": ["MIN"],
    "MONTHS_BALANCE_MAX": ["MAX"],
    "MONTHS_BALANCE_SIZE": ["MEAN", "SUM"],
}

# Statistics per earlier-application column, in output order.
PREVIOUS_SPEC = {
    "AMT_ANNUITY": ["MIN", "MAX"],
    "AMT_APPLICATION": ["MIN", "MAX"],
    "AMT_CREDIT": ["MIN", "MAX"],
    "APP_CREDIT_PERC": ["MIN", "MAX", "VAR"],
    "AMT_DOWN_PAYMENT": ["MIN", "MAX"],
    "AMT_GOODS_PRICE": ["MIN", "MAX"],
    "HOUR_APPR_PROCESS_START": ["MIN", "MAX"],
    "RATE_DOWN_PAYMENT": ["MIN", "MAX"],
    "DAYS_DECISION": ["MIN", "MAX"],
    "CNT_PAYMENT": ["SUM"],
}

# Statistics per instalment column, in output order.
INSTALMENT_SPEC = {
    "NUM_INSTALMENT_VERSION": ["NUNIQUE"],
    "DPD": ["MAX", "SUM"],
    "DBD": ["MAX", "SUM"],
    "PAYMENT_PERC": ["MAX", "SUM", "VAR"],
    "PAYMENT_DIFF": ["MAX", "SUM", "VAR"],
    "AMT_INSTALMENT": ["MAX", "SUM"],
    "AMT_PAYMENT": ["MIN", "MAX", "SUM"],
    "DAYS_ENTRY_PAYMENT": ["MAX", "SUM"],
}

BUREAU_SEGMENTS = {"BURO": None, "ACT": "Active", "CLS": "Closed"}
PREVIOUS_SEGMENTS = {"PREV": None, "APR": "Approved", "REF": "Refused"}


def _segmented(child: DataFrame, status_col: str, segments: dict[str, str | None]) -> DataFrame:
    """One copy of each child row per segment it belongs to, tagged in column ``segment``."""
    tags = [F.when(F.lit(True) if v is None else (F.col(status_col) == v), F.lit(name))
            for name, v in segments.items()]
    return child.withColumn("segment", F.explode(F.array_compact(F.array(*tags))))


def _per_segment_applicants(spark: SparkSession, data_dir: str, segments) -> DataFrame:
    names = F.array(*[F.lit(s) for s in segments])
    return applicant_keys(spark, data_dir).withColumn("segment", F.explode(names))


def balance_rollup(balance: DataFrame) -> DataFrame:
    """Per credit: first and last balance month and the number of balance rows."""
    return balance.groupBy("SK_ID_BUREAU").agg(
        F.min("MONTHS_BALANCE").cast("double").alias("MONTHS_BALANCE_MIN"),
        F.max("MONTHS_BALANCE").cast("double").alias("MONTHS_BALANCE_MAX"),
        F.count(F.lit(1)).cast("double").alias("MONTHS_BALANCE_SIZE"))


def bureau_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant and segment BURO/ACT/CLS: the 29 bureau statistics, with balance-month rollups."""
    base_cols = [c for c in BUREAU_SPEC if not c.startswith("MONTHS_BALANCE")]
    bureau = read_table(spark, data_dir, "bureau", ["SK_ID_BUREAU", KEY, "CREDIT_ACTIVE", *base_cols])
    balance = read_table(spark, data_dir, "bureau_balance", ["SK_ID_BUREAU", "MONTHS_BALANCE"])
    credits = bureau.join(balance_rollup(balance), "SK_ID_BUREAU", "left")
    rows = _segmented(credits, "CREDIT_ACTIVE", BUREAU_SEGMENTS)
    block = rows.groupBy(KEY, "segment").agg(*compile_spec(BUREAU_SPEC))
    out = _per_segment_applicants(spark, data_dir, BUREAU_SEGMENTS).join(block, [KEY, "segment"], "left")
    return out.select(KEY, SPLIT, "segment", *[c for c in block.columns if c not in (KEY, "segment")])


def previous_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant and segment PREV/APR/REF: the 20 earlier-application statistics.

    ``APP_CREDIT_PERC`` is asked over granted amount; a zero granted amount gives a signed
    infinity, which MIN and MAX keep and which makes the variance NULL.
    """
    cols = [c for c in PREVIOUS_SPEC if c != "APP_CREDIT_PERC"]
    prev = read_table(spark, data_dir, "previous_application", [KEY, "NAME_CONTRACT_STATUS", *cols])
    prev = prev.withColumn("APP_CREDIT_PERC", divide("AMT_APPLICATION", "AMT_CREDIT"))
    rows = _segmented(prev, "NAME_CONTRACT_STATUS", PREVIOUS_SEGMENTS)
    block = rows.groupBy(KEY, "segment").agg(*compile_spec(PREVIOUS_SPEC))
    out = _per_segment_applicants(spark, data_dir, PREVIOUS_SEGMENTS).join(block, [KEY, "segment"], "left")
    return out.select(KEY, SPLIT, "segment", *[c for c in block.columns if c not in (KEY, "segment")])


def instalment_derived(ins: DataFrame) -> DataFrame:
    """Per payment row: paid-to-due ratio, shortfall, and days past and before the due day."""
    late = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    early = F.col("DAYS_INSTALMENT") - F.col("DAYS_ENTRY_PAYMENT")
    return (ins.withColumn("PAYMENT_PERC", divide("AMT_PAYMENT", "AMT_INSTALMENT"))
            .withColumn("PAYMENT_DIFF", F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT"))
            .withColumn("DPD", clipped_positive(late))
            .withColumn("DBD", clipped_positive(early)))


def instalment_aggregates(ins: DataFrame, spec: dict[str, list[str]] = INSTALMENT_SPEC) -> list[Column]:
    aggs = compile_spec(spec, prefix="INSTAL_")
    aggs.append(F.count(F.lit(1)).alias("INSTAL_COUNT"))
    return aggs


def installment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: payment ratio, shortfall, days late and early statistics and the row count."""
    ins = read_table(spark, data_dir, "installments_payments",
                     [KEY, "NUM_INSTALMENT_VERSION", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT",
                      "AMT_INSTALMENT", "AMT_PAYMENT"])
    block = instalment_derived(ins).groupBy(KEY).agg(*instalment_aggregates(ins))
    out = applicant_keys(spark, data_dir).join(block, KEY, "left")
    return out.select(KEY, SPLIT, *[c for c in block.columns if c != KEY])


def approx_distinct_instalment_versions(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per applicant with payment rows: row count and a HyperLogLog count of distinct versions.

    The sketch is merged across tasks, so an applicant owning a tenth of the table costs no more
    memory than any other. It starts as a short list and takes its full size, which follows from the
    relative error ``rsd``, only for applicants with very many versions.
    """
    size = math.ceil(2 * math.log2(1.04 / rsd))
    ins = read_table(spark, data_dir, "installments_payments", [KEY, "NUM_INSTALMENT_VERSION"])
    version = (F.col("NUM_INSTALMENT_VERSION") + F.lit(0)).cast("string")  # minus zero is a zero
    block = ins.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"),
                                 F.hll_sketch_estimate(F.hll_sketch_agg(version, size)).alias("versions"))
    return applicant_keys(spark, data_dir).join(block, KEY, "inner").select(KEY, SPLIT, "rows", "versions")
