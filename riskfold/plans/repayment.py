"""How loans are repaid over time: instalments settled in parts, delinquency by age of the loan, moves between statuses.

Each job first reduces the monthly or payment rows to one row per loan, instalment or credit, and
then works on these, so no step makes a row for every loan and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.sources.tables import KEY, read_table

INSTALMENT = [KEY, "SK_ID_PREV", "NUM_INSTALMENT_NUMBER"]
#: Amounts closer than this count as equal.
TOLERANCE = 0.0005
#: Days past due from which a loan is bad.
BAD_DAYS = 30


def reconcile(payments: DataFrame) -> DataFrame:
    """Per instalment: what was due and when, what was paid in how many payments, what is open, and the day it was settled.

    Rows equal in all columns count once. Payments of one day are added up first, and a running sum over the
    days finds the first on which the whole amount was paid.
    """
    paid = F.col("DAYS_ENTRY_PAYMENT").isNotNull() & F.col("AMT_PAYMENT").isNotNull()
    daily = (payments.select(*INSTALMENT, "NUM_INSTALMENT_VERSION", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT").distinct()
             .groupBy(*INSTALMENT, F.when(paid, F.col("DAYS_ENTRY_PAYMENT")).alias("day"))
             .agg(F.min("DAYS_INSTALMENT").alias("due_day"), F.max("AMT_INSTALMENT").alias("due_amount"),
                  F.count_if(paid).alias("payments"), F.sum(F.when(paid, F.col("AMT_PAYMENT"))).alias("amount")))
    whole = Window.partitionBy(*INSTALMENT)
    so_far = whole.orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    settled = F.col("day").isNotNull() & (F.sum("amount").over(so_far) >= F.max("due_amount").over(whole) - TOLERANCE)
    return (daily.withColumn("settled", F.when(settled, F.col("day"))).groupBy(*INSTALMENT)
            .agg(F.min("due_day").alias("due_day"), F.max("due_amount").alias("due_amount"), F.sum("payments").alias("payments"),
                 F.coalesce(F.sum("amount"), F.lit(0.0)).alias("paid_amount"), F.min("settled").alias("settled_day"))
            .select(*INSTALMENT, "due_day", "due_amount", "payments", "paid_amount", F.round(F.col("due_amount") - F.col("paid_amount"), 3).alias("open_amount"),
                    "settled_day", (F.col("settled_day") - F.col("due_day")).alias("days_late")))


def reconcile_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the payments of every instalment with what was due."""
    return reconcile(read_table(spark, data_dir, "installments_payments"))


def delinquency_curve(loans: DataFrame, months: DataFrame, by: str = "NAME_CONTRACT_TYPE") -> DataFrame:
    """Per loan type and age in months: loans observed up to that age, and how many had been bad by then.

    ``loans`` has ``SK_ID_PREV`` and the type, ``months`` the monthly rows with ``SK_DPD``. A loan is reduced to its last
    age and the age at which it was first bad. Sums over the ages then give the curve.
    """
    ages = (months.groupBy("SK_ID_PREV").agg(F.min("MONTHS_BALANCE").alias("first"), F.max("MONTHS_BALANCE").alias("last"),
                                             F.min(F.when(F.col("SK_DPD") >= BAD_DAYS, F.col("MONTHS_BALANCE"))).alias("bad"))
            .select("SK_ID_PREV", (F.col("last") - F.col("first")).alias("last_age"), (F.col("bad") - F.col("first")).alias("bad_age")))
    ended = loans.join(ages, "SK_ID_PREV").groupBy(F.struct(by).alias("type"), "last_age", "bad_age").agg(F.count(F.lit(1)).alias("n"))
    # At an age, loans are those that end there or later; bad ones turned bad by then and end there or later.
    changes = ended.selectExpr("type", """stack(3,
        0L, n, 0L,
        last_age + 1, -n, if(bad_age is null, 0L, -n),
        coalesce(bad_age, 0L), 0L, if(bad_age is null, 0L, n)) as (age, loans, bad)""")
    per_age = changes.groupBy("type", "age").agg(F.sum("loans").alias("loans"), F.sum("bad").alias("bad"))
    every = (ended.groupBy("type").agg(F.max("last_age").alias("last")).select("type", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last"))).alias("age")))
    so_far = Window.partitionBy("type").orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (every.join(per_age, ["type", "age"], "left")
            .select(F.col(f"type.{by}").alias(by), "age", F.sum(F.coalesce("loans", F.lit(0))).over(so_far).alias("loans"),
                    F.sum(F.coalesce("bad", F.lit(0))).over(so_far).alias("bad_loans"))
            .withColumn("bad_share", F.col("bad_loans") / F.col("loans")))


def delinquency_by_loan_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delinquency curve of the approved earlier loans, from their point-of-sale and card months."""
    columns = ["SK_ID_PREV", "MONTHS_BALANCE", "SK_DPD"]
    pos, card = (read_table(spark, data_dir, t, columns).withColumn("MONTHS_BALANCE", F.col("MONTHS_BALANCE").cast("long"))
                 for t in ("pos_cash_balance", "credit_card_balance"))
    loans = read_table(spark, data_dir, "previous_application", ["SK_ID_PREV", "NAME_CONTRACT_TYPE", "NAME_CONTRACT_STATUS"])
    return delinquency_curve(loans.where("NAME_CONTRACT_STATUS = 'Approved'").select("SK_ID_PREV", "NAME_CONTRACT_TYPE"), pos.unionByName(card))


def bureau_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a credit's status moves to each status in the following month, and the share of each move.

    Repeated months count once. A month that is missing or has no status gives no transition. The rows are dealt
    by credit once, which serves both the removal of repeats and the look at the next month.
    """
    months = (read_table(spark, data_dir, "bureau_balance", ["SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS"]).repartition("SK_ID_BUREAU")
              .groupBy("SK_ID_BUREAU", "MONTHS_BALANCE").agg(F.max("STATUS").alias("from_status")))
    order = Window.partitionBy("SK_ID_BUREAU").orderBy("MONTHS_BALANCE")
    following = F.lead("MONTHS_BALANCE").over(order) == F.col("MONTHS_BALANCE") + 1
    moves = (months.withColumn("to_status", F.when(following, F.lead("from_status").over(order))).where("from_status is not null and to_status is not null")
             .groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions")))
    return moves.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_status")))
