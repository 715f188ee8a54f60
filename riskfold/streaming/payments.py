"""Structured Streaming jobs over payment and balance rows arriving as Parquet files.

Each job reads a folder of Parquet files as a stream under the table's declared schema, keeps
its running state in Spark's state store (checkpointed under ``<out_dir>/checkpoint``), and
writes through a sink that tolerates a restart: keyed results are upserted by key from
``foreachBatch`` (replaying a batch rewrites the same values), alerts go to the file sink, whose
commit log makes each batch appear exactly once. A micro-batch is persisted while its upsert
reads it more than once, so the stateful aggregation runs once per batch. ``availableNow`` processes everything present
and stops, so the same code serves a scheduled batch run and a long-running stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions.columns import clipped_positive
from riskfold.plans.profiles import BALANCE_STATUSES
from riskfold.sources.tables import KEY, declared_schema
from riskfold.sources.upsert import read_upserted, upsert


def read_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(declared_schema(table)).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _run(writer, available_now: bool = True) -> None:
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def installment_stats_stream(stream: DataFrame) -> DataFrame:
    """Running per-applicant payment statistics of a stream of instalment rows."""
    late = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    early = F.col("DAYS_INSTALMENT") - F.col("DAYS_ENTRY_PAYMENT")
    rows = stream.select(KEY, clipped_positive(late).alias("DPD"), clipped_positive(early).alias("DBD"),
                         "AMT_INSTALMENT", "AMT_PAYMENT", "NUM_INSTALMENT_VERSION")
    return rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("INSTAL_COUNT"),
        F.max("DPD").alias("INSTAL_DPD_MAX"), F.sum("DPD").alias("INSTAL_DPD_SUM"),
        F.max("DBD").alias("INSTAL_DBD_MAX"), F.sum("DBD").alias("INSTAL_DBD_SUM"),
        F.coalesce(F.sum("AMT_INSTALMENT"), F.lit(0.0)).alias("INSTAL_AMT_INSTALMENT_SUM"),
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("INSTAL_AMT_PAYMENT_SUM"),
        F.collect_set("NUM_INSTALMENT_VERSION").alias("_versions"))


INSTALMENT_STREAM_COLUMNS = ["INSTAL_COUNT", "INSTAL_DPD_MAX", "INSTAL_DPD_SUM", "INSTAL_DBD_MAX", "INSTAL_DBD_SUM",
                             "INSTAL_AMT_INSTALMENT_SUM", "INSTAL_AMT_PAYMENT_SUM",
                             "INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE"]


def run_installment_stats(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Stream instalment rows from ``source_dir`` and keep the per-applicant statistics upserted.

    The distinct instalment versions of an applicant are kept as a set in the state store (a
    handful per applicant), since distinct counts are not a streaming aggregate.
    """
    result = f"{out_dir}/result"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        updates = batch.select(KEY, *INSTALMENT_STREAM_COLUMNS[:-1],
                               F.size("_versions").cast("bigint").alias("INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE"))
        upsert(updates, result, [KEY])
        batch.unpersist()

    stats = installment_stats_stream(read_stream(spark, source_dir, "installments_payments"))
    _run(stats.writeStream.outputMode("update").option("checkpointLocation", f"{out_dir}/checkpoint")
         .foreachBatch(write_batch))
    return read_upserted(spark, result, [KEY]).select(KEY, *INSTALMENT_STREAM_COLUMNS)


def late_payment_alerts(stream: DataFrame, days: float = 30.0) -> DataFrame:
    """Payments made more than ``days`` after their due day, exact copies alerting once."""
    days_late = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    return stream.where(days_late > days).dropDuplicates().withColumn("days_late", days_late)


def run_late_payment_alerts(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Stream instalment rows and append one alert per late payment to a Parquet table."""
    alerts = late_payment_alerts(read_stream(spark, source_dir, "installments_payments"))
    _run(alerts.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", f"{out_dir}/checkpoint").option("path", f"{out_dir}/alerts"))
    return spark.read.parquet(f"{out_dir}/alerts")


def balance_profile_stream(stream: DataFrame) -> DataFrame:
    """Running per-credit balance counts of a stream of monthly status rows."""
    return stream.groupBy("SK_ID_BUREAU").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("MONTHS_BALANCE").alias("months_count"),
        F.sum("MONTHS_BALANCE").alias("_month_sum"),
        *[F.count_if(F.col("STATUS") == s).alias(f"_n_{s}") for s in BALANCE_STATUSES])


def run_bureau_balance_profile(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Stream balance rows and keep the per-credit profile (month count, mean month, status shares)."""
    result = f"{out_dir}/result"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        updates = batch.select(
            "SK_ID_BUREAU", "months_count",
            F.when(F.col("months_count") > 0, F.col("_month_sum") / F.col("months_count")).alias("months_balance_mean"),
            *[(F.col(f"_n_{s}") / F.col("_rows")).alias(f"status_{s}") for s in BALANCE_STATUSES])
        upsert(updates, result, ["SK_ID_BUREAU"])
        batch.unpersist()

    profile = balance_profile_stream(read_stream(spark, source_dir, "bureau_balance"))
    _run(profile.writeStream.outputMode("update").option("checkpointLocation", f"{out_dir}/checkpoint")
         .foreachBatch(write_batch))
    return read_upserted(spark, result, ["SK_ID_BUREAU"])
