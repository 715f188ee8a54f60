"""Keyed upserts into a Parquet table that keeps changes in versions.

An upsert writes only the rows it changes, into a new version folder, and then publishes this version
with one small commit file. Readers take the last published row of every key. Nothing that is already
stored is moved or rewritten, so a write that stops at any moment leaves the table as it was, and its
cost follows the number of changes, not the size of the table. Replaying the same updates gives the
same table. One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was published at ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/commits")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def upsert(updates: DataFrame, path: str, keys: list[str],
           merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
    """Merge ``updates`` (one row per key) into the table at ``path`` by ``keys``.

    Without ``merge`` an update replaces the stored row of its key. With ``merge(old, new)`` the
    caller combines them, for example by adding partial counts; ``old`` holds the stored rows of the
    updated keys, and the result has one row per key with the table's columns.
    """
    spark = updates.sparkSession
    rows = updates
    if merge is not None:
        old = (read_upserted(spark, path, keys).join(updates.select(*keys), keys, "left_semi") if table_exists(spark, path)
               else spark.createDataFrame([], updates.schema))
        rows = merge(old, updates).select(*updates.columns)
    version = f"v-{uuid.uuid4().hex}"
    rows.write.parquet(f"{path}/versions/version={version}")
    _publish(spark, path, version)


def _commits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("version string, number bigint").parquet(f"{path}/commits")


def _publish(spark: SparkSession, path: str, version: str) -> None:
    last = _commits(spark, path).agg(F.max("number")).first()[0] if table_exists(spark, path) else None
    commit = spark.range(1).select(F.lit(version).alias("version"), F.lit((last or 0) + 1).cast("bigint").alias("number"))
    commit.coalesce(1).write.mode("append").parquet(f"{path}/commits")


def read_upserted(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The table's current rows: the last published one of every key."""
    stored = spark.read.parquet(f"{path}/versions")
    columns = [c for c in stored.columns if c != "version"]
    latest = stored.join(_commits(spark, path), "version").groupBy(*keys).agg(
        F.max_by(F.struct(*(c for c in columns if c not in keys), F.lit(0).alias("_")), "number").alias("row"))
    return latest.select(*(F.col(c) if c in keys else F.col(f"row.`{c}`").alias(c) for c in columns))
