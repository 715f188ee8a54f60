"""Ingest of the raw credit tables: schema check, validation, clean copies and quarantine.

Each table is read and its columns checked against the declared names and types before anything
is written. A row is bad when its own key or a reference key is NULL, when a reference points to
no parent row, or when it is an exact copy of another row (the first copy stays good). Good rows
are written unchanged, one clean table per input; bad rows go to one quarantine table with the
table name and the list of reasons. Outputs are overwritten, so a rerun replaces them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.session import job_folder
from riskfold.sources.tables import RAW_TABLES, declared_schema, table_path

#: Tables that are validated at the same time, and copies of one row that are written together.
TABLES_AT_ONCE = 4
COPIES_AT_ONCE = 10_000

# Own key of each table (None: the table has no key of its own).
OWN_KEYS = {
    "application_train": "SK_ID_CURR", "application_test": "SK_ID_CURR", "sample_submission": "SK_ID_CURR",
    "bureau": "SK_ID_BUREAU", "previous_application": "SK_ID_PREV",
}

# References checked on ingest: (table, column) -> parent tables holding the key.
INGEST_REFERENCES = {
    ("bureau", "SK_ID_CURR"): ("application_train", "application_test"),
    ("previous_application", "SK_ID_CURR"): ("application_train", "application_test"),
    ("pos_cash_balance", "SK_ID_CURR"): ("application_train", "application_test"),
    ("credit_card_balance", "SK_ID_CURR"): ("application_train", "application_test"),
    ("installments_payments", "SK_ID_CURR"): ("application_train", "application_test"),
    ("bureau_balance", "SK_ID_BUREAU"): ("bureau",),
    ("outside_preds_valid", "SK_ID_CURR"): ("application_train",),
    ("outside_preds_test", "SK_ID_CURR"): ("application_test",),
    ("sample_submission", "SK_ID_CURR"): ("application_test",),
}

# Reference keys that must not be NULL, per table: the columns of the checked references.
REFERENCE_KEYS = {}
for (_table, _column) in INGEST_REFERENCES:
    REFERENCE_KEYS.setdefault(_table, []).append(_column)


def read_declared(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table and fail if a declared column is missing or has another type."""
    df = spark.read.parquet(table_path(data_dir, name))
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared_schema(name).fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"{field.name} is {actual[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared_schema(name).fields])


def _keys(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.col(column).alias("_pk")).where(F.col("_pk").isNotNull())


def validate(name: str, df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Every different row of ``df`` once, with ``_copies``, how often it occurs, and ``_reasons``: why it is bad (empty when it is good).

    Rows are counted in one aggregation, whose partial step absorbs a row repeated through a large
    share of the table. The reference lookups are shuffle joins that adaptive execution splits when
    one key is hot.
    """
    cols = df.columns
    # Grouping turns minus zero into zero, so fractions are taken from a row as it was read.
    fractions = [c for c, kind in df.dtypes if kind in ("double", "float")]
    rows = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"), *[F.first(c).alias(f"_read_{c}") for c in fractions])
            .select(*[F.col(f"_read_{c}").alias(c) if c in fractions else F.col(c) for c in cols], "_copies"))
    reasons = []
    own = OWN_KEYS.get(name)
    if own:
        reasons.append(F.when(F.col(own).isNull(), F.lit(f"null {own}")))
    for ref in REFERENCE_KEYS.get(name, []):
        if ref != own:
            reasons.append(F.when(F.col(ref).isNull(), F.lit(f"null {ref}")))
    for i, ((table, column), parents) in enumerate(INGEST_REFERENCES.items()):
        if table != name:
            continue
        parent_col = {"bureau": "SK_ID_BUREAU"}.get(parents[0], "SK_ID_CURR")
        keys = reduce(lambda a, b: a.unionByName(b), [_keys(tables[p], parent_col) for p in parents]).distinct()
        marker = f"_found{i}"
        keys = keys.select(F.col("_pk").alias(f"_pk{i}"), F.lit(True).alias(marker))
        rows = rows.join(keys, rows[column] == keys[f"_pk{i}"], "left").drop(f"_pk{i}")
        reasons.append(F.when(F.col(column).isNotNull() & F.col(marker).isNull(), F.lit(f"unknown {column}")))
    found = F.array_compact(F.array(*reasons)) if reasons else F.array().cast("array<string>")
    return rows.select(*cols, "_copies", found.alias("_reasons"))


def bad_rows(checked: dict[str, DataFrame]) -> DataFrame:
    """The bad rows of all validated tables as JSON with their reasons: every copy of a bad row, and all but the first of a good one."""
    bad = reduce(DataFrame.unionByName, [
        rows.where((F.size("_reasons") > 0) | (F.col("_copies") > 1)).select(
            F.lit(name).alias("table_name"), F.to_json(F.struct(*[F.col(c) for c in rows.columns if c not in ("_copies", "_reasons")])).alias("row"),
            "_reasons", "_copies")
        for name, rows in checked.items()])
    first = F.when(F.size("_reasons") > 0, F.lit(1)).otherwise(F.lit(2)).cast("bigint")
    # The copies of a row are dealt out in blocks, so that no task writes all copies of a frequent one.
    blocks = bad.withColumn("_from", F.explode(F.sequence(first, "_copies", F.lit(COPIES_AT_ONCE).cast("bigint"))))
    blocks = blocks.repartition(bad.sparkSession.sparkContext.defaultParallelism)
    last = F.least(F.col("_from") + F.lit(COPIES_AT_ONCE - 1), F.col("_copies"))
    copies = blocks.withColumn("_copy", F.explode(F.sequence("_from", last)))
    reasons = F.when(F.col("_copy") > 1, F.array_append("_reasons", F.lit("exact copy"))).otherwise(F.col("_reasons"))
    return copies.select("table_name", "row", reasons.alias("reasons"))


def ingest_raw_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the eleven raw tables, write clean copies and the quarantine, report counts.

    Returns one row per table: rows read, rows written and rows quarantined.
    """
    root = job_folder(spark, "ingest", out_dir)
    tables = {name: read_declared(spark, data_dir, name) for name in RAW_TABLES}

    def store(name: str) -> DataFrame:
        stored = f"{root}/checked/{name}"
        validate(name, tables[name], tables).write.mode("overwrite").parquet(stored)
        checked = spark.read.parquet(stored)
        checked.where(F.size("_reasons") == 0).select(*tables[name].columns).write.mode("overwrite").parquet(
            f"{root}/clean/{name}")
        return checked

    # Small tables fill the cores that the last tasks of large ones leave free.
    with ThreadPoolExecutor(max_workers=TABLES_AT_ONCE) as pool:
        checked = dict(zip(RAW_TABLES, pool.map(store, RAW_TABLES)))
    bad_rows(checked).write.mode("overwrite").partitionBy("table_name").parquet(f"{root}/quarantine")
    read_counts = reduce(lambda a, b: a.unionByName(b), [
        tables[name].agg(F.count(F.lit(1)).alias("rows_read")).select(F.lit(name).alias("table_name"), "rows_read")
        for name in RAW_TABLES])
    written = reduce(lambda a, b: a.unionByName(b), [
        spark.read.parquet(f"{root}/clean/{name}").agg(F.count(F.lit(1)).alias("rows_written"))
        .select(F.lit(name).alias("table_name"), "rows_written") for name in RAW_TABLES])
    quarantined = (spark.read.parquet(f"{root}/quarantine").groupBy("table_name")
                   .agg(F.count(F.lit(1)).alias("rows_quarantined")))
    return (read_counts.join(written, "table_name", "left").join(quarantined, "table_name", "left")
            .select("table_name", "rows_read", "rows_written",
                    F.coalesce(F.col("rows_quarantined"), F.lit(0)).cast("bigint").alias("rows_quarantined")))
