"""Incremental upkeep of the applicant risk view as applicants and history rows arrive.

State is kept per history table as one row of partial aggregates (counts, sums, maxima) per
applicant, stored in an upserted table, with the number of the last increment merged
into it. Merging increment n adds its partials only to rows whose last increment is below n, so
applying it twice - after a stop between the state write and its commit marker - counts it once,
and the state stays one row per applicant however many increments arrive. The risk view rows of
the applicants an increment touched are then recomputed from the state and upserted into the
view. A commit marker per increment makes a rerun skip increments already applied, so a stopped
run resumes from the last committed increment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.plans.reports import RISK_COLUMNS, RISK_INPUTS, risk_partials
from riskfold.sources.tables import KEY, SPLIT, declared_schema
from riskfold.sources.upsert import read_upserted, upsert, table_exists

# How the partial columns of two increments combine.
_MAX_COLUMNS = {"pos_max_dpd", "card_max_dpd", "card_max_utilisation"}


def _merge_partials(old: DataFrame, new: DataFrame) -> DataFrame:
    """Add an increment's partials to the stored ones, once: rows already holding it are kept."""
    cols = [c for c in new.columns if c not in (KEY, "applied")]
    o, n = old.alias("o"), new.alias("n")
    joined = o.join(n, F.col(f"o.{KEY}") == F.col(f"n.{KEY}"), "full")
    has_new = F.col("n.applied").isNotNull()
    fresh = F.col("o.applied").isNull()
    already = F.col("o.applied") >= F.col("n.applied")
    exprs = [F.coalesce(F.col(f"o.{KEY}"), F.col(f"n.{KEY}")).alias(KEY)]
    for c in cols:
        a, b = F.col(f"o.`{c}`"), F.col(f"n.`{c}`")
        both = F.greatest(a, b) if c in _MAX_COLUMNS else a + b
        exprs.append(F.when(~has_new | (~fresh & already), a).when(fresh, b).otherwise(both).alias(c))
    exprs.append(F.when(has_new, F.greatest(F.col("o.applied"), F.col("n.applied")))
                 .otherwise(F.col("o.applied")).alias("applied"))
    return joined.select(*exprs)


def _empty_partials(spark: SparkSession) -> dict[str, DataFrame]:
    empties = {t: spark.createDataFrame([], declared_schema(t)).select(*cols) for t, cols in RISK_INPUTS.items()}
    return risk_partials(empties["bureau"], empties["previous_application"], empties["installments_payments"],
                         empties["pos_cash_balance"], empties["credit_card_balance"])


def _committed(spark: SparkSession, path: str) -> set[int]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return set()
    return {int(s.getPath().getName()) for s in fs.listStatus(p) if s.getPath().getName().isdigit()}


def _commit(spark: SparkSession, path: str, number: int) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/{number}")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(p, True).close()


def apply_increment(spark: SparkSession, increment: dict[str, DataFrame], out_dir: str, number: int = 0) -> None:
    """Merge one increment (table name to new rows) into the partials and upsert the touched view rows."""
    touched = []
    apps = []
    for split, table in (("train", "application_train"), ("test", "application_test")):
        if table in increment:
            apps.append(increment[table].select(KEY).withColumn(SPLIT, F.lit(split)))
    if apps:
        new_apps = apps[0] if len(apps) == 1 else apps[0].unionByName(apps[1])
        new_apps = new_apps.dropDuplicates([KEY, SPLIT])
        upsert(new_apps, f"{out_dir}/state/applicants", [KEY, SPLIT])
        touched.append(new_apps.select(KEY))
    for t, cols in RISK_INPUTS.items():
        if t not in increment:
            continue
        partial = _partial_of(spark, t, increment[t].select(*cols)).withColumn("applied", F.lit(number))
        upsert(partial, f"{out_dir}/state/{t}", [KEY], merge=_merge_partials)
        touched.append(partial.select(KEY))
    if not touched:
        return
    keys = touched[0]
    for k in touched[1:]:
        keys = keys.unionByName(k)
    keys = keys.distinct()
    view = _view_rows(spark, out_dir, keys)
    upsert(view, f"{out_dir}/view", [KEY, SPLIT])


def _partial_of(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    frames = {t: spark.createDataFrame([], declared_schema(t)).select(*cols) for t, cols in RISK_INPUTS.items()}
    frames[table] = rows
    partials = risk_partials(frames["bureau"], frames["previous_application"], frames["installments_payments"],
                             frames["pos_cash_balance"], frames["credit_card_balance"])
    return partials[table]


def _state(spark: SparkSession, out_dir: str, table: str, empty: DataFrame, keys: list[str]) -> DataFrame:
    path = f"{out_dir}/state/{table}"
    return read_upserted(spark, path, keys) if table_exists(spark, path) else empty


def _view_rows(spark: SparkSession, out_dir: str, keys: DataFrame) -> DataFrame:
    empties = _empty_partials(spark)
    apps_empty = spark.createDataFrame([], "SK_ID_CURR bigint, split string")
    apps = _state(spark, out_dir, "applicants", apps_empty, [KEY, SPLIT]).join(keys, KEY, "left_semi")
    out = apps
    for t in RISK_INPUTS:
        state = _state(spark, out_dir, t, empties[t].withColumn("applied", F.lit(0)), [KEY])
        out = out.join(state.join(keys, KEY, "left_semi").drop("applied"), KEY, "left")
    out = (out.withColumn("prev_refused_share", F.col("prev_refused") / F.col("prev_count"))
           .withColumn("inst_late_share", F.col("inst_late") / F.col("inst_rows")))
    return out.select(KEY, SPLIT, *RISK_COLUMNS)


def run_increments(spark: SparkSession, increments: list[dict[str, DataFrame]], out_dir: str) -> DataFrame:
    """Apply the increments in order, skipping those already committed, and return the view."""
    commits = f"{out_dir}/commits"
    done = _committed(spark, commits)
    for number, increment in enumerate(increments):
        if number in done:
            continue
        apply_increment(spark, increment, out_dir, number)
        _commit(spark, commits, number)
    return read_upserted(spark, f"{out_dir}/view", [KEY, SPLIT]).select(KEY, SPLIT, *RISK_COLUMNS)


INCREMENT_TABLES = ["application_train", "application_test", *RISK_INPUTS]
