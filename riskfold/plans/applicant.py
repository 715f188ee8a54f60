"""Applicant-level features and model matrices.

The ratio features, outside-score statistics and organisation medians of the applicant table,
the pairwise ratio block, compact storage, and the two model matrices: the tree matrix (gaps
filled with a sentinel) and the neural matrix (missing flags, mean imputation and rank-to-Gaussian
scaling fitted over both splits).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.functions.columns import (divide, row_mean, row_product, row_std, row_var,
                                        sentinel_to_null)
from riskfold.functions.normal import with_rank_gauss
from riskfold.operators.aggregate import unpivot
from riskfold.operators.ranking import approximate_positions, exact_median, exact_positions
from riskfold.session import job_folder
from riskfold.sources.tables import KEY, SPLIT, applicants, read_table

EXT_SOURCES = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]

# The twelve applicant columns of the model matrices, in order.
MATRIX_COLUMNS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "EXT_SOURCE_1",
                  "EXT_SOURCE_2", "EXT_SOURCE_3", "OWN_CAR_AGE", "DAYS_BIRTH", "DAYS_EMPLOYED",
                  "CNT_FAM_MEMBERS", "DAYS_LAST_PHONE_CHANGE"]

# Columns of the pairwise ratio block, in order; each is divided by every column listed after it.
RATIO_COLUMNS = ["CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE",
                 "DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_REGISTRATION", "OWN_CAR_AGE", "EXT_SOURCE_1",
                 "EXT_SOURCE_2", "EXT_SOURCE_3", "OBS_30_CNT_SOCIAL_CIRCLE", "DEF_30_CNT_SOCIAL_CIRCLE"]

# Fill value of the tree matrix for gaps.
TREE_FILL = -1000000.0

PREVIOUS_DAY_COLUMNS = ["DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION", "DAYS_LAST_DUE",
                        "DAYS_TERMINATION"]


def median_income_by_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median income per split and organisation type; NULL types are left out."""
    apps = applicants(spark, data_dir, columns=["ORGANIZATION_TYPE", "AMT_INCOME_TOTAL"], with_target=False)
    apps = apps.where(F.col("ORGANIZATION_TYPE").isNotNull())
    groups = apps.groupBy(SPLIT, "ORGANIZATION_TYPE").agg(F.count(F.lit(1)).alias("applicants"))
    medians = exact_median(apps, [SPLIT, "ORGANIZATION_TYPE"], "AMT_INCOME_TOTAL", KEY, name="median_income")
    return groups.join(medians, [SPLIT, "ORGANIZATION_TYPE"], "left").select(
        SPLIT, "ORGANIZATION_TYPE", "applicants", "median_income")


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: credit, income and age ratios, outside-score statistics, organisation median.

    The employment sentinel is cleared first. ``NEW_SCORES_STD`` falls back to the mean deviation
    of the applicant's split when fewer than two outside scores are present; that mean is a
    two-row aggregate joined back by split.
    """
    cols = ["AMT_CREDIT", "AMT_ANNUITY", "AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS", "DAYS_EMPLOYED", "DAYS_BIRTH",
            "AMT_GOODS_PRICE", "CNT_CHILDREN", "OWN_CAR_AGE", "DAYS_LAST_PHONE_CHANGE", "ORGANIZATION_TYPE",
            *EXT_SOURCES]
    apps = applicants(spark, data_dir, columns=cols, with_target=False)
    apps = apps.withColumn("DAYS_EMPLOYED", sentinel_to_null("DAYS_EMPLOYED"))
    feats = apps.select(
        KEY, SPLIT, "ORGANIZATION_TYPE",
        divide("AMT_CREDIT", "AMT_ANNUITY").alias("ANNUITY_LENGTH"),
        divide("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS").alias("INCOME_PER_FAM"),
        divide("DAYS_EMPLOYED", "DAYS_BIRTH").alias("DAYS_EMPLOYED_PERC"),
        divide("AMT_ANNUITY", "AMT_INCOME_TOTAL").alias("ANNUITY_INCOME_PERC"),
        divide("AMT_CREDIT", "AMT_GOODS_PRICE").alias("NEW_CREDIT_TO_GOODS_RATIO"),
        divide(F.col("AMT_INCOME_TOTAL"), F.lit(1) + F.col("CNT_CHILDREN")).alias("NEW_INC_PER_CHLD"),
        divide(F.col("AMT_ANNUITY"), F.lit(1) + F.col("AMT_INCOME_TOTAL")).alias("NEW_ANNUITY_TO_INCOME_RATIO"),
        row_product(EXT_SOURCES).alias("NEW_SOURCES_PROD"),
        row_mean(EXT_SOURCES).alias("NEW_EXT_SOURCES_MEAN"),
        row_std(EXT_SOURCES).alias("_std"),
        row_var(EXT_SOURCES).alias("EXT_SOURCE_VAR"),
        divide("OWN_CAR_AGE", "DAYS_BIRTH").alias("NEW_CAR_TO_BIRTH_RATIO"),
        divide("OWN_CAR_AGE", "DAYS_EMPLOYED").alias("NEW_CAR_TO_EMPLOY_RATIO"),
        divide("DAYS_LAST_PHONE_CHANGE", "DAYS_BIRTH").alias("NEW_PHONE_TO_BIRTH_RATIO"),
        divide("DAYS_LAST_PHONE_CHANGE", "DAYS_EMPLOYED").alias("NEW_PHONE_TO_BIRTH_RATIO_EMPLOYER"),
        divide("AMT_CREDIT", "AMT_INCOME_TOTAL").alias("NEW_CREDIT_TO_INCOME_RATIO"),
    )
    # One row per split: a proven two-row side.
    std_means = F.broadcast(feats.groupBy(SPLIT).agg(F.avg("_std").alias("_std_mean")))
    medians = median_income_by_organization(spark, data_dir).select(
        SPLIT, "ORGANIZATION_TYPE", F.col("median_income").alias("NEW_INC_BY_ORG"))
    out = feats.join(std_means, SPLIT, "left").join(medians, [SPLIT, "ORGANIZATION_TYPE"], "left")
    out = out.withColumn("NEW_SCORES_STD", F.coalesce(F.col("_std"), F.col("_std_mean")))
    return out.select(KEY, SPLIT, "ANNUITY_LENGTH", "INCOME_PER_FAM", "DAYS_EMPLOYED_PERC", "ANNUITY_INCOME_PERC",
                      "NEW_CREDIT_TO_GOODS_RATIO", "NEW_INC_PER_CHLD", "NEW_INC_BY_ORG",
                      "NEW_ANNUITY_TO_INCOME_RATIO", "NEW_SOURCES_PROD", "NEW_EXT_SOURCES_MEAN", "NEW_SCORES_STD",
                      "EXT_SOURCE_VAR", "NEW_CAR_TO_BIRTH_RATIO", "NEW_CAR_TO_EMPLOY_RATIO",
                      "NEW_PHONE_TO_BIRTH_RATIO", "NEW_PHONE_TO_BIRTH_RATIO_EMPLOYER", "NEW_CREDIT_TO_INCOME_RATIO")


def pairwise_ratios(spark: SparkSession, data_dir: str, columns: list[str] = RATIO_COLUMNS) -> DataFrame:
    """Per applicant, one row per ordered column pair (a before b) with the ratio a / b (91 pairs)."""
    apps = applicants(spark, data_dir, columns=columns, with_target=False)
    if "DAYS_EMPLOYED" in columns:
        apps = apps.withColumn("DAYS_EMPLOYED", sentinel_to_null("DAYS_EMPLOYED"))
    pairs = [F.struct(F.lit(a).alias("numerator"), F.lit(b).alias("denominator"), divide(a, b).alias("ratio"))
             for a, b in combinations(columns, 2)]
    return (apps.select(KEY, SPLIT, F.explode(F.array(*pairs)).alias("_p"))
            .select(KEY, SPLIT, "_p.numerator", "_p.denominator", "_p.ratio"))


def pairwise_ratio_columns(df: DataFrame, columns: list[str] = RATIO_COLUMNS) -> DataFrame:
    """Wide form of the pairwise ratios, ``<a>_DIV_<b>`` columns added in one projection."""
    return df.select("*", *[divide(a, b).alias(f"{a}_DIV_{b}") for a, b in combinations(columns, 2)])


def downcast(df: DataFrame, keep: tuple[str, ...] = (KEY,)) -> DataFrame:
    """64-bit floats to 32-bit floats, 64-bit integers to 32-bit integers, in one projection.

    Keys in ``keep`` are exempt. An integer outside the 32-bit range fails the job instead of
    wrapping, whatever the session's ANSI setting.
    """
    exprs = []
    for f in df.schema.fields:
        if f.name in keep:
            exprs.append(F.col(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            exprs.append(F.col(f.name).cast("float").alias(f.name))
        elif isinstance(f.dataType, T.LongType):
            c = F.col(f.name)
            fits = c.between(F.lit(-(2 ** 31)), F.lit(2 ** 31 - 1))
            exprs.append(F.when(c.isNull() | fits, c.cast("int"))
                         .otherwise(F.raise_error(F.concat(F.lit(f"{f.name} out of 32-bit range: "),
                                                           c.cast("string")))).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def downcast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both applicant tables stacked and stored compactly (32-bit numbers, keys kept 64-bit)."""
    train = downcast(read_table(spark, data_dir, "application_train")).withColumn(SPLIT, F.lit("train"))
    test = (downcast(read_table(spark, data_dir, "application_test")).withColumn(SPLIT, F.lit("test"))
            .withColumn("TARGET", F.lit(None).cast("int")))
    order = [c for c in train.columns if c != "TARGET"] + ["TARGET"]
    return train.select(*order).unionByName(test.select(*order))


def previous_sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five day columns of earlier applications with the 365243 'never' value made NULL."""
    prev = read_table(spark, data_dir, "previous_application", ["SK_ID_PREV", KEY, *PREVIOUS_DAY_COLUMNS])
    return prev.select("SK_ID_PREV", KEY, *[sentinel_to_null(c).alias(c) for c in PREVIOUS_DAY_COLUMNS])


def matrix_input(spark: SparkSession, data_dir: str, columns: list[str] = MATRIX_COLUMNS) -> DataFrame:
    """Both splits with the matrix columns as doubles and the employment sentinel cleared."""
    apps = applicants(spark, data_dir, columns=columns, with_target=True)
    exprs = [KEY, SPLIT, F.col("TARGET").cast("int").alias("TARGET")]
    for c in columns:
        v = F.col(c).cast("double")
        if c == "DAYS_EMPLOYED":
            v = sentinel_to_null(v)
        exprs.append(v.alias(c))
    return apps.select(*exprs)


def tree_matrix(df: DataFrame, columns: list[str], fill: float = TREE_FILL) -> DataFrame:
    """Every gap in ``columns`` filled with ``fill``; other columns pass through."""
    return df.select(*[F.coalesce(F.col(c), F.lit(fill)).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def write_matrix(df: DataFrame, path: str) -> DataFrame:
    """Write a matrix (key, split and label on every row) and return the stored copy."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def prepare_tree_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tree-model input: the matrix columns of both splits with every gap filled by -1,000,000.

    The matrix is written once (key, split and label on every row) and read back, so every
    cross-validation fold reads the same stored copy instead of recomputing it.
    """
    matrix = tree_matrix(matrix_input(spark, data_dir), MATRIX_COLUMNS)
    return write_matrix(matrix, job_folder(spark, "tree_matrix", out_dir))


def column_means(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Means of the non-NULL values of each column over all rows: one small driver-side row."""
    row = df.agg(*[F.avg(c).alias(c) for c in columns]).collect()[0]
    return {c: row[c] for c in columns}


def impute_means(df: DataFrame, columns: list[str], means: dict[str, float | None]) -> DataFrame:
    return df.select(*[F.coalesce(F.col(c), F.lit(means[c]).cast("double")).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix columns of both splits with gaps filled by the column mean over both splits."""
    df = matrix_input(spark, data_dir).drop("TARGET")
    return impute_means(df, MATRIX_COLUMNS, column_means(df, MATRIX_COLUMNS))


def _rank_long(df: DataFrame, columns: list[str]) -> DataFrame:
    long_df = unpivot(df, [KEY], columns, value_type="double")
    return exact_positions(long_df, ["column_name"], [F.col("value").asc_nulls_last(), F.col(KEY).asc()],
                           name="rank", size_name="_n")


def global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based rank of every applicant within each matrix column (values as stored, NULLs last)."""
    apps = applicants(spark, data_dir, columns=MATRIX_COLUMNS, with_target=False)
    return _rank_long(apps, MATRIX_COLUMNS).select(KEY, "column_name", "rank")


def rank_gauss_long(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long table ``(key, column_name, value)`` of the rank-to-Gaussian scaling of each column."""
    ranked = _rank_long(df, columns)
    ranked = ranked.withColumn("_r", F.when(F.col("value").isNotNull(), F.col("rank")))
    return with_rank_gauss(ranked, "_r", "_n", "scaled").select(KEY, "column_name", F.col("scaled").alias("value"))


def rank_gauss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mean-imputed matrix column mapped by exact rank onto a bell curve scaled to [-1, 1]."""
    return rank_gauss_long(mean_impute(spark, data_dir), MATRIX_COLUMNS)


def linear_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Missing flags, mean imputation over all rows and rank-to-Gaussian scaling of ``columns``.

    ``df`` carries the key, split and label. The scaled values come back from the long rank table
    by one pivot on the key (an aggregation with a fixed column list).
    """
    flags = [F.col(c).isNull().cast("tinyint").alias(f"flag_missing_{c}") for c in columns]
    base = df.select(KEY, SPLIT, "TARGET", *flags, *columns)
    imputed = impute_means(base, columns, column_means(base, columns))
    scaled = (rank_gauss_long(imputed.select(KEY, *columns), columns)
              .groupBy(KEY).pivot("column_name", columns).agg(F.first("value")))
    return (imputed.select(KEY, SPLIT, "TARGET", *[f"flag_missing_{c}" for c in columns])
            .join(scaled, KEY, "left"))


def prepare_linear_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Neural-model input: missing flags, mean imputation and rank-Gaussian scaling over both splits.

    The written matrix is checked: a flag column with a gap fails the job.
    """
    matrix = linear_matrix(matrix_input(spark, data_dir), MATRIX_COLUMNS)
    stored = write_matrix(matrix, job_folder(spark, "linear_matrix", out_dir))
    flag_cols = [c for c in stored.columns if c.startswith("flag_missing_")]
    gaps = stored.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in flag_cols]).collect()[0]
    bad = [c for c in flag_cols if gaps[c]]
    if bad:
        raise ValueError(f"missing values in flag columns: {bad}")
    return stored


def approx_income_median_by_organization(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median income per split and organisation type, one pass with a quantile sketch.

    ``percentile_approx`` merges per-task sketches (relative rank error ``1 / accuracy``) and
    returns a value present in the group, so no group's values are ever collected.
    """
    apps = applicants(spark, data_dir, columns=["ORGANIZATION_TYPE", "AMT_INCOME_TOTAL"], with_target=False)
    return (apps.where(F.col("ORGANIZATION_TYPE").isNotNull())
            .groupBy(SPLIT, "ORGANIZATION_TYPE")
            .agg(F.count(F.lit(1)).alias("applicants"),
                 F.percentile_approx("AMT_INCOME_TOTAL", 0.5, accuracy).cast("double").alias("median_income")))


def approx_rank_gauss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-to-Gaussian scaling for very large tables, from ranks that are within 0.001 of the number of applicants.

    The ranks come from quantile sketches and counts, so no column is sorted or shuffled.
    """
    ranked = approximate_positions(mean_impute(spark, data_dir), KEY, MATRIX_COLUMNS)
    return with_rank_gauss(ranked, "rank", "size", "value").select(KEY, "column_name", "value")
