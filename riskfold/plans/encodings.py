"""Category statistics, encodings, folds, batches and noise over the applicant tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.aggregate import unpivot
from riskfold.operators.encoding import missing_indicators as add_missing_indicators
from riskfold.operators.encoding import one_hot as encode_one_hot
from riskfold.operators.encoding import fit_vocabulary, out_of_fold_means
from riskfold.operators.sampling import epoch_batches, stratified_folds, swap_noise_long
from riskfold.plans.applicant import MATRIX_COLUMNS, mean_impute
from riskfold.session import job_folder
from riskfold.sources.tables import KEY, SPLIT, applicant_keys, numeric_columns, read_table, stack_splits, string_columns

# A category is frequent, and gets a target mean, when more than this many train applicants hold it.
FREQUENT_CUT = 500
TARGET_FOLDS = 10
TARGET_SEED = 1


def _text_long(df: DataFrame, id_cols: list[str]) -> DataFrame:
    cols = string_columns(df, exclude=tuple(id_cols))
    return unpivot(df, id_cols, cols, value_col="category", value_type="string")


def frequent_categories_of(train: DataFrame, cut: int = FREQUENT_CUT) -> DataFrame:
    long_df = _text_long(train.drop("TARGET"), [KEY])
    return (long_df.where(F.col("category").isNotNull())
            .groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("applicants"))
            .where(F.col("applicants") > cut))


def frequent_categories(spark: SparkSession, data_dir: str, cut: int = FREQUENT_CUT) -> DataFrame:
    """Per text column of the training applicants: the values held by more than ``cut`` applicants."""
    return frequent_categories_of(read_table(spark, data_dir, "application_train"), cut)


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate of training applicants per value (NULL included) of every text column."""
    train = read_table(spark, data_dir, "application_train")
    long_df = _text_long(train, [KEY, "TARGET"])
    return (long_df.groupBy("column_name", "category")
            .agg(F.count(F.lit(1)).alias("applicants"), F.count_if(F.col("TARGET") == 1).alias("defaults"))
            .withColumn("default_rate", F.col("defaults") / F.col("applicants")))


def stratified_kfold(spark: SparkSession, data_dir: str, k: int = TARGET_FOLDS, seed: int = TARGET_SEED) -> DataFrame:
    """Each training applicant's fold in 0..k-1, stratified by TARGET and seeded by ``seed``."""
    train = read_table(spark, data_dir, "application_train", [KEY, "TARGET"])
    return stratified_folds(train, KEY, "TARGET", k=k, seed=seed).select(KEY, "TARGET", "fold")


def target_encode_oof(spark: SparkSession, data_dir: str, k: int = TARGET_FOLDS, seed: int = TARGET_SEED,
                      cut: int = FREQUENT_CUT) -> DataFrame:
    """Out-of-fold target mean of every applicant text column, long format.

    A train applicant in fold k gets the mean TARGET of train applicants outside fold k holding
    its (frequent) category; a test applicant the mean over all train applicants. Rare, NULL and
    unseen categories get NULL.
    """
    train = read_table(spark, data_dir, "application_train")
    test = read_table(spark, data_dir, "application_test")
    text_cols = string_columns(train)
    folds = stratified_folds(train.select(KEY, "TARGET"), KEY, "TARGET", k=k, seed=seed)
    train_long = unpivot(train.select(KEY, *text_cols).join(folds, KEY), [KEY, "fold", "TARGET"], text_cols,
                         value_col="category", value_type="string")
    eligible = (train_long.where(F.col("category").isNotNull())
                .groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > cut).select("column_name", "category"))
    oof, full = out_of_fold_means(train_long, ["column_name", "category"], "fold", "TARGET", eligible)
    train_out = (train_long.join(oof, ["column_name", "category", "fold"], "left")
                 .select(KEY, F.lit("train").alias(SPLIT), "fold", "column_name", "category", "target_mean"))
    test_long = unpivot(test.select(KEY, *text_cols), [KEY], text_cols, value_col="category", value_type="string")
    test_out = (test_long.join(full, ["column_name", "category"], "left")
                .select(KEY, F.lit("test").alias(SPLIT), F.lit(None).cast("int").alias("fold"),
                        "column_name", "category", "target_mean"))
    return train_out.unionByName(test_out)


def shuffle_batches(spark: SparkSession, data_dir: str, seed: int = 0, batch_size: int = 128) -> DataFrame:
    """All applicants of both splits in a seeded order, cut into full batches of ``batch_size``."""
    keys = applicant_keys(spark, data_dir).select(KEY)
    return epoch_batches(keys, KEY, seed, batch_size).select(KEY, "batch")


def swap_noise(spark: SparkSession, data_dir: str, p: float = 0.6, seed: int = 0) -> DataFrame:
    """Swap noise over the mean-imputed applicant matrix: one row per applicant and column."""
    return swap_noise_long(mean_impute(spark, data_dir), KEY, MATRIX_COLUMNS, p, seed)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked applicant tables with each text column replaced by one 0/1 column per category.

    The vocabulary is fitted on both splits together so the two splits get the same columns;
    indicator names are ``flag_ohe_<column>_<category>``.
    """
    stacked = stack_splits(spark, data_dir)
    cols = string_columns(stacked, exclude=(SPLIT,))
    encoded, _ = encode_one_hot(stacked, cols, prefix="flag_ohe_{column}_")
    return encoded


# History tables whose text columns are encoded with a NULL indicator.
NULL_ENCODED_TABLES = ["bureau", "bureau_balance", "previous_application", "installments_payments",
                       "credit_card_balance"]


def one_hot_with_null(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode the text columns of each history table with NULL indicators and report the new columns.

    The encoded tables, without their text columns, are written to ``out_dir`` as ``<table>.parquet``.
    One row per table and new column: the source column, the category (NULL for the ``_nan``
    indicator) and how many rows have the indicator set, from one aggregation over the encoded
    table.
    """
    reports = []
    folder = job_folder(spark, "one-hot-with-null", out_dir)
    for table in NULL_ENCODED_TABLES:
        df = read_table(spark, data_dir, table)
        cols = string_columns(df)
        vocab = fit_vocabulary(df, cols)
        encoded, new_cols = encode_one_hot(df, cols, vocabulary=vocab, with_null=True)
        encoded.write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
        if not new_cols:
            continue
        encoded = spark.read.parquet(f"{folder}/{table}.parquet")
        sums = encoded.agg(*[F.sum(F.col(f"`{c}`").cast("long")).alias(c) for c in new_cols])
        meta, pos = [], 0
        for c in cols:
            for v in vocab.get(c, []) + [None]:
                meta.append((c, new_cols[pos], v))
                pos += 1
        items = F.array(*[F.struct(F.lit(src).alias("source_column"), F.lit(cat).cast("string").alias("category"),
                                   F.lit(name).alias("new_column"), F.col(f"`{name}`").alias("rows_set"))
                          for src, name, cat in meta])
        reports.append(sums.select(F.lit(table).alias("table_name"), F.explode(items).alias("_r"))
                       .select("table_name", "_r.source_column", "_r.category", "_r.new_column", "_r.rows_set"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def missing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both splits' numeric applicant columns, and a 0/1 flag for every one of them that has a gap."""
    stacked = stack_splits(spark, data_dir)
    cols = numeric_columns(stacked, exclude=(KEY, "TARGET"))
    flagged, _ = add_missing_indicators(stacked.select(KEY, SPLIT, *cols), cols)
    return flagged
