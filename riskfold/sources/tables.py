"""Raw credit tables: declared schemas, readers and the stacked applicant table.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reads select only the columns a
job needs so the scan prunes the rest, and floating NaN is read as NULL, because NULL is the only
missing marker the jobs understand (a NaN would poison ``avg`` and ``max`` and compare above 0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "SK_ID_CURR"
SPLIT = "split"
TRAIN, TEST = "train", "test"

_APPLICANT_COLUMNS = (
    "NAME_CONTRACT_TYPE string, CODE_GENDER string, FLAG_OWN_CAR string, FLAG_OWN_REALTY string, "
    "CNT_CHILDREN bigint, AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double, "
    "AMT_GOODS_PRICE double, NAME_TYPE_SUITE string, NAME_INCOME_TYPE string, NAME_EDUCATION_TYPE string, "
    "NAME_FAMILY_STATUS string, NAME_HOUSING_TYPE string, REGION_POPULATION_RELATIVE double, "
    "DAYS_BIRTH bigint, DAYS_EMPLOYED bigint, DAYS_REGISTRATION double, DAYS_ID_PUBLISH bigint, "
    "OWN_CAR_AGE double, FLAG_MOBIL bigint, FLAG_EMP_PHONE bigint, FLAG_WORK_PHONE bigint, "
    "FLAG_CONT_MOBILE bigint, FLAG_PHONE bigint, FLAG_EMAIL bigint, OCCUPATION_TYPE string, "
    "CNT_FAM_MEMBERS double, REGION_RATING_CLIENT bigint, WEEKDAY_APPR_PROCESS_START string, "
    "HOUR_APPR_PROCESS_START bigint, REG_REGION_NOT_LIVE_REGION bigint, ORGANIZATION_TYPE string, "
    "EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double, NONLIVINGAPARTMENTS_AVG double, "
    "FONDKAPREMONT_MODE string, HOUSETYPE_MODE string, WALLSMATERIAL_MODE string, EMERGENCYSTATE_MODE string, "
    "OBS_30_CNT_SOCIAL_CIRCLE double, DEF_30_CNT_SOCIAL_CIRCLE double, DAYS_LAST_PHONE_CHANGE double, "
    "FLAG_DOCUMENT_2 bigint, FLAG_DOCUMENT_3 bigint, FLAG_DOCUMENT_4 bigint, FLAG_DOCUMENT_5 bigint, "
    "FLAG_DOCUMENT_6 bigint, FLAG_DOCUMENT_7 bigint, FLAG_DOCUMENT_8 bigint, "
    "AMT_REQ_CREDIT_BUREAU_HOUR double, AMT_REQ_CREDIT_BUREAU_DAY double, AMT_REQ_CREDIT_BUREAU_WEEK double, "
    "AMT_REQ_CREDIT_BUREAU_MON double, AMT_REQ_CREDIT_BUREAU_QRT double, AMT_REQ_CREDIT_BUREAU_YEAR double"
)

# Declared column names and types of the eleven raw tables.
DECLARED_SCHEMAS = {
    "application_train": "SK_ID_CURR bigint, TARGET int, " + _APPLICANT_COLUMNS,
    "application_test": "SK_ID_CURR bigint, " + _APPLICANT_COLUMNS,
    "bureau": (
        "SK_ID_BUREAU bigint, SK_ID_CURR bigint, CREDIT_ACTIVE string, CREDIT_CURRENCY string, "
        "DAYS_CREDIT double, CREDIT_DAY_OVERDUE double, DAYS_CREDIT_ENDDATE double, DAYS_ENDDATE_FACT double, "
        "AMT_CREDIT_MAX_OVERDUE double, CNT_CREDIT_PROLONG double, AMT_CREDIT_SUM double, "
        "AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_LIMIT double, AMT_CREDIT_SUM_OVERDUE double, "
        "CREDIT_TYPE string, DAYS_CREDIT_UPDATE double, AMT_ANNUITY double"
    ),
    "bureau_balance": "SK_ID_BUREAU bigint, MONTHS_BALANCE bigint, STATUS string",
    "previous_application": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, AMT_ANNUITY double, "
        "AMT_APPLICATION double, AMT_CREDIT double, AMT_DOWN_PAYMENT double, AMT_GOODS_PRICE double, "
        "WEEKDAY_APPR_PROCESS_START string, HOUR_APPR_PROCESS_START double, FLAG_LAST_APPL_PER_CONTRACT string, "
        "NFLAG_LAST_APPL_IN_DAY double, RATE_DOWN_PAYMENT double, RATE_INTEREST_PRIMARY double, "
        "RATE_INTEREST_PRIVILEGED double, NAME_CASH_LOAN_PURPOSE string, NAME_CONTRACT_STATUS string, "
        "DAYS_DECISION double, NAME_PAYMENT_TYPE string, CODE_REJECT_REASON string, NAME_TYPE_SUITE string, "
        "NAME_CLIENT_TYPE string, NAME_GOODS_CATEGORY string, NAME_SELLER_INDUSTRY string, CNT_PAYMENT double, "
        "PRODUCT_COMBINATION string, DAYS_FIRST_DRAWING double, DAYS_FIRST_DUE double, "
        "DAYS_LAST_DUE_1ST_VERSION double, DAYS_LAST_DUE double, DAYS_TERMINATION double, "
        "NFLAG_INSURED_ON_APPROVAL double"
    ),
    "pos_cash_balance": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE bigint, CNT_INSTALMENT double, "
        "CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD bigint, SK_DPD_DEF bigint"
    ),
    "credit_card_balance": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE double, AMT_BALANCE double, "
        "AMT_CREDIT_LIMIT_ACTUAL double, AMT_DRAWINGS_ATM_CURRENT double, AMT_DRAWINGS_CURRENT double, "
        "AMT_DRAWINGS_OTHER_CURRENT double, AMT_DRAWINGS_POS_CURRENT double, AMT_INST_MIN_REGULARITY double, "
        "AMT_PAYMENT_CURRENT double, AMT_PAYMENT_TOTAL_CURRENT double, AMT_RECEIVABLE_PRINCIPAL double, "
        "AMT_RECIVABLE double, AMT_TOTAL_RECEIVABLE double, CNT_DRAWINGS_ATM_CURRENT double, "
        "CNT_DRAWINGS_CURRENT double, CNT_DRAWINGS_OTHER_CURRENT double, CNT_DRAWINGS_POS_CURRENT double, "
        "CNT_INSTALMENT_MATURE_CUM double, NAME_CONTRACT_STATUS string, SK_DPD bigint, SK_DPD_DEF bigint"
    ),
    "installments_payments": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER bigint, "
        "DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double"
    ),
    "outside_preds_valid": "SK_ID_CURR bigint, fold_id int, lightGBM_prediction double",
    "outside_preds_test": "SK_ID_CURR bigint, fold_id int, lightGBM_prediction double",
    "sample_submission": "SK_ID_CURR bigint, TARGET double",
}

RAW_TABLES = tuple(DECLARED_SCHEMAS)


def declared_schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(DECLARED_SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace floating NaN by NULL in every float and double column."""
    exprs = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a raw table, optionally only some columns, with NaN read as NULL."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return nan_to_null(df)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def applicants(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
               with_target: bool = True) -> DataFrame:
    """Training and test applicants stacked into one table with a ``split`` marker.

    Columns are matched by name; ``TARGET``, absent from the test table, is NULL for test rows.
    ``columns`` restricts the read to those columns (the key and split are always kept).
    """
    train_cols = test_cols = None
    if columns is not None:
        wanted = [KEY] + [c for c in columns if c not in (KEY, "TARGET", SPLIT)]
        train_cols = wanted + (["TARGET"] if with_target else [])
        test_cols = wanted
    train = read_table(spark, data_dir, "application_train", train_cols)
    if not with_target and "TARGET" in train.columns:
        train = train.drop("TARGET")
    test = read_table(spark, data_dir, "application_test", test_cols)
    stacked = (train.withColumn(SPLIT, F.lit(TRAIN))
               .unionByName(test.withColumn(SPLIT, F.lit(TEST)), allowMissingColumns=True))
    return stacked


def applicant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(SK_ID_CURR, split)`` of every applicant of both splits."""
    return applicants(spark, data_dir, columns=[], with_target=False)


def stack_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """All training and test applicants in one table, ``split`` 'train' or 'test', TARGET NULL for test."""
    train = read_table(spark, data_dir, "application_train")
    test = read_table(spark, data_dir, "application_test")
    stacked = (train.withColumn(SPLIT, F.lit(TRAIN))
               .unionByName(test.withColumn(SPLIT, F.lit(TEST)), allowMissingColumns=True))
    return stacked


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label table: key and TARGET of every training applicant, kept apart from the features."""
    return read_table(spark, data_dir, "application_train", [KEY, "TARGET"])


def head_rows(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The bureau credits with the ``n`` smallest SK_ID_BUREAU: a repeatable slice for trial runs.

    ``orderBy(...).limit(n)`` plans as a TakeOrderedAndProject: every partition keeps its own top n
    and only those reach the final merge, so no full sort or shuffle of the table happens.
    """
    bureau = read_table(spark, data_dir, "bureau")
    return bureau.orderBy(F.col("SK_ID_BUREAU").asc()).limit(n)
