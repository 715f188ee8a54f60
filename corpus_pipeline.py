"""From raw documents to encoded training text, as a chain of Spark stages.

Each stage takes a session, the documents that the stage before kept, and the folder of the other
tables, and returns a DataFrame. ``run`` writes every stage's result as Parquet and reads it again,
so a lost executor costs one stage at most. All stages but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import contamination, lines, neardup, quality, subwords
from riskfold.session import job_folder, remove_folder


#: Where the stage that ran last keeps what it needs until its result is written, by session.
_working: dict[str, str] = {}


def _working_folder(spark: SparkSession, stage: str) -> str:
    """A new folder for a stage's own files. Those of the stage before are deleted, as its result is written by now."""
    session = spark.sparkContext.applicationId
    if session in _working:
        remove_folder(spark, _working[session])
    _working[session] = job_folder(spark, stage)
    return _working[session]


def _with_key(documents: DataFrame) -> DataFrame:
    """Adds ``row_key``: the id with a hash of the text, as an id may stand for several texts."""
    return documents.withColumn("row_key", F.struct("doc_id", F.xxhash64("text").alias("body")))


def drop_low_quality(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.drop_low_quality(documents, quality.train(documents, spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that many of them repeat; a document may become empty."""
    cut = lines.drop_repeated_lines(documents, folder=_working_folder(spark, "line-runs"))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*documents.columns)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, by runs of five words, and one of equal rows."""
    _working_folder(spark, "near-duplicates")
    keyed = _with_key(documents)
    kept = neardup.near_duplicates(keyed, id_column="row_key", width=5).where("kept").select("row_key").distinct()
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).drop("row_key")


def drop_contaminated(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth of the words is benchmark text."""
    keyed = _with_key(documents)
    index = contamination.store_index(keyed, _working_folder(spark, "term-index"), id_column="row_key")
    found = contamination.contaminated(index, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = contamination.words_hit("hits")
    return keyed.join(found.where((hit > 0) & (20 * hit >= F.col("n_words"))).select(F.col("id").alias("row_key")), "row_key", "left_anti").drop("row_key")


def encode(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Sampled vocabulary pieces of every document that is left."""
    _working_folder(spark, "encoding")
    return subwords.encode(documents)


STAGES = [
    ("quality rules", drop_low_quality),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("subword encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    result = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = job_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, result, data_dir).write.parquet(f"{folder}/{number}")
        result = spark.read.parquet(f"{folder}/{number}")
    return result
