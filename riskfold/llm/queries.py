"""The corpus operators applied to whole tables of a data folder.

Each function takes a session and a folder with one Parquet dataset per table and returns one row
per document or page, with texts given by their SHA-256 where they would only repeat the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import attribution, contamination, language, lines, neardup, pages, quality, substrings, subwords, surrogates


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it stays."""
    documents = table(spark, data_dir, "documents")
    field = quality.train(documents, table(spark, data_dir, "labels"))
    return quality.judge(documents, field).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                  "n_repeat_words", "base_failed", "kept", "content_share")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, lines dropped as repeated, and the hash of the text that stays."""
    cut = lines.drop_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return neardup.near_duplicates(table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark, and whether that is a twentieth of its words."""
    index = contamination.store_index(table(spark, data_dir, "documents"))
    found = contamination.contaminated(index, table(spark, data_dir, "benchmark"))
    hit = contamination.words_hit("hits")
    items = F.array_sort(F.col("items").cast("array<string>"))
    return (found.select(F.col("id").alias("doc_id"), "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join(items, ","), 256).alias("items_sha256"))
            .withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words")))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled vocabulary pieces of every document, decoded again to see that nothing is lost."""
    return subwords.encode(table(spark, data_dir, "documents"))


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines, from one encoding of the whole text."""
    return attribution.count_tokens(table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the four fifths that are not held out."""
    documents = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language.train(documents.where(~held_out).select("doc_id", "text", "lang"))
    return language.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return pages.extract(table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def surrogate_texts(spark: SparkSession, data_dir: str, key: bytes = b"riskfold") -> DataFrame:
    """Every document with its personal data and secrets replaced. Use a secret ``key`` of your own for real data."""
    return surrogates.pseudonymize(table(spark, data_dir, "documents"), key)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that earlier documents hold in strings of 50 bytes, and the hash of the rest."""
    return substrings.remove_repeated(table(spark, data_dir, "documents")).drop("kept")
