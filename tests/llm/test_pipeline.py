"""The corpus pipeline on the small tables and on odd rows."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.conftest import data_root


def test_stages_keep_columns_and_clean_documents(spark):
    for folder in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root(), folder)
        documents = spark.read.parquet(f"{data_dir}/documents.parquet")
        current, columns = documents, documents.columns
        counts = [documents.count()]
        for name, stage in corpus_pipeline.STAGES[:-1]:
            current = stage(spark, current, data_dir).checkpoint()
            assert current.columns == columns, name
            counts.append(current.count())
        encoded = corpus_pipeline.STAGES[-1][1](spark, current, data_dir)
        assert encoded.where("not lossless").count() == 0
        assert encoded.count() == counts[-1] > 0.5 * counts[0]
        assert counts == sorted(counts, reverse=True) and counts[1] == counts[2]


def test_documents_that_share_few_runs_of_five_words_stay(spark):
    """With ten of 400 words changed, two texts share 82% of their runs of four words and 78% of those of five."""
    words = [f"w{i}" for i in range(400)]
    edited = [f"new{i}" if i % 40 == 20 else word for i, word in enumerate(words)]
    close = [f"new{i}" if i == 20 else word for i, word in enumerate(words)]
    documents = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert corpus_pipeline.drop_near_duplicates(spark, documents, "").count() == 2
    documents = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(close))], "doc_id long, text string")
    assert corpus_pipeline.drop_near_duplicates(spark, documents, "").count() == 1
