"""Keyed upserts: replacement, merging, and writes that stop before they are published."""

import pytest
from pyspark.sql import functions as F

from riskfold.sources import upsert as table


def rows(spark, path):
    return sorted(map(tuple, table.read_upserted(spark, path, ["k"]).collect()))


def test_last_row_of_every_key_counts(spark, tmp_path):
    path = str(tmp_path / "t")
    assert not table.table_exists(spark, path)
    table.upsert(spark.createDataFrame([(1, "a"), (2, None)], "k long, v string"), path, ["k"])
    table.upsert(spark.createDataFrame([(2, "b"), (3, "c"), (1, None)], "k long, v string"), path, ["k"])
    table.upsert(spark.createDataFrame([], "k long, v string"), path, ["k"])
    assert rows(spark, path) == [(1, None), (2, "b"), (3, "c")]


def test_stopped_write_leaves_the_table_and_can_be_repeated(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")

    def add(old, new):
        return old.unionByName(new).groupBy("k").agg(F.sum("n").alias("n"))

    def stop(*_):
        raise RuntimeError("stopped")

    first, second = (spark.createDataFrame(r, "k long, n long") for r in ([(1, 1), (2, 1)], [(2, 5), (3, 5)]))
    with monkeypatch.context() as patched:
        patched.setattr(table, "_publish", stop)
        with pytest.raises(RuntimeError):
            table.upsert(first, path, ["k"], merge=add)
    assert not table.table_exists(spark, path)
    table.upsert(first, path, ["k"], merge=add)
    with monkeypatch.context() as patched:
        patched.setattr(table, "_publish", stop)
        with pytest.raises(RuntimeError):
            table.upsert(second, path, ["k"], merge=add)
    assert rows(spark, path) == [(1, 1), (2, 1)]
    table.upsert(second, path, ["k"], merge=add)
    assert rows(spark, path) == [(1, 1), (2, 6), (3, 5)]
