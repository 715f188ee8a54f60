"""Small hand-worked cases that pin the missing-value and edge semantics of the operators."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from riskfold.functions.columns import clipped_positive, divide, row_mean, row_var
from riskfold.operators.aggregate import compile_spec
from riskfold.operators.metrics import exact_auc, histogram_bin
from riskfold.operators.sampling import noise_rate


def test_segment_rollup_keeps_missing_rules(spark):
    children = spark.createDataFrame(
        [(1, "A", 10.0), (1, "A", 30.0), (1, "C", None), (1, None, 20.0), (2, "C", None)],
        "parent long, status string, x double")
    spec = {"x": ["SIZE", "COUNT", "MEAN", "SUM", "VAR"]}
    aggs = compile_spec(spec, cast=None)
    aggs += compile_spec({"x": ["SUM"]}, prefix="A_", segment=F.col("status") == "A")
    aggs += compile_spec({"x": ["SUM"]}, prefix="C_", segment=F.col("status") == "C")
    aggs.append(F.avg(F.col("status").eqNullSafe(F.lit("A")).cast("double")).alias("share_A"))
    block = children.groupBy("parent").agg(*aggs)
    parents = spark.createDataFrame([(1,), (2,), (3,)], "parent long")
    rows = {r["parent"]: r for r in parents.join(block, "parent", "left").collect()}
    one, two, three = rows[1], rows[2], rows[3]
    assert (one["x_SIZE"], one["x_COUNT"], one["x_MEAN"], one["x_SUM"], one["x_VAR"]) == (4, 3, 20.0, 60.0, 100.0)
    assert (one["share_A"], one["A_x_SUM"], one["C_x_SUM"]) == (0.5, 40.0, 0.0)
    assert (two["x_SIZE"], two["x_COUNT"], two["x_MEAN"], two["x_SUM"], two["x_VAR"]) == (1, 0, None, 0.0, None)
    assert (two["share_A"], two["A_x_SUM"], two["C_x_SUM"]) == (0.0, None, 0.0)
    assert three["x_SIZE"] is None and three["x_SUM"] is None


def test_mean_of_means_is_unweighted(spark):
    rows = spark.createDataFrame([(1, 1, 0.0), (1, 1, 0.0), (1, 1, 0.0), (1, 1, 1.0), (1, 2, 1.0)],
                                 "parent long, child long, v double")
    per_child = rows.groupBy("parent", "child").agg(F.avg("v").alias("m"))
    assert per_child.groupBy("parent").agg(F.avg("m")).collect()[0][1] == pytest.approx(0.625)


def test_row_statistics_skip_nulls(spark):
    df = spark.createDataFrame([(0.2, 0.4, 0.6), (0.2, None, 0.6), (None, 0.5, None)], "a double, b double, c double")
    got = df.select(row_mean(["a", "b", "c"]).alias("m"), row_var(["a", "b", "c"]).alias("v")).collect()
    assert [round(r["m"], 9) for r in got] == [0.4, 0.4, 0.5]
    assert [None if r["v"] is None else round(r["v"], 9) for r in got] == [0.04, 0.08, None]


def test_days_late_and_early(spark):
    df = spark.createDataFrame([(-10.0, -7.0), (-10.0, -12.0), (-10.0, None)], "due double, paid double")
    got = df.select(clipped_positive(F.col("paid") - F.col("due")).alias("late"),
                    clipped_positive(F.col("due") - F.col("paid")).alias("early")).collect()
    assert [(r["late"], r["early"]) for r in got] == [(3.0, 0.0), (0.0, 2.0), (0.0, 0.0)]


def test_division_rules(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-2.0, 0.0), (0.0, 0.0), (None, 1.0), (3.0, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(divide("a", "b")).collect()]
    assert got == [float("inf"), float("-inf"), None, None, 1.5]


def test_noise_schedule():
    assert noise_rate(199) == 0.6
    assert noise_rate(200) == pytest.approx(0.595)
    assert noise_rate(299) == pytest.approx(0.1)
    rates = [noise_rate(e) for e in range(300)]
    assert all(a >= b for a, b in zip(rates, rates[1:]))


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(1, 0, 0.1), (2, 0, 0.4), (3, 1, 0.4), (4, 1, 0.8)], "k long, y int, s double")
    assert exact_auc(df, [], "s", "y", "k").collect()[0]["auc"] == pytest.approx(0.875)


def test_weighted_blend_value():
    assert (0.1 * 0.2 + 1.0 * 0.5 + 0.1 * 0.2) / 1.2 == pytest.approx(0.45)


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0.005,), (0.005,), (0.5,), (0.7,), (0.29,), (0.0,)], "v double")
    got = [r[0] for r in df.select(histogram_bin("v", 0.0, 0.5, 50)).collect()]
    assert got == [1, 1, 50, None, 30, 1]


def test_group_count_on_every_row(spark):
    from riskfold.operators.aggregate import attach_group_count
    df = spark.createDataFrame([(1, 10.0), (1, None), (1, 3.0), (2, None), (3, 5.0)], "k long, v double")
    got = sorted((r["k"], r["n"]) for r in attach_group_count(df, "k", "v", "n").collect())
    assert got == [(1, 2), (1, 2), (1, 2), (2, 0), (3, 1)]
