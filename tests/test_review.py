"""Correlations, scaled features and importances against plain Python. All rows are made up for the test."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskfold.plans import review


def some_features(rows: int, seed: int) -> np.ndarray:
    dice = np.random.default_rng(seed)
    a, b = dice.normal(size=(2, rows))
    table = np.stack([1e9 + a, a + 0.1 * b, np.round(b), np.full(rows, 0.1), dice.normal(size=rows), np.full(rows, np.nan), 3 * a], 1)
    table[dice.random((rows, 7)) < [0, 0.3, 0.5, 0.2, 0.98, 1, 0]] = np.nan
    return table


def test_correlations_over_common_rows(spark):
    values = some_features(200, 4)
    names = ["big", "Near", "steps", "constant", "rare", "never", "a"]
    table = spark.createDataFrame([[None if math.isnan(v) else float(v) for v in row] for row in values], ", ".join(f"{n} double" for n in names)).repartition(5)
    found = {(r.feature_a, r.feature_b): r for r in review.correlations(table, names).collect()}
    assert len(found) == 21 and all(a < b for a, b in found)
    for (a, b), r in found.items():
        x, y = values[:, names.index(a)], values[:, names.index(b)]
        both = ~np.isnan(x) & ~np.isnan(y)
        assert r.rows == both.sum()
        if r.rows < 2 or np.ptp(x[both]) == 0 or np.ptp(y[both]) == 0:
            assert r.correlation is None
        else:
            assert r.correlation == pytest.approx(np.corrcoef(x[both], y[both])[0, 1], abs=1e-6)


def test_scaled_features(spark):
    rows = [(1, "train", 5.0, None), (2, "train", None, None), (3, "test", 1.0, None), (4, "test", 9.0, None), (5, "test", 1.0, None)]
    table = spark.createDataFrame(rows, "SK_ID_CURR long, split string, known double, never double")
    found = {(r.SK_ID_CURR, r.column_name): (r.missing, r.imputed, r.value) for r in review.scale_features(table, ["known", "never"]).collect()}
    quantile = NormalDist().inv_cdf
    for rank, (key, imputed) in enumerate([(3, 1.0), (5, 1.0), (2, 4.0), (1, 5.0), (4, 9.0)]):
        assert found[key, "known"] == (int(key == 2), imputed, pytest.approx(quantile((rank + 0.5) / 5) / quantile(4.5 / 5), abs=1e-9))
        assert found[key, "never"] == (1, None, None)


def test_scaled_matrix_of_all_tables(spark, sf0001, scratch_dir):
    cells = review.scale_feature_table(spark, sf0001, scratch_dir)
    matrix = spark.read.parquet(f"{scratch_dir}/matrix")
    columns = [r[0] for r in cells.select("column_name").distinct().collect()]
    assert set(columns) | {"flag_missing_EXT_SOURCE_1", "prev_flag_missing", "TARGET"} <= set(matrix.columns)
    assert cells.count() == matrix.count() * len(columns)
    sample = cells.where("column_name = 'prev_count'").join(matrix, ["SK_ID_CURR", "split"])
    assert sample.where(~F.col("value").eqNullSafe(F.col("prev_count"))).count() == 0


def test_features_are_lent_by_a_shuffle_whatever_their_number(spark):
    table = spark.range(60).selectExpr("id as key", "int(id % 2) as label", "int(id % 3) as fold", "transform(sequence(1, 50), i -> double(id)) as features").checkpoint()
    paired = review.with_lent_features(table)
    assert paired._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin") >= 2
    found = paired.collect()
    assert sorted(r.key for r in found) == sorted(r.lent[0] for r in found) == list(range(60))
    assert all(r.features[0] == r.key and r.lent[0] % 3 == r.fold for r in found)
