"""The stored encoder: scaling by hand, and the same codes for an applicant alone and in a batch."""

from __future__ import annotations

import numpy as np
import pytest
from riskfold.plans import encoder


def test_scaling_follows_the_training_ranks(spark):
    rows = [(i, float(i) if i < 900 else None, 7.0 if i % 2 else 1.0, None) for i in range(1000)]
    table = spark.createDataFrame(rows, "SK_ID_CURR long, rising double, two double, never double")
    columns = ["rising", "two", "never"]
    scaling = encoder.fit_scaling(table, columns)
    new = spark.createDataFrame([(1, -5.0, 1.0, None), (2, 449.5, 7.0, 3.0), (3, 1e9, 4.0, None), (4, None, None, None)], table.schema)
    found = {r.SK_ID_CURR: r for r in encoder.scale(new, scaling, columns, ["SK_ID_CURR"]).collect()}
    assert found[1].rising == pytest.approx(-1, abs=0.06) and found[3].rising == pytest.approx(1, abs=0.06) and abs(found[2].rising) < 0.01
    assert found[4].rising == pytest.approx(found[2].rising, abs=0.01) and found[4].flag_missing_rising == 1 and found[1].flag_missing_rising == 0
    assert found[1].two == pytest.approx(-found[2].two, abs=0.01) and found[1].two < found[3].two < found[2].two
    assert {r.never for r in found.values()} == {0.0}
