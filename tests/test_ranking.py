"""Approximate ranks against exact ones. All values are made up."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from riskfold.operators.ranking import approximate_positions
from riskfold.plans import applicant


@pytest.mark.parametrize("n", [1, 7, 900, 30_000])
def test_approximate_ranks_keep_their_bound(spark, n):
    rng = np.random.default_rng(n)
    table = pd.DataFrame({"id": rng.permutation(n) * 3 - n, "smooth": rng.standard_normal(n), "skewed": rng.standard_normal(n).cumsum().round(),
                          "tied": np.where(rng.random(n) < 0.4, 5.0, rng.integers(0, 12, n)), "one": 1.0})
    columns = ["smooth", "skewed", "tied", "one"]
    found = approximate_positions(spark.createDataFrame(table).repartition(5), "id", columns).toPandas()
    assert len(found) == 4 * n and (found["size"] == n).all()
    for name in columns:
        exact = table.sort_values([name, "id"], ignore_index=True).reset_index(names="exact")
        both = exact.merge(found[found["column_name"] == name], on="id")
        assert (both["rank"] - both["exact"]).abs().max() <= 0.001 * n
        assert (both.sort_values("exact").groupby(name)["rank"].agg(["min", "max"]).to_numpy().ravel()[1:-1].reshape(-1, 2) @ [-1, 1] >= 0).all()


def test_approximate_ranks_of_gaps_and_empty_tables(spark):
    found = approximate_positions(spark.createDataFrame([(1, None, None), (2, 5.0, None)], "id long, a double, b double"), "id", ["a", "b"]).collect()
    assert {(r["id"], r["column_name"]): r["rank"] for r in found} == {(1, "a"): None, (2, "a"): 0, (1, "b"): None, (2, "b"): None}
    assert approximate_positions(spark.createDataFrame([], "id long, a double"), "id", ["a"]).count() == 0


def test_approximate_scaling_of_few_applicants_is_exact(spark, sf0001):
    exact = {(r[0], r[1]): r[2] for r in applicant.rank_gauss(spark, sf0001).collect()}
    found = {(r[0], r[1]): r[2] for r in applicant.approx_rank_gauss(spark, sf0001).collect()}
    assert found.keys() == exact.keys() and all(found[k] == pytest.approx(exact[k], abs=1e-9) for k in exact)
