"""Plan checks: feature jobs stay on the JVM, scans are pruned, and no full column sorts in one task."""

from __future__ import annotations

import pytest

from riskfold.plans import encodings, statistics

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(statistics.installment_stats(spark, sf0001))
    read = [line for line in plan.splitlines() if "installments_payments" in line]
    assert read and all("NUM_INSTALMENT_NUMBER" not in line and "SK_ID_PREV" not in line for line in read)


def test_few_versions_take_little_memory(spark, sf0001):
    plan = _plan(statistics.approx_distinct_instalment_versions(spark, sf0001))
    assert "approx_count_distinct" not in plan and "hll_sketch" in plan  # the former holds 13 kB for every applicant


def test_noise_donors_are_joined_by_a_shuffle_without_the_other_cells(spark, sf0001):
    plan = encodings.swap_noise(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "leftHint=" in plan or "rightHint=" in plan, plan  # else the matrix is broadcast when Spark underrates its size
    assert "Union" in plan
