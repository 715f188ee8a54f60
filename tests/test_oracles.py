"""Each query with reference SQL gives the same rows as that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from riskfold.plans import applicant, encodings, predictions, repayment, reports, statistics
from riskfold.plans.oracles import reference_sql
from riskfold.sources import ingest, tables
from riskfold.sources.tables import RAW_TABLES
from tests.compare import assert_same_rows

QUERIES = {
    "training_labels": tables.training_labels,
    "head_rows": tables.head_rows,
    "median_income_by_organization": applicant.median_income_by_organization,
    "bureau_stats": statistics.bureau_stats,
    "previous_stats": statistics.previous_stats,
    "installment_stats": statistics.installment_stats,
    "previous_sentinel_to_null": applicant.previous_sentinel_to_null,
    "prepare_tree_matrix": applicant.prepare_tree_matrix,
    "mean_impute": applicant.mean_impute,
    "global_rank": applicant.global_rank,
    "application_features": applicant.application_features,
    "frequent_categories": encodings.frequent_categories,
    "default_rate_by_category": encodings.default_rate_by_category,
    "pivot_mean": predictions.pivot_mean,
    "outside_submission": predictions.outside_submission,
    "average_runs": predictions.average_runs,
    "weighted_blend": predictions.weighted_blend,
    "blend_with_outside": predictions.blend_with_outside,
    "roc_auc": predictions.roc_auc,
    "log_loss": predictions.log_loss,
    "score_histogram": predictions.score_histogram,
    "card_utilisation_by_month": reports.card_utilisation_by_month,
    "stack_splits": tables.stack_splits,
    "feature_auc_screen": predictions.feature_auc_screen,
    "prediction_report": predictions.prediction_report,
    "duplicate_row_report": reports.duplicate_row_report,
    "orphan_reference_report": reports.orphan_reference_report,
    "missing_value_report": reports.missing_value_report,
    "train_test_shift": reports.train_test_shift,
    "pairwise_ratios": applicant.pairwise_ratios,
    "downcast_features": applicant.downcast_features,
    "ingest_raw_tables": ingest.ingest_raw_tables,
    "installment_lateness_by_month": reports.installment_lateness_by_month,
    "bureau_overdue_by_credit_type": reports.bureau_overdue_by_credit_type,
    "previous_approval_rate_by_product": reports.previous_approval_rate_by_product,
    "applicant_risk_summary": reports.applicant_risk_summary,
    "reconcile_instalments": repayment.reconcile_instalments,
    "delinquency_by_loan_age": repayment.delinquency_by_loan_age,
    "bureau_status_transitions": repayment.bureau_status_transitions,
    "cv_fold_report": predictions.cv_fold_report,
    "score_gains_table": predictions.score_gains_table,
}


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in (*RAW_TABLES, "cv_predictions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(r) for r in res.fetchall()]


@pytest.mark.parametrize("name", sorted(set(reference_sql()) & set(QUERIES)))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} data not present")
    cols, expected = duckdb_rows(data_dir, reference_sql()[name])
    df = QUERIES[name](spark, data_dir)
    assert list(df.columns) == cols
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, cols)
