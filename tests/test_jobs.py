"""Jobs that write: prediction store, submissions, ingest, streaming restarts and incremental upkeep."""

from __future__ import annotations

import gzip
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskfold.operators.metrics import approx_auc, exact_auc
from riskfold.plans import encodings, predictions, reports, statistics
from riskfold.plans.predictions import greedy_blend_search
from riskfold.sources import ingest
from riskfold.sources.tables import read_table
from riskfold.streaming import incremental, payments


def test_prediction_store_job(spark, sf001, scratch_dir):
    out = predictions.prediction_store_upsert(spark, sf001, f"{scratch_dir}/ps")
    counts = {(r["run"], r["split"]): r["count"] for r in out.groupBy("run", "split").count().collect()}
    n_train = read_table(spark, sf001, "application_train").count()
    n_test = read_table(spark, sf001, "application_test").count()
    assert counts == {(1, "train"): n_train, (1, "test"): n_test, (2, "train"): n_train, (2, "test"): n_test,
                      (3, "train"): n_train}
    assert out.groupBy("model", "run", "SK_ID_CURR", "split").count().where("count > 1").count() == 0


def test_submission_file_has_header_and_rows(spark, sf001, scratch_dir):
    out = predictions.outside_submission(spark, sf001, f"{scratch_dir}/sub")
    files = [f for f in os.listdir(f"{scratch_dir}/sub") if f.endswith(".csv.gz")]
    with gzip.open(os.path.join(f"{scratch_dir}/sub", files[0]), "rt") as fh:
        assert fh.readline().strip() == "SK_ID_CURR,TARGET"
    first = out.count()
    assert first == read_table(spark, sf001, "sample_submission").count()
    again = predictions.outside_submission(spark, sf001, f"{scratch_dir}/sub")
    assert again.count() == first


def test_ingest_counts_add_up(spark, scratch_dir):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = {r["table_name"]: r for r in ingest.ingest_raw_tables(spark, data, f"{scratch_dir}/ingest").collect()}
    assert len(out) == 11
    for r in out.values():
        assert r["rows_read"] == r["rows_written"] + r["rows_quarantined"]
    dups = {r["table_name"]: r["repeated_copies"] for r in reports.duplicate_row_report(spark, data).collect()}
    for name, r in out.items():
        assert r["rows_quarantined"] >= dups[name]


def test_ingest_finds_copies_without_a_join(spark, monkeypatch):
    monkeypatch.setattr(ingest, "COPIES_AT_ONCE", 2)
    people = spark.createDataFrame([(1,)], "SK_ID_CURR bigint")
    tables = {"application_train": people, "application_test": people.limit(0)}
    rows = [(10, 1, -0.0)] * 6 + [(11, 1, None), (12, 1, 0.5), (12, 1, 0.5), (13, 2, 1.5), (13, 2, 1.5), (None, 1, 2.5)]
    checked = ingest.validate("bureau", spark.createDataFrame(rows, "SK_ID_BUREAU bigint, SK_ID_CURR bigint, debt double"), tables)
    good = checked.where("size(_reasons) = 0").collect()
    assert sorted((r.SK_ID_BUREAU, r._copies, str(r.debt)) for r in good) == [(10, 6, "-0.0"), (11, 1, "None"), (12, 2, "0.5")]
    found = Counter((json.loads(r.row).get("SK_ID_BUREAU"), *r.reasons) for r in ingest.bad_rows({"bureau": checked}).collect())
    assert found == {(10, "exact copy"): 5, (12, "exact copy"): 1, (13, "unknown SK_ID_CURR"): 1,
                     (13, "unknown SK_ID_CURR", "exact copy"): 1, (None, "null SK_ID_BUREAU"): 1}
    # Sorting whole rows to join them with their own copies takes most of the time on a large table.
    assert checked._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_ingest_rejects_a_mistyped_column(spark, scratch_dir):
    # A made-up table whose key has the wrong type.
    bad = f"{scratch_dir}/bad"
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ingest.RAW_TABLES:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if name == "bureau":
            df = df.withColumn("SK_ID_BUREAU", F.col("SK_ID_BUREAU").cast("string"))
        df.write.parquet(f"{bad}/{name}.parquet")
    with pytest.raises(ValueError, match="SK_ID_BUREAU"):
        ingest.ingest_raw_tables(spark, bad, f"{scratch_dir}/out")
    assert not os.path.exists(f"{scratch_dir}/out/clean")


def _stage(spark, data_dir, table, folder, chunks):
    df = read_table(spark, data_dir, table)
    df.repartition(chunks, F.xxhash64(*df.columns)).write.parquet(folder)


def test_streamed_instalment_stats_equal_batch_and_survive_restart(spark, sf001, scratch_dir):
    src, out = f"{scratch_dir}/src", f"{scratch_dir}/out"
    ins = read_table(spark, sf001, "installments_payments")
    parts = ins.withColumn("_p", F.pmod(F.xxhash64(*ins.columns), F.lit(3)))
    parts.where("_p = 0").drop("_p").write.parquet(f"{src}/a")
    payments.run_installment_stats(spark, f"{src}/*", out)
    # Restart from the checkpoint with more files present: earlier rows must not count twice.
    parts.where("_p = 1").drop("_p").write.parquet(f"{src}/b")
    parts.where("_p = 2").drop("_p").write.parquet(f"{src}/c")
    streamed = payments.run_installment_stats(spark, f"{src}/*", out)
    batch = statistics.installment_stats(spark, sf001)
    b = {r["SK_ID_CURR"]: r for r in batch.collect()}
    rows = streamed.collect()
    assert len(rows) == ins.select("SK_ID_CURR").distinct().count()
    for r in rows:
        if r["SK_ID_CURR"] in b:
            ref = b[r["SK_ID_CURR"]]
            assert r["INSTAL_COUNT"] == ref["INSTAL_COUNT"]
            assert r["INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE"] == ref["INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE"]
            assert r["INSTAL_DPD_SUM"] == pytest.approx(ref["INSTAL_DPD_SUM"])


def test_late_alerts_once_each(spark, sf001, scratch_dir):
    src = f"{scratch_dir}/src"
    _stage(spark, sf001, "installments_payments", src, 4)
    out = payments.run_late_payment_alerts(spark, src, f"{scratch_dir}/out")
    again = payments.run_late_payment_alerts(spark, src, f"{scratch_dir}/out")
    ins = read_table(spark, sf001, "installments_payments")
    expected = ins.where(F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT") > 30).distinct().count()
    assert out.count() == expected and again.count() == expected


def test_incremental_view_equals_batch_and_resumes(spark, sf0001, scratch_dir):
    tables = {t: read_table(spark, sf0001, t) for t in incremental.INCREMENT_TABLES}
    incs = [{t: df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == i) for t, df in tables.items()} for i in (0, 1)]
    out = f"{scratch_dir}/view"
    # A stop after the first increment's state was written but before its commit marker.
    incremental.apply_increment(spark, incs[0], out, 0)
    incremental.run_increments(spark, incs[:1], out)
    view = incremental.run_increments(spark, incs, out)
    # Running again applies nothing twice.
    view = incremental.run_increments(spark, incs, out)
    batch = {(r["SK_ID_CURR"], r["split"]): r for r in reports.applicant_risk_summary(spark, sf0001).collect()}
    got = {(r["SK_ID_CURR"], r["split"]): r for r in view.collect()}
    assert set(got) == set(batch)
    for k, r in batch.items():
        for c in ("bureau_credits", "prev_count", "inst_rows", "pos_max_dpd", "card_max_dpd"):
            assert got[k][c] == r[c]
        for c in ("bureau_debt_sum", "prev_refused_share", "inst_late_share", "card_max_utilisation"):
            assert got[k][c] == pytest.approx(r[c]) if r[c] is not None else got[k][c] is None


def test_scores_without_values_keep_their_row(spark):
    rows = [("full", 1, 0, 0.2), ("full", 2, 1, 0.7), ("none", 1, 0, None), ("none", 2, 1, None)]
    scores = spark.createDataFrame(rows, "name string, id long, label int, score double")
    for found in (exact_auc(scores, ["name"], "score", "label", "id"), approx_auc(scores, ["name"], "score", "label")):
        assert sorted(tuple(r) for r in found.collect()) == [("full", 2, 1, 1.0), ("none", 0, 0, None)]


def test_blend_search_without_rows_returns_its_start(spark):
    empty = spark.createDataFrame([], "id long, label int, a double, b double, c double")
    assert greedy_blend_search(empty, "id", "label", ["a", "b", "c"], (0.1, 1.0, 0.1)) == [(0, (0.1, 1.0, 0.1), None, 0)]


def test_encoders_keep_and_write_their_columns(spark, sf0001, scratch_dir):
    flagged = encodings.missing_indicators(spark, sf0001)
    assert {"EXT_SOURCE_1", "AMT_CREDIT"} < set(flagged.columns)
    gaps = [c for c in flagged.columns if c not in read_table(spark, sf0001, "application_train").columns and c != "split"]
    assert gaps
    report = encodings.one_hot_with_null(spark, sf0001, scratch_dir)
    names = {r.new_column for r in report.where("table_name = 'bureau'").collect()}
    encoded = spark.read.parquet(f"{scratch_dir}/bureau.parquet")
    assert names < set(encoded.columns) and "CREDIT_TYPE" not in encoded.columns
    assert encoded.count() == read_table(spark, sf0001, "bureau").count()
