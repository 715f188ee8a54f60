"""Properties of the distributed operators, checked against brute force on small built tables."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F
from riskfold.operators.metrics import approx_auc, exact_auc
from riskfold.operators.ranking import exact_median, exact_positions
from riskfold.operators.sampling import epoch_batches, stratified_folds, swap_noise_long
from riskfold.plans import applicant, encodings


def _brute_auc(ys, ss):
    pos = [s for y, s in zip(ys, ss) if y == 1]
    neg = [s for y, s in zip(ys, ss) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_positions_do_not_depend_on_partitioning(spark, parts):
    rnd = random.Random(7)
    # Heavily tied values, NULLs and a hot group holding most rows.
    rows = [(i, rnd.choice([None, 1.0, 1.0, 1.0, 2.0, rnd.random()]), "hot" if i % 4 else rnd.choice(["a", None]))
            for i in range(400)]
    df = spark.createDataFrame(rows, "k long, v double, g string")
    got = exact_positions(df, ["g"], [F.col("v").asc_nulls_last(), "k"], num_partitions=parts).collect()
    expected = {}
    for g in {r[2] for r in rows}:
        grp = sorted([r for r in rows if r[2] == g], key=lambda r: (r[1] is None, r[1] or 0.0, r[0]))
        expected.update({r[0]: i for i, r in enumerate(grp)})
    assert {r["k"]: r["pos"] for r in got} == expected


def test_exact_median_matches_python(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["x", "y", "z"]), rnd.choice([None, float(rnd.randint(0, 9))])) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, g string, v double")
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v", "k").collect()}
    for g in "xyz":
        vals = [r[2] for r in rows if r[1] == g and r[2] is not None]
        assert got[g] == pytest.approx(statistics.median(vals))


def test_exact_and_approximate_auc_match_brute_force(spark):
    rnd = random.Random(11)
    rows = [(i, int(rnd.random() < 0.3), round(rnd.random(), 2)) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, y int, s double")
    truth = _brute_auc([r[1] for r in rows], [r[2] for r in rows])
    assert exact_auc(df, [], "s", "y", "k").collect()[0]["auc"] == pytest.approx(truth, abs=1e-12)
    assert abs(approx_auc(df, [], "s", "y").collect()[0]["auc"] - truth) <= 0.01
    swapped = df.withColumn("y", 1 - F.col("y"))
    assert exact_auc(swapped, [], "s", "y", "k").collect()[0]["auc"] == pytest.approx(1 - truth, abs=1e-12)


def test_stratified_folds_are_balanced_and_seeded(spark, sf001):
    folds = encodings.stratified_kfold(spark, sf001, k=10, seed=5)
    sizes = folds.groupBy("TARGET", "fold").count().collect()
    for t in {r["TARGET"] for r in sizes}:
        counts = [r["count"] for r in sizes if r["TARGET"] == t]
        assert max(counts) - min(counts) <= 1
    again = encodings.stratified_kfold(spark, sf001, k=10, seed=5).repartition(7)
    assert sorted(map(tuple, folds.collect())) == sorted(map(tuple, again.collect()))


def test_batches_are_full_and_disjoint(spark):
    df = spark.createDataFrame([(i,) for i in range(1000)], "k long")
    out = epoch_batches(df, "k", seed=3, batch_size=128).collect()
    assert len(out) == 7 * 128 and len({r["k"] for r in out}) == len(out)
    per = {}
    for r in out:
        per[r["batch"]] = per.get(r["batch"], 0) + 1
    assert sorted(per) == list(range(7)) and set(per.values()) == {128}


def test_swap_noise_laws(spark):
    rnd = random.Random(5)
    df = spark.createDataFrame([(i, rnd.random(), float(i % 7)) for i in range(600)], "k long, a double, b double")
    out = swap_noise_long(df, "k", ["a", "b"], p=0.6, seed=9).collect()
    assert len(out) == 1200
    for r in out:
        if not r["swapped"]:
            assert r["value"] == r["original"]
    values = {c: {r["original"] for r in out if r["column_name"] == c} for c in ("a", "b")}
    assert all(r["value"] in values[r["column_name"]] for r in out)
    share = sum(r["swapped"] for r in out) / len(out)
    assert abs(share - 0.6) <= 4 * (0.6 * 0.4 / len(out)) ** 0.5
    again = swap_noise_long(df.repartition(5), "k", ["a", "b"], p=0.6, seed=9).collect()
    assert sorted(map(tuple, out)) == sorted(map(tuple, again))


def test_target_encoding_ignores_own_label(spark, sf001):
    enc = encodings.target_encode_oof(spark, sf001, cut=20)
    train = enc.where("split = 'train'")
    assert train.where("fold IS NULL").count() == 0
    # A train applicant's value is the mean over other folds only: recompute one brute-force.
    rows = train.where("column_name = 'NAME_EDUCATION_TYPE' AND target_mean IS NOT NULL").limit(3).collect()
    labels = {r["SK_ID_CURR"]: r["TARGET"] for r in spark.read.parquet(f"{sf001}/application_train.parquet").collect()}
    all_rows = train.where("column_name = 'NAME_EDUCATION_TYPE'").collect()
    for r in rows:
        others = [labels[o["SK_ID_CURR"]] for o in all_rows
                  if o["category"] == r["category"] and o["fold"] != r["fold"]]
        assert r["target_mean"] == pytest.approx(sum(others) / len(others))


def test_approximate_median_is_within_one_percent_of_the_middle(spark, sf001):
    approx = {(r["split"], r["ORGANIZATION_TYPE"]): r for r in
              applicant.approx_income_median_by_organization(spark, sf001).collect()}
    rows = applicant.applicants(spark, sf001, columns=["ORGANIZATION_TYPE", "AMT_INCOME_TOTAL"],
                                with_target=False).collect()
    for (split, org), r in approx.items():
        vals = [x["AMT_INCOME_TOTAL"] for x in rows if x["split"] == split and x["ORGANIZATION_TYPE"] == org
                and x["AMT_INCOME_TOTAL"] is not None]
        assert r["applicants"] == sum(1 for x in rows if x["split"] == split and x["ORGANIZATION_TYPE"] == org)
        if not vals:
            assert r["median_income"] is None
            continue
        m, n = r["median_income"], len(vals)
        assert m in vals
        assert sum(v <= m for v in vals) >= 0.49 * n and sum(v >= m for v in vals) >= 0.49 * n


def test_approximate_distinct_versions_within_five_percent(spark, sf001):
    from riskfold.plans import statistics
    approx = {r["SK_ID_CURR"]: r for r in statistics.approx_distinct_instalment_versions(spark, sf001).collect()}
    exact = {r["SK_ID_CURR"]: r for r in statistics.installment_stats(spark, sf001).collect()}
    for k, r in approx.items():
        e = exact[k]["INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE"]
        assert r["rows"] == exact[k]["INSTAL_COUNT"]
        assert abs(r["versions"] - e) <= -(-0.05 * e // 1)
        assert (r["versions"] == 0) == (e == 0)


def test_feature_profile_auc_matches_brute_force(spark, sf0001, scratch_dir):
    from riskfold.plans import features
    profile = {r["column_name"]: r for r in features.feature_table_profile(spark, sf0001, f"{scratch_dir}/ft").collect()}
    table = spark.read.parquet(f"{scratch_dir}/ft").where("split = 'train'").select(
        "TARGET", "AMT_CREDIT", "`ANNUITY LENGTH`").collect()
    for name in ("AMT_CREDIT", "ANNUITY LENGTH"):
        pairs = [(r["TARGET"], r[name]) for r in table if r[name] is not None]
        truth = _brute_auc([y for y, _ in pairs], [v for _, v in pairs])
        assert profile[name]["auc"] == pytest.approx(truth, abs=1e-12)
        assert profile[name]["role"] == "feature"
    assert profile["buro_flag_missing" if "buro_flag_missing" in profile else "avg_buro_flag_missing"]["role"] == "flag"
