"""Correlations, AUC, Brier, recodes, quality checks and the verdict."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from surveyspark.functions.columns import bin_ordinal, padded_code, to_scale
from surveyspark.operators import cleaning, estimation, metrics
from surveyspark.plans import jobs


def _midrank_corr(x, y):
    rx = pd.Series(x).rank(method="average").to_numpy()
    ry = pd.Series(y).rank(method="average").to_numpy()
    return float(np.corrcoef(rx, ry)[0, 1])


def test_auc_and_brier_hand_case(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, s double")
    assert np.isclose(metrics.roc_auc(df, "y", "s").first()["auc"], 0.875)
    assert np.isclose(metrics.approx_roc_auc(df, "y", "s").first()["auc"], 0.875)
    assert np.isclose(metrics.brier_score(df, "y", "s").first()["brier"], 0.13)
    empty = spark.createDataFrame([(1, 0.3), (1, 0.4)], "y int, s double")
    assert metrics.roc_auc(empty, "y", "s").first()["auc"] is None


def test_approx_auc_within_bound(spark, sf001):
    exact = jobs.roc_auc(spark, sf001).toPandas().set_index("wave_id").sort_index()
    approx = jobs.approx_roc_auc(spark, sf001).toPandas().set_index("wave_id").sort_index()
    assert (approx["n_pos"] == exact["n_pos"]).all()
    assert (abs(approx["auc"] - exact["auc"]) <= 0.002).all()


def test_auc_is_rank_invariant(spark, sf001):
    clean = jobs.ingest_responses(spark, sf001).withColumn("support_prob", F.exp(F.col("support_prob") * 3))
    a = metrics.roc_auc(clean, "q1_support_binary", "support_prob", ["wave_id"]).toPandas().set_index("wave_id")
    b = jobs.roc_auc(spark, sf001).toPandas().set_index("wave_id")
    assert np.allclose(a.sort_index()["auc"], b.sort_index()["auc"])


def test_recode_hand_cases(spark):
    df = spark.createDataFrame([(0.18,), (0.1801,), (0.2,), (2.5,), (3.5,), (7.0,), (None,)], "x double")
    out = df.select(
        bin_ordinal("x", [0.18, 0.38, 0.58, 0.78], ["a", "b", "c", "d", "e"]).alias("b"),
        to_scale("x").alias("s"),
    ).collect()
    assert [r["b"] for r in out[:2]] == ["a", "b"]
    assert [r["s"] for r in out[2:]] == [1, 2, 4, 5, None]
    codes = spark.createDataFrame([(7,), (12345,)], "n long").select(padded_code("n").alias("c")).collect()
    assert [r["c"] for r in codes] == ["R0007", "R12345"]


def test_respondent_codes_run_without_gaps(spark, sf001):
    out = jobs.assign_respondent_codes(spark, sf001).toPandas()
    for _, g in out.groupby("wave_id"):
        assert sorted(g["row_number"]) == list(range(len(g)))


def test_delivery_qa_and_release(spark, sf001):
    findings = jobs.delivery_qa(spark, sf001).toPandas()
    assert set(findings["check_name"]) <= {"missingness", "range", "consistency", "weight_health", "cell_size",
                                           "precision", "calibration"}
    assert not findings.duplicated(["wave_id", "check_name", "subject"]).any()
    verdict = jobs.qa_verdict(spark, sf001).toPandas().set_index("wave_id")
    for wave, g in findings.groupby("wave_id"):
        assert verdict.loc[wave, "status"] == ("FAIL" if (g["status"] == "error").any() else "PASS")
        assert verdict.loc[wave, "warnings"] == int(((g["status"] == "warn") & g["counted"]).sum())
    release = jobs.survey_release(spark, sf001).toPandas()
    assert (release["released"] == (release["status"] == "PASS")).all()


def _pandas_auc(y, s):
    ranks = pd.Series(s).rank(method="average").to_numpy()
    pos = np.asarray(y) == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_auc_after_a_shuffle_is_exact_and_repeatable(spark, sf001):
    clean = jobs.ingest_responses(spark, sf001)
    shuffled = clean.repartition(7, "response_id").join(
        clean.select("response_id").repartition(5), "response_id"
    )
    first = metrics.roc_auc(shuffled, "q1_support_binary", "support_prob", ["wave_id"]).toPandas()
    second = metrics.roc_auc(shuffled, "q1_support_binary", "support_prob", ["wave_id"]).toPandas()
    rows = clean.where("q1_support_binary IN (0, 1) AND support_prob IS NOT NULL").toPandas()
    for wave, g in rows.groupby("wave_id"):
        want = _pandas_auc(g["q1_support_binary"], g["support_prob"])
        for got in (first, second):
            assert np.isclose(got.loc[got["wave_id"] == wave, "auc"].iloc[0], want)


def test_approx_auc_of_crowded_scores(spark):
    """Made-up scores: nearly all lie close together, and one far away."""
    rows = [(i % 2, 1e-9 * (i * 37 % 1000 + 300 * (i % 2)), 1) for i in range(4000)] + [(1, 1e6, 1), (0, 0.5, 2)]
    df = spark.createDataFrame(rows, "y int, s double, g int")
    exact = {r["g"]: r["auc"] for r in metrics.roc_auc(df, "y", "s", ["g"]).collect()}
    approx = {r["g"]: r["auc"] for r in metrics.approx_roc_auc(df, "y", "s", ["g"]).collect()}
    assert abs(approx[1] - exact[1]) <= 0.002 and approx[2] is exact[2] is None


def test_wave_without_valid_answers_keeps_the_others(spark):
    rows = [(1, 1, 1.0, 0.5), (1, 0, 3.0, 0.5), (2, 9, 1.0, 0.5), (3, 1, 0.0, 0.5)]
    df = spark.createDataFrame(rows, "wave_id int, y int, w double, b double")
    found = {r["wave_id"]: r["weighted"] for r in estimation.compare_estimates(df, "y", "w", ["wave_id"], "b").collect()}
    assert found[1] == 0.25 and found[3] is None


def test_deliveries_that_differ_by_microseconds_have_changed(spark):
    times = "timestamp_micros({})"
    df = spark.sql("SELECT * FROM VALUES (1L, 10, 1000000L), (1L, 11, 1000300L), (2L, 10, 5L), (2L, 11, 5L) t(response_id, received_at, at)")
    df = df.selectExpr("response_id", "received_at", times.format("at") + " AS completed_at")
    assert {r["response_id"]: r["changed"] for r in cleaning.duplicate_deliveries(df).collect()} == {1: True, 2: False}
