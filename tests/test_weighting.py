"""Raking, trimming, diagnostics and weighted estimates against direct computations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from surveyspark.operators import weighting
from surveyspark.plans import jobs
from tests.compare import frames_equal


def _valid(rows):
    return rows[rows["q1_support_binary"].isin([0, 1])]


def _wp(g):
    return float(np.sum(g["weight"] * g["q1_support_binary"]) / np.sum(g["weight"]))


def test_cell_estimates_and_gradient(spark, sf001):
    cells = jobs.cell_estimates(spark, sf001).toPandas()
    assert (cells["n"] >= 10).all()
    assert ((cells["ci_lo"] >= 0) & (cells["ci_hi"] <= 1) & (cells["ci_lo"] <= cells["predicted"])).all()
    grad = jobs.income_gradient(spark, sf001).toPandas()
    both = grad.dropna(subset=["under_40k", "over_80k"])
    assert np.allclose(both["gap"], both["under_40k"] - both["over_80k"])


# Hand cases -------------------------------------------------------------------------------
def _targets(spark, rows):
    return spark.createDataFrame(rows, "var_order int, variable string, category string, share double")


def _rake(spark, data, schema, targets):
    df = spark.createDataFrame(data, schema)
    variables = [c for c in df.columns if c != "g"]
    cells = weighting.raking_cells(df, ["g"], variables)
    return weighting.rake_cells(cells, _targets(spark, targets), ["g"])


def test_rake_one_variable(spark):
    out = _rake(spark, [(1, "a"), (1, "a"), (1, "a"), (1, "b")], "g int, x string",
                [(0, "x", "a", 0.5), (0, "x", "b", 0.5)]).toPandas().set_index("x")
    assert np.isclose(out.loc["a", "raw_weight"], 2 / 3) and np.isclose(out.loc["b", "raw_weight"], 2.0)
    assert int(out["iters"].iloc[0]) == 2


def test_rake_two_by_two(spark):
    data = [(1, "a", "x")] * 4 + [(1, "a", "y")] * 3 + [(1, "b", "x")] * 2 + [(1, "b", "y")]
    targets = [(0, "r", "a", 0.5), (0, "r", "b", 0.5), (1, "c", "x", 0.5), (1, "c", "y", 0.5)]
    out = _rake(spark, data, "g int, r string, c string", targets).toPandas().set_index(["r", "c"])["raw_weight"]
    assert np.allclose([out[("a", "x")], out[("a", "y")], out[("b", "x")], out[("b", "y")]],
                       [0.561862, 0.917517, 1.376276, 2.247449], atol=1e-6)


def test_rake_null_and_empty_levels(spark):
    out = _rake(spark, [(1, "a"), (1, "b"), (1, None), (1, None)], "g int, x string",
                [(0, "x", "a", 0.5), (0, "x", "b", 0.5)]).toPandas()
    by_level = {r["x"]: (r["n"], r["raw_weight"]) for _, r in out.iterrows()}
    assert np.allclose([by_level["a"][1], by_level["b"][1], by_level[None][1]], [2, 2, 1])
    assert by_level[None][0] == 2
    skipped = _rake(spark, [(1, "a"), (1, "a")], "g int, x string",
                    [(0, "x", "a", 0.5), (0, "x", "b", 0.5)]).toPandas()
    assert np.allclose(skipped["raw_weight"], 0.5)


def test_rake_converges_missing_first_margin(spark):
    out = _rake(spark, [(1, "a", "x"), (1, "b", "y")], "g int, r string, c string",
                [(0, "r", "a", 0.5), (0, "r", "b", 0.5), (1, "c", "x", 0.8), (1, "c", "y", 0.2)]).toPandas()
    assert np.allclose(sorted(out["raw_weight"]), [0.4, 1.6])
    assert int(out["iters"].iloc[0]) == 2 and bool(out["converged"].iloc[0])


def test_trim_hand_case(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 4.0), (1, 10.0)], "g int, w double")
    norm = weighting.normalize_weights(df, "w", ["g"], out="nw")
    out = weighting.trim_weights(norm, "nw", ["g"]).orderBy("w").toPandas()
    assert np.allclose(out["trim_lo"].iloc[0], 0.270588, atol=1e-6)
    assert np.allclose(out["trim_hi"].iloc[0], 2.141176, atol=1e-6)
    assert int(out["trimmed"].sum()) == 2
    assert np.allclose(out["weight"], [0.283077, 0.492308, 0.984615, 2.24], atol=1e-6)


def test_diagnostics_and_proportion_hand_case(spark):
    from surveyspark.operators import estimation

    df = spark.createDataFrame([(1, 0.5, 1), (1, 0.5, 0), (1, 1.0, 0), (1, 2.0, 1)], "g int, w double, y int")
    diag = weighting.weight_diagnostics(df, "w", ["g"])
    d = diag.first()
    assert np.isclose(d["deff"], 1.375) and np.isclose(d["eff_n"], 2.9)
    est = estimation.weighted_proportion(df, "y", "w", ["g"], diag).first()
    assert np.isclose(est["p"], 0.625) and np.isclose(est["moe"], 0.557202, atol=1e-6)


def test_composition_share_keeps_missing_in_denominator(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (1, None), (1, None)], "g int, x string")
    targets = _targets(spark, [(0, "x", "a", 0.5), (0, "x", "b", 0.5)])
    out = weighting.composition_bias(df, targets, ["g"]).where(F.col("category") == "a").first()
    assert np.isclose(out["sample_share"], 0.25)


def test_results_ignore_partitioning(spark, sf001):
    a = jobs.weight_and_estimate(spark, sf001).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.weight_and_estimate(spark, sf001).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    frames_equal(a, b, digits=9)
