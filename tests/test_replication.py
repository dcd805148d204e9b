"""Repeated weighting, people over time, the dashboard's figures and release audits against direct computations."""

import hashlib
import json
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from surveyspark.operators import sampling
from surveyspark.plans import dashboard, jobs, people, replication

ANSWER = "q1_support_binary"


def uniform(text):
    return (int(hashlib.md5(text.encode()).hexdigest()[:8], 16) + 0.5) / 2**32


def _times(text):
    k, reached, u = 0, math.exp(-1), uniform(text)
    while u >= reached:
        k += 1
        reached += math.exp(-1) / math.factorial(k)
    return k


def test_bootstrap_errors_match_the_formula_roughly(spark, sf001):
    got = replication.bootstrap_support_errors(spark, sf001).toPandas()
    direct = jobs.weight_and_estimate(spark, sf001).toPandas().set_index("wave_id").loc[got["wave_id"]]
    assert (got["replicates"] == 200).all()
    assert np.allclose(got["weighted"], direct["weighted"]) and np.allclose(got["moe"], direct["moe"])
    assert ((got["boot_se"] / (got["moe"] / 1.96)).between(0.6, 1.5)).all()
    assert (got["ci_lo"] < got["weighted"]).all() and (got["weighted"] < got["ci_hi"]).all()


def test_repeated_samples_look_at_the_start_of_each_order(spark, monkeypatch):
    kept = []
    save = sampling.save_table
    monkeypatch.setattr(sampling, "save_table", lambda df, purpose: kept.append(save(df, purpose)) or kept[-1])
    want = lambda ids, n: {
        (r, u) for r in (1, 2, 3)
        for u in sorted((u for u in ids if uniform(f"sel{r}:{u}") < 0.5), key=lambda u: uniform(f"pick{r}:{u}"))[:n]
    }
    draw = lambda frame, n: sampling.repeated_samples(frame, 3, n, "incl_prob", "unit_id").select("survey", "unit_id").collect()

    frame = spark.range(-5, 20_000).select(F.col("id").alias("unit_id"), F.lit(0.5).alias("incl_prob"))
    assert {tuple(r) for r in draw(frame, 200)} == want(range(-5, 20_000), 200)
    assert len(kept) == 1 and kept[0].count() < 3 * 400

    # Made-up frame of 40 people listed 100 times each: chance leaves the start of an order short of rows.
    copies = frame.where("unit_id between 0 and 39").crossJoin(spark.range(100)).drop("id")
    found = draw(copies, 300)
    assert len(found) == 900 and {tuple(r) for r in found} <= want(range(40), 40)


def test_dashboard_repeats_the_figures_of_its_sources(spark, sf001):
    data = dashboard.dashboard_data(spark, sf001).toPandas()
    assert not data.duplicated(["wave_id", "panel", "series", "category"]).any()
    assert set(data["panel"]) == {
        "support", "worry", "composition", "weights", "subgroup", "stress", "heatmap", "calibration", "qa", "model", "importance"
    }
    panel = lambda name: data[data["panel"] == name].set_index(["wave_id", "series", "category"])
    for row in jobs.subgroup_estimates(spark, sf001).collect():
        found = panel("subgroup").loc[(row["wave_id"], row["variable"], row["category"])]
        assert np.allclose([found["value"], found["moe"]], [row["p"], row["moe"]])
    for row in jobs.compare_estimates(spark, sf001).collect():
        assert np.isclose(panel("support").loc[(row["wave_id"], "policy", "benchmark"), "value"], row["benchmark"])
    findings = jobs.delivery_qa(spark, sf001).toPandas()
    assert len(panel("qa")) == len(findings)
    assert panel("qa")["status"].value_counts().to_dict() == findings["status"].value_counts().to_dict()
    assert data.loc[data["panel"].isin(["model", "importance"]), ["wave_id", "value"]].isna().all(axis=None)
    assert np.isclose(panel("importance")["modelled"].sum(), 1)
    assert pd.notna(panel("heatmap")[["value", "modelled", "ci_lo", "ci_hi"]]).all(axis=None)
