"""Approximate jobs stay within their stated error bounds; composition laws hold."""

import numpy as np
import pandas as pd

from surveyspark.plans import jobs


def _within_rank(sorted_values: np.ndarray, value: float, q: float) -> bool:
    n = len(sorted_values)
    target = q * (n - 1)
    positions = np.flatnonzero(np.isclose(sorted_values, value, rtol=0, atol=1e-12))
    return len(positions) > 0 and np.min(np.abs(positions - target)) <= 0.001 * n + 1


def test_weight_quantiles_within_rank_error(spark, sf001):
    weights = jobs.trim_weights(spark, sf001).toPandas()
    got = jobs.approx_weight_quantiles(spark, sf001).toPandas()
    for wave, g in got.groupby("wave_id"):
        sorted_w = np.sort(weights.loc[weights["wave_id"] == wave, "weight"].to_numpy())
        g = g.sort_values("q")
        assert list(g["q"]) == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
        assert (np.diff(g["value"]) >= 0).all()
        for q, v in zip(g["q"], g["value"]):
            assert _within_rank(sorted_w, v, q), (wave, q, v)


def test_approx_trim_bounds_within_rank_error(spark, sf001):
    norm = jobs.normalize_weights(spark, sf001).toPandas()
    got = jobs.approx_trim_weights(spark, sf001).toPandas()
    for wave, g in got.groupby("wave_id"):
        sorted_w = np.sort(norm.loc[norm["wave_id"] == wave, "weight"].to_numpy())
        lo, hi = g["trim_lo"].iloc[0], g["trim_hi"].iloc[0]
        assert _within_rank(sorted_w, lo, 0.05) and _within_rank(sorted_w, hi, 0.95)
        assert np.isclose(g["weight"].mean(), 1.0)
        merged = g.merge(norm, on=["response_id", "wave_id"], suffixes=("", "_norm"))
        assert (merged["trimmed"] == ((merged["weight_norm"] < lo) | (merged["weight_norm"] > hi))).all()


def test_distinct_units_within_bound(spark, sf001):
    clean = jobs.ingest_responses(spark, sf001).toPandas()
    exact = clean.dropna(subset=["area_id"]).groupby(["wave_id", "area_id"])["unit_id"].nunique()
    got = jobs.approx_distinct_units(spark, sf001).toPandas().set_index(["wave_id", "area_id"])["units"]
    both = pd.concat([exact.rename("exact"), got.rename("approx")], axis=1)
    assert both.notna().all().all()
    allowed = np.maximum(0.02 * both["exact"], 2)
    assert ((both["approx"] - both["exact"]).abs() <= allowed).all()


def test_source_composition_reproduces_wave_composition(spark, sf001):
    by_source = jobs.source_composition_bias(spark, sf001).toPandas()
    by_wave = jobs.composition_bias(spark, sf001).toPandas().set_index(["wave_id", "variable", "category"])
    pooled = (
        by_source.assign(hits=by_source["sample_share"] * by_source["n"])
        .groupby(["wave_id", "variable", "category"])
        .apply(lambda g: g["hits"].sum() / g["n"].sum(), include_groups=False)
    )
    assert np.allclose(pooled.sort_index(), by_wave["sample_share"].sort_index())
