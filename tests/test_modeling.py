"""Models against a direct Newton solution; forest and cross-validation laws; sampling."""

import numpy as np
import pytest

from surveyspark.codebook import FEATURES
from surveyspark.operators import modeling
from surveyspark.plans import jobs
from surveyspark.plans.model_run import load_model, run_models
from surveyspark.sources.versions import current_version
from surveyspark.plans.study import Study


def _newton(x, y, w, iters=50):
    """Minimise 0.5*||beta||^2 + sum(w * logloss) with an unpenalised intercept."""
    xb = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(xb.shape[1])
    pen = np.eye(xb.shape[1])
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = xb.T @ (w * (p - y)) + pen @ beta
        hess = (xb * (w * p * (1 - p))[:, None]).T @ xb + pen
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


@pytest.fixture(scope="module")
def study(spark, sf001):
    return Study(spark, sf001)


def test_weighted_logistic_matches_newton(spark, study):
    train = study.training.toPandas().sort_values("response_id")
    x = train[list(FEATURES)].to_numpy(dtype=float)
    med = np.nanmedian(x, axis=0)
    x = np.where(np.isnan(x), med, x)
    sd = x.std(axis=0)
    x = (x - x.mean(axis=0)) / np.where(sd == 0, 1, sd)
    beta = _newton(x, train["label"].to_numpy(dtype=float), train["weight"].to_numpy(dtype=float))
    got = jobs.fit_weighted_logistic(spark, study.tables.dir).toPandas().set_index("feature")["coef"]
    assert np.isclose(got["intercept"], beta[0], atol=1e-5)
    assert np.allclose(got[list(FEATURES)].to_numpy(), beta[1:], atol=1e-5)


def test_preprocessing_tables(spark, study):
    train = study.training.toPandas()
    med = jobs.median_impute(spark, study.tables.dir).toPandas().set_index("feature")
    for f in FEATURES:
        assert np.isclose(med.loc[f, "median"], np.nanmedian(train[f]))
        assert med.loc[f, "n_missing"] == train[f].isna().sum()
    approx = jobs.approx_median_impute(spark, study.tables.dir).toPandas().set_index("feature")
    for f in FEATURES:
        vals = np.sort(train[f].dropna().to_numpy())
        m = len(vals) - 1
        assert vals[int(np.floor(0.499 * m))] <= approx.loc[f, "median"] <= vals[int(np.ceil(0.501 * m))]
    std = jobs.standardize_features(spark, study.tables.dir).toPandas().set_index("feature")
    imputed = train[list(FEATURES)].fillna(med["median"])
    assert np.allclose(std.loc[list(FEATURES), "mean"], imputed.mean())
    assert np.allclose(std.loc[list(FEATURES), "sd"], imputed.std(ddof=0))


def test_median_averages_middle_pair(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (1.0,), (1.0,), (None,)], "a double")
    out = modeling.feature_medians(df, ["a"]).first()
    assert out["median"] == 0.5 and out["n_missing"] == 1


def test_folds_balanced_and_repeatable(spark, study):
    a = jobs.stratified_folds(spark, study.tables.dir).toPandas()
    for _, g in a.groupby("label"):
        sizes = g["fold"].value_counts()
        assert sizes.max() - sizes.min() <= 1 and set(sizes.index) == set(range(5))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.stratified_folds(spark, study.tables.dir).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    merged = a.merge(b, on="response_id")
    assert (merged["fold_x"] == merged["fold_y"]).all()


def test_forest_laws(spark, study):
    imp = jobs.forest_importance(spark, study.tables.dir).toPandas()
    assert len(imp) == 15 and (imp["importance"] >= 0).all()
    assert abs(imp["importance"].sum() - 1) < 1e-9
    assert list(imp.sort_values("rank")["importance"]) == sorted(imp["importance"], reverse=True)
    preds = study.predictions().toPandas()
    for c in ("prob_logit", "prob_rf", "prob_ensemble"):
        assert ((preds[c] > 0) & (preds[c] < 1)).all()


def test_cross_validation_beats_chance(spark, study):
    cv = jobs.cross_validated_auc(spark, study.tables.dir).toPandas()
    assert len(cv) == 10
    assert cv.groupby("model")["auc"].mean().min() > 0.5


def test_coefficients_ranked(spark, study):
    out = jobs.logistic_coefficients(spark, study.tables.dir).toPandas().sort_values("rank")
    assert len(out) == 15 and list(out["coef"]) == sorted(out["coef"], reverse=True)
    assert np.allclose(out["odds_ratio"], np.exp(out["coef"]))
    assert ((out["coef"] > 0) == (out["direction"] == "up")).all()


def test_exact_sample_refuses_short_frame(spark, sf0001):
    with pytest.raises(ValueError):
        jobs.exact_random_sample(spark, sf0001)


def test_panel_sample_is_subset_of_poisson(spark, sf001):
    drawn = jobs.poisson_sample(spark, sf001).toPandas()
    picked = jobs.draw_panel_sample(spark, sf001).toPandas()
    assert len(picked) == 1200 and set(picked["unit_id"]) <= set(drawn["unit_id"])
    assert ((drawn["incl_prob"] >= 0.001) & (drawn["incl_prob"] <= 0.99)).all()


def test_model_run_is_kept_and_scores_every_respondent(spark, study, tmp_path):
    out = str(tmp_path / "run")
    cells = run_models(spark, study.tables.dir, out)
    out = current_version(spark, out)
    predictions = spark.read.parquet(f"{out}/predictions")
    assert predictions.count() == study.clean.count() > study.training.count()
    assert {r["model"]: r["folds"] for r in spark.read.parquet(f"{out}/metrics").collect()} == {"logit": 5, "forest": 5}
    kept = predictions.toPandas().set_index("response_id")
    for name, column in (("logistic", "prob_logit"), ("forest", "prob_rf")):
        model, preprocessing = load_model(spark, out, name)
        again = modeling.predict_probability(model, preprocessing, study.matrix, "p", standardize=name == "logistic")
        again = again.toPandas().set_index("response_id")["p"]
        assert np.allclose(again.loc[kept.index], kept[column], atol=1e-12)
    assert np.allclose(kept["prob_ensemble"], (kept["prob_logit"] + kept["prob_rf"]) / 2)

    valid = kept[kept["label"].notna() & kept["region"].notna() & kept["income"].notna()]
    for row in cells.collect():
        group = valid[(valid["wave_id"] == row["wave_id"]) & (valid["region"] == row["region"])
                      & (valid["income"] == row["income"])]
        assert row["n"] == len(group)
        assert np.isclose(row["observed"], np.average(group["label"], weights=group["weight"]))
        assert np.isclose(row["predicted"], np.average(group["prob_ensemble"], weights=group["weight"]))
