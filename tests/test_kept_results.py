"""Scores, revisions and frame estimates against direct computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyspark.codebook import FEATURES
from surveyspark.plans import jobs, model_run


def test_every_respondent_is_scored(spark, sf001):
    scored = model_run.score_respondents(spark, sf001).toPandas().set_index("response_id")
    matrix = jobs.design_matrix(spark, sf001).toPandas().set_index("response_id").loc[scored.index]
    assert len(scored) == jobs.ingest_responses(spark, sf001).count()
    assert scored[["prob_logit", "prob_rf", "prob_ensemble"]].stack().between(0, 1).all()
    assert np.allclose(scored["prob_ensemble"], (scored["prob_logit"] + scored["prob_rf"]) / 2)
    alike = scored.groupby([matrix[f].fillna(-1) for f in FEATURES])["prob_logit"]
    assert np.allclose(alike.max(), alike.min())
    # An unpenalised intercept makes weighted predictions and answers agree in total.
    asked = matrix["label"].notna()
    answers = (scored["weight"] * matrix["label"])[asked].sum()
    assert np.isclose((scored["weight"] * scored["prob_logit"])[asked].sum(), answers, rtol=1e-5)


def test_new_wave_is_scored_whole(spark, sf001):
    clean = jobs.ingest_responses(spark, sf001)
    newest = clean.agg(F.max("wave_id")).first()[0]
    scored = model_run.score_new_wave(spark, sf001).toPandas()
    expected = {r[0] for r in clean.where(F.col("wave_id") == newest).select("response_id").collect()}
    assert set(scored["response_id"]) == expected and len(scored) == len(expected)
    assert scored["prob_ensemble"].between(0, 1).all()


def test_frame_estimates_cover_every_area(spark, sf001):
    got = model_run.frame_support_estimates(spark, sf001).toPandas().set_index("area_id")
    areas = spark.read.parquet(f"{sf001}/areas.parquet").toPandas()
    frame = spark.read.parquet(f"{sf001}/frame_units.parquet").toPandas()
    assert set(got.index) == set(areas["area_id"]) and got.index.is_unique
    units = frame["area_id"].value_counts().reindex(got.index).fillna(0)
    assert (got["units"] == units).all()
    assert (got["support"].isna() == (units == 0)).all()
    assert got["support"].dropna().between(0, 1, inclusive="neither").all()
