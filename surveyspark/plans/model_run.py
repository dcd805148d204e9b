"""A model run that is kept: fitted models, their preprocessing, metrics, predictions and cells."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.codebook import DEMOGRAPHICS, FEATURES, INDICATORS, LABELS, OUTCOME
from surveyspark.functions.columns import clean_label
from surveyspark.operators import estimation, modeling
from surveyspark.operators.forest import Forest
from surveyspark.plans import jobs
from surveyspark.plans.study import WAVE, Study
from surveyspark.session import scratch_path
from surveyspark.sources.files import write_table
from surveyspark.sources.versions import new_version

MODELS = {"logistic": LogisticRegressionModel, "forest": Forest}


def run_models(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Fit both weighted models of support, cross-validate them and score every respondent.

    Writes a new version below `out_dir` with logistic/ and forest/, each with model/ and preprocessing/; metrics/,
    the mean and deviation of each model's cross-validated AUC; predictions/, one row per clean
    response, also those without a valid answer; and cells/, support by region and income
    from the ensemble, which are returned.
    """
    study = Study(spark, tables_dir).keep_training()
    study.fit_models()
    with new_version(spark, out_dir) as version:
        for name in MODELS:
            save_model(study, version, name)
        write_table(jobs.mean_auc(jobs.cross_validate(study.training.drop("weight"))), f"{version}/metrics")
        write_table(study.scored(study.weighted_matrix("response_id", *jobs.CELLS)), f"{version}/predictions")
        write_table(modelled_cells(study, spark.read.parquet(f"{version}/predictions")), f"{version}/cells")
    return spark.read.parquet(f"{version}/cells")


def modelled_cells(study: Study, predictions: DataFrame) -> DataFrame:
    """Observed and ensemble-modelled support by region and income."""
    return estimation.cell_estimates(
        predictions, OUTCOME, "prob_ensemble", "weight", WAVE, jobs.CELLS, study.deff_rounded()
    )


def save_model(study: Study, out_dir: str, name: str) -> None:
    """Write the study's model `name` (a key of `MODELS`) with its medians, means and scales."""
    model, preprocessing = getattr(study, name)
    model.save(f"{out_dir}/{name}/model")
    write_table(preprocessing.table(study.spark), f"{out_dir}/{name}/preprocessing")


def load_model(spark: SparkSession, out_dir: str, name: str) -> tuple:
    """The model `name` (a key of `MODELS`) saved in `out_dir`, with its preprocessing."""
    preprocessing = spark.read.parquet(f"{out_dir}/{name}/preprocessing")
    return MODELS[name].load(f"{out_dir}/{name}/model"), modeling.Preprocessing.read(preprocessing)


def model_and_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support by region and income from a new model run, kept in the session's shared folder."""
    return run_models(spark, tables_dir, scratch_path(spark, "model-run"))


def fit_weighted_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the weighted logistic model, which is kept in the session's shared folder."""
    study = Study(spark, tables_dir).keep_training()
    save_model(study, scratch_path(spark, "logistic-model"), "logistic")
    return modeling.coefficient_table(study.logistic[0], spark, FEATURES, intercept=True)


PROBABILITIES = ("prob_logit", "prob_rf", "prob_ensemble")


def score_respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean response's probability of support, also without a valid answer.

    The clean responses are written with their weight and the probabilities.
    """
    study = Study(spark, tables_dir).keep_training()
    matrix = modeling.design_matrix(study.weighted, keys=study.weighted.columns)
    path = scratch_path(spark, "scored-respondents")
    write_table(study.scored(matrix).drop(*FEATURES, "label"), path)
    return spark.read.parquet(path).select("response_id", *WAVE, "weight", *PROBABILITIES)


def score_new_wave(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest wave's probabilities of support under models fitted on all earlier waves.

    The models are kept, and score as read back. With a single wave there are no rows.
    """
    study = Study(spark, tables_dir).keep_training()
    newest = study.clean.agg(F.max("wave_id")).first()[0]
    study.__dict__["training"] = study.training.where(F.col("wave_id") < newest)
    if study.training.isEmpty():
        none = study.clean.where(F.lit(False)).select("response_id")
        return none.select("response_id", *[F.lit(None).cast("double").alias(p) for p in PROBABILITIES])
    study.fit_models()
    out_dir = scratch_path(spark, "past-models")
    for name in MODELS:
        save_model(study, out_dir, name)
        study.__dict__[name] = load_model(spark, out_dir, name)
    arrived = study.weighted_matrix("response_id").where(F.col("wave_id") == newest)
    return study.scored(arrived).select("response_id", *PROBABILITIES)


def frame_support_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean modelled support of the people that the sampling frame lists in each area.

    The model knows demographics only. People of an area who share them share their
    probability, so the frame is counted into such groups before it is scored.
    """
    indicators = [i for i in INDICATORS if i[1] in DEMOGRAPHICS]
    features = [name for name, _, _ in indicators]
    study = Study(spark, tables_dir).keep_training()
    model, preprocessing = modeling.fit_logistic(study.training, features, weight="weight")
    labels = [clean_label(v, LABELS[v], dash_fix=(v == "income")).alias(v) for v in DEMOGRAPHICS]
    people = study.tables.frame_units.select("area_id", *labels).groupBy("area_id", *DEMOGRAPHICS).agg(
        F.count(F.lit(1)).alias("units")
    )
    matrix = modeling.design_matrix(
        people.withColumn(OUTCOME, F.lit(None).cast("int")), ("area_id", "units"), indicators, (), order=features
    )
    scored = modeling.predict_probability(model, preprocessing, matrix, "p", features, standardize=True)
    areas = scored.groupBy("area_id").agg(
        F.sum("units").alias("units"), (F.sum(F.col("p") * F.col("units")) / F.sum("units")).alias("support")
    )
    return study.tables.areas.select("area_id").join(areas, "area_id", "left").select(
        "area_id", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"), "support"
    )
