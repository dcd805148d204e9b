"""Studies that weight and estimate a survey many times over, to learn how far its estimates can be trusted.

Each repetition is one more group of raking cells. Respondents are read once and counted into the
cells of all repetitions; raking, trimming and estimation then run on cells only, in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.codebook import BENCHMARK, INDICATORS, LABELS, OUTCOME
from surveyspark.functions.columns import clean_label, key_uniform, poisson_count
from surveyspark.operators import modeling, sampling
from surveyspark.operators.weighting import Margins
from surveyspark.plans.study import WAVE, Study, score_known_model
from surveyspark.plans.weighting import WeightedSurvey, add_cells, count_cells
from surveyspark.session import save_table

REPLICATES = 200
SURVEYS = 100
RESPONDENTS = 1200


def _spread(rows: DataFrame, key: str) -> DataFrame:
    """Rows dealt to as many tasks as a shuffle has, since each of them is about to become many."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def _summaries(counts: DataFrame, margins: Margins, by: list[str]) -> DataFrame:
    """Weight and estimate every group of `by` from its cells, spread over as many tasks as a shuffle has.

    The cells are small, so that Spark would otherwise rake all groups in one task.
    """
    tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return WeightedSurvey(None, margins, by, counts=counts.repartition(tasks, *by)).summary()


def replicate_estimates(study: Study, replicates: int = REPLICATES) -> DataFrame:
    """Estimates per wave and replicate. Replicate 0 is the survey itself; in the others each response counts 0, 1, 2, ... times."""
    keys = [*WAVE, "replicate"]
    rows = _spread(study.clean.select(*WAVE, "response_id", *study.core_variables, OUTCOME, BENCHMARK), "response_id")
    rows = rows.withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates))))
    rows = rows.withColumn("draw", key_uniform(F.concat(F.lit("boot"), F.col("replicate").cast("string")), "response_id"))
    rows = rows.withColumn("times", F.when(F.col("replicate") == 0, 1).otherwise(poisson_count(F.col("draw"))))
    counts = save_table(count_cells(rows.where("times > 0"), [*keys, *study.core_variables], times="times"), "replicates")
    return _summaries(counts, study.core_margins, keys)


def bootstrap_support_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wave: weighted support with its margin of error, and the spread of the support over bootstrap replicates."""
    found = replicate_estimates(Study(spark, tables_dir))
    itself, again = F.col("replicate") == 0, F.when(F.col("replicate") > 0, F.col("weighted"))
    limits = F.percentile(again, [0.025, 0.975])
    return found.groupBy(*WAVE).agg(
        F.max(F.when(itself, F.col("weighted"))).alias("weighted"),
        F.max(F.when(itself, F.col("moe"))).alias("moe"),
        F.count(again).alias("replicates"),
        F.stddev_pop(again).alias("boot_se"),
        limits[0].alias("ci_lo"),
        limits[1].alias("ci_hi"),
    )


def source_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wave and panel source: weighted support with and without the source's interviews."""
    study = Study(spark, tables_dir)
    variables = study.core_variables
    counts = save_table(count_cells(study.clean, [*WAVE, "panel_source", *variables]), "cells-by-source")
    sources = counts.groupBy(*WAVE, "panel_source").agg(F.sum("n").alias("n_source"))
    left_out = sources.select(*WAVE, F.col("panel_source").alias("without"))
    rest = counts.join(left_out, WAVE).where("panel_source <> without")
    rest = add_cells(rest, [*WAVE, "without", *variables])
    all_sources = _summaries(add_cells(counts, [*WAVE, *variables]), study.core_margins, WAVE)
    others = _summaries(rest, study.core_margins, [*WAVE, "without"]).select(
        *WAVE, F.col("without").alias("panel_source"), F.col("weighted").alias("weighted_without"), F.col("moe").alias("moe_without")
    )
    found = sources.join(all_sources.select(*WAVE, "weighted"), WAVE).join(others, [*WAVE, "panel_source"], "left")
    return found.select(
        *WAVE, "panel_source", "n_source", "weighted", "weighted_without", "moe_without",
        (F.col("weighted") - F.col("weighted_without")).alias("influence"),
    )


def repeated_survey_study(spark: SparkSession, tables_dir: str, surveys: int = SURVEYS) -> DataFrame:
    """The sampling frame as a population with known answers, surveyed many times through the biased panel.

    Per survey: support among its respondents, after weighting, and whether the interval covers the truth.
    """
    study = Study(spark, tables_dir)
    labels = {v: clean_label(v, LABELS[v], dash_fix=(v == "income")) for v in ("age", "gender", "educ", "region", "income")}
    units = study.tables.frame_units.select("unit_id", *[c.alias(v) for v, c in labels.items()])
    indicators = [i for i in INDICATORS if i[1] in labels]
    matrix = modeling.design_matrix(
        units.withColumn(OUTCOME, F.lit(None).cast("int")), units.columns, indicators, (), order=[i[0] for i in indicators]
    )
    people = score_known_model(matrix, study.tables.coefficients).withColumn(
        OUTCOME, (key_uniform("answer", "unit_id") < F.col("score")).cast("int")
    )
    people = sampling.inclusion_probability(people.select(*units.columns, OUTCOME), study.tables.selection_factors)
    people = save_table(_spread(people.withColumn(BENCHMARK, F.lit(None).cast("double")), "unit_id"), "population")
    truth = people.agg(F.avg(OUTCOME).alias("true_support"))

    respondents = sampling.repeated_samples(people, surveys, RESPONDENTS, "incl_prob", "unit_id")
    counts = save_table(count_cells(respondents, ["survey", *study.core_variables]), "surveys")
    found = _summaries(counts, study.core_margins, ["survey"])
    return found.crossJoin(truth).select(
        "survey", "n", "true_support", "unweighted", "weighted", "moe",
        (F.abs(F.col("weighted") - F.col("true_support")) <= F.col("moe")).alias("covered"),
    )


def survey_quality(repeated: DataFrame) -> DataFrame:
    """One row over the surveys of `repeated_survey_study`: mean error with and without weighting, and how often intervals cover the truth."""
    error = lambda estimate: F.avg(F.col(estimate) - F.col("true_support"))
    return repeated.agg(
        error("unweighted").alias("unweighted_error"),
        error("weighted").alias("weighted_error"),
        F.avg(F.col("covered").cast("double")).alias("coverage"),
    )


def weight_with_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wave: support weighted to the income shares too, after filling in missing incomes.

    A missing income is that of the person's listing in the frame, or else the median band of the
    wave. The filled responses are written with their weight and the origin of their income.
    """
    study = Study(spark, tables_dir)
    bands = LABELS["income"]
    listed = study.tables.frame_units.select("unit_id", clean_label("income", bands, dash_fix=True).alias("listed"))
    below, median = F.lit(0), F.lit(None).cast("string")
    reached = []
    for band in bands:
        below = below + F.count_if(F.col("income") == band)
        reached.append((2 * below >= F.count("income"), band))
    for enough, band in reversed(reached):
        median = F.when(enough, F.lit(band)).otherwise(median)
    medians = study.clean.groupBy(*WAVE).agg(F.when(F.count("income") > 0, median).alias("median"))
    rows = study.clean.join(listed, "unit_id", "left").join(medians, WAVE)
    origin = F.when(F.col("income").isNotNull(), "answer").when(F.col("listed").isNotNull(), "frame").when(F.col("median").isNotNull(), "median")
    filled = rows.withColumns({"income_from": origin, "income": F.coalesce("income", "listed", "median")})
    filled = save_table(filled.select(*study.clean.columns, "income_from"), "filled-incomes")
    survey = WeightedSurvey(filled, study.full_margins, WAVE)
    written = save_table(survey.rows(["weight"]), "weighted-with-income")
    origins = written.groupBy(*WAVE).agg(
        *[F.count_if(F.col("income_from") == o).alias(f"from_{o}") for o in ("frame", "median")]
    )
    core = study.summary.select(*WAVE, F.col("weighted").alias("weighted_core"))
    return survey.summary().join(origins, WAVE).join(core, WAVE).select(
        *WAVE, "n", "from_frame", "from_median", "converged", "deff", "weighted", "moe", "weighted_core",
        (F.col("weighted") - F.col("weighted_core")).alias("shift"),
    )
