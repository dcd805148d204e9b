"""Every figure of the results dashboard, for all waves, as one long table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.operators import estimation, modeling
from surveyspark.plans import jobs, model_run
from surveyspark.plans.study import WAVE, Study
from surveyspark.session import save_table

FIGURES = ("value", "target", "moe", "status", "modelled", "ci_lo", "ci_hi")
WEIGHT_FIGURES = ("n", "iters", "deff", "eff_n", "weight_min", "weight_max")


def _panel(rows: DataFrame, panel: str, series: Column | str, category: Column | str, **figures: Column | str) -> DataFrame:
    """One row per figure; a text names a column, and figures that a panel lacks are null."""
    column = lambda c: F.col(c) if isinstance(c, str) else c
    kind = lambda name: "string" if name == "status" else "double"
    return rows.select(
        (F.col("wave_id") if "wave_id" in rows.columns else F.lit(None)).cast("bigint").alias("wave_id"),
        F.lit(panel).alias("panel"),
        column(series).alias("series"),
        column(category).cast("string").alias("category"),
        *[column(figures.get(name, F.lit(None))).cast(kind(name)).alias(name) for name in FIGURES],
    )


def _long(rows: DataFrame, names: tuple[str, ...], *keep: str) -> DataFrame:
    """One row per figure in `names`: the columns to keep, figure and value."""
    pairs = [F.struct(F.lit(n).alias("figure"), F.col(n).cast("double").alias("value")) for n in names]
    return rows.select(*keep, F.inline(F.array(*pairs)))


def dashboard_panels(study: Study) -> list[DataFrame]:
    """The dashboard's panels. The study should have its weighted table and training rows written."""
    moe = study.weighted_support().select(*WAVE, F.lit("weighted").alias("figure"), "moe")
    support = _long(study.weighting.compare(), ("unweighted", "weighted", "benchmark"), *WAVE).join(moe, [*WAVE, "figure"], "left")
    worry = estimation.frequency_table(study.weighted, ["q2_worry"], WAVE, "weight")
    scored = study.scored(study.weighted_matrix(*jobs.CELLS))
    metrics = _long(jobs.model_metrics(study), ("auc", "brier"), "model")
    importance = modeling.importance_table(study.forest[0], study.spark)
    return [
        _panel(support, "support", F.lit("policy"), "figure", value="value", moe="moe"),
        _panel(worry, "worry", "variable", "category", value="share"),
        _panel(jobs.sample_composition(study), "composition", "variable", "category", value="sample_share", target="pop_share"),
        _panel(_long(study.summary, WEIGHT_FIGURES, *WAVE, "moe"), "weights", F.lit("all"), "figure", value="value", moe="moe"),
        _panel(jobs.support_by_subgroup(study), "subgroup", "variable", "category", value="p", moe="moe"),
        _panel(jobs.support_by_stress_level(study), "stress", F.lit("stress"), "stress", value="p", moe="moe"),
        _panel(
            model_run.modelled_cells(study, scored), "heatmap", "region", "income",
            value="observed", modelled="predicted", ci_lo="ci_lo", ci_hi="ci_hi",
        ),
        _panel(study.calibration(), "calibration", "variable", "category", value="weighted_share", target="target"),
        _panel(jobs.delivery_findings(study), "qa", "check_name", "subject", value="value", target="threshold", status="status"),
        _panel(metrics, "model", "model", "figure", modelled="value"),
        _panel(importance, "importance", F.lit("forest"), "feature", modelled="importance"),
    ]


def dashboard_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per figure, written for the dashboard. Figures of the models, which pool all waves, have no wave."""
    study = Study(spark, tables_dir).keep_training()
    study.fit_models()
    return save_table(reduce(DataFrame.unionByName, dashboard_panels(study)), "dashboard")
