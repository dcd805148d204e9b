"""Named survey jobs: each takes a session and a folder of source tables.

Every job reads the whole source tables (or tables Spark derives from them)
and returns a DataFrame; nothing is collected except small dimension tables
and fitted model parameters.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.codebook import (
    BENCHMARK,
    CORE_COLUMNS,
    DEMOGRAPHICS,
    FEATURES,
    LABEL_COLUMNS,
    LABELS,
    LIKERT_CUTS,
    OUTCOME,
    SCALES,
)
from surveyspark.functions.columns import bin_ordinal, clean_label, in_range, padded_code, to_scale
from surveyspark.operators import (
    association,
    cleaning,
    estimation,
    metrics,
    modeling,
    quality,
    ranking,
    sampling,
    weighting,
)
from surveyspark.plans.study import WAVE, Study, load_margins, score_known_model
from surveyspark.session import save_table
from surveyspark.sources.tables import Tables

STRESS, CONFIDENCE = "q3_financial_stress", "q4_econ_confidence"
SAMPLE_SIZE = 1200


# Cleaning ----------------------------------------------------------------------
def ingest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Study(spark, tables_dir).clean


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.duplicate_deliveries(Tables(spark, tables_dir).responses)


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.label_variants(Tables(spark, tables_dir).responses)


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cleaning.quarantine_report(t.responses, t.waves)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study(spark, tables_dir)
    return cleaning.late_arrivals(s.clean, s.waves)


def domain_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["response_id", "wave_id", "age", "gender", "educ", "region", "income", OUTCOME, "q2_worry",
            STRESS, CONFIDENCE, BENCHMARK]
    return Study(spark, tables_dir).clean.where(F.col(OUTCOME).isin(0, 1)).select(*cols)


def load_margins_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_margins(Tables(spark, tables_dir).margins, "core")


# Frame and panel ------------------------------------------------------------------
def _frame_with_prob(t: Tables) -> DataFrame:
    return sampling.inclusion_probability(t.frame_units, t.selection_factors)


def inclusion_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _frame_with_prob(Tables(spark, tables_dir)).select("unit_id", "incl_prob")


def poisson_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    framed = _frame_with_prob(Tables(spark, tables_dir))
    return sampling.poisson_sample(framed, "incl_prob", "unit_id").select("unit_id", "incl_prob", "u")


def exact_random_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    drawn = poisson_sample(spark, tables_dir)
    return sampling.sample_exact(drawn, SAMPLE_SIZE, "unit_id").select("unit_id", "pick_rank", "u_pick")


def draw_panel_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    framed = _frame_with_prob(Tables(spark, tables_dir))
    drawn = sampling.poisson_sample(framed, "incl_prob", "unit_id", out="_u_sel")
    picked = sampling.sample_exact(drawn, SAMPLE_SIZE, "unit_id")
    columns = ["unit_id", "listing_key", "area_id", "age", "gender", "educ", "region", "income", "incl_prob"]
    return save_table(picked.select(columns), "panel-sample")


def expected_sample_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sampling.expected_sample_size(_frame_with_prob(t), t.areas)


def frame_composition_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = weighting.composition_bias(t.frame_units, load_margins(t.margins, "full"), [])
    return out.select("variable", "category", F.col("sample_share").alias("frame_share"), "pop_share", "gap",
                      "direction", "flagged")


def area_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area: listed units, units with a clean response, their interviews, and coverage.

    Responses are first reduced to one row per unit (map-side combined), so the
    join with the frame is unit-to-unit and a hot area costs no more than any.
    """
    s = Study(spark, tables_dir)
    frame = s.tables.frame_units.select("unit_id", "area_id")
    per_unit = s.clean.where(F.col("unit_id").isNotNull()).groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("_interviews")
    )
    responding = per_unit.join(frame, "unit_id").groupBy("area_id").agg(
        F.count(F.lit(1)).alias("_responding"), F.sum("_interviews").alias("_interviews")
    )
    listed = frame.groupBy("area_id").agg(F.count(F.lit(1)).alias("_listed"))
    out = s.tables.areas.select("area_id").join(listed, "area_id", "left").join(responding, "area_id", "left")
    units = F.coalesce(F.col("_listed"), F.lit(0)).cast("long")
    resp = F.coalesce(F.col("_responding"), F.lit(0)).cast("long")
    return out.select(
        "area_id",
        units.alias("frame_units"),
        resp.alias("responding_units"),
        F.coalesce(F.col("_interviews"), F.lit(0)).cast("long").alias("interviews"),
        F.when(units > 0, resp / units).alias("coverage"),
    )


def approx_distinct_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = Study(spark, tables_dir).clean.where(F.col("area_id").isNotNull())
    return clean.groupBy("wave_id", "area_id").agg(
        F.approx_count_distinct("unit_id", 0.004).cast("long").alias("units")
    )


# Recodes --------------------------------------------------------------------------
def design_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Study(spark, tables_dir).matrix


def score_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study(spark, tables_dir)
    matrix = modeling.design_matrix(s.clean)
    return score_known_model(matrix, s.tables.coefficients).select("response_id", "wave_id", "score")


def likert_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = Study(spark, tables_dir).clean.where(F.col(BENCHMARK).isNotNull())
    expected = bin_ordinal(BENCHMARK, LIKERT_CUTS, LABELS["q1_policy_likert"])
    return clean.select(
        "response_id",
        BENCHMARK,
        expected.alias("likert_expected"),
        F.coalesce(expected == F.col("q1_policy_likert"), F.lit(False)).alias("agrees"),
    )


def scale_rounding(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = Study(spark, tables_dir).clean.where(F.col(BENCHMARK).isNotNull())
    p = F.col(BENCHMARK)
    return clean.select(
        "response_id",
        to_scale((F.lit(1.0) - p) * F.lit(3.0) + F.lit(2.0)).alias("stress_expected"),
        to_scale(p * F.lit(3.0) + F.lit(1.0)).alias("confidence_expected"),
    )


def assign_respondent_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = Study(spark, tables_dir).clean.select("response_id", "wave_id", "completed_at")
    numbered = ranking.row_numbers(clean, WAVE, [F.col("completed_at"), F.col("response_id")])
    return numbered.select("response_id", "wave_id", "row_number", padded_code("row_number").alias("respondent_code"))


# Weighting --------------------------------------------------------------------------
def rake_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = Study(spark, tables_dir).weighting.rows(["raw_weight", "iters", "converged"])
    return rows.select("response_id", "wave_id", "raw_weight", F.col("iters").cast("int"), "converged")


def raking_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Study(spark, tables_dir).weighting.trace()


def raking_convergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wave: raking sweeps, convergence, the last change, and the category still moving most.

    A wave that does not converge usually has a margin the sample cannot meet
    (for example, a category with few respondents); the category whose last
    multiplier is furthest from 1 points at it.
    """
    return Study(spark, tables_dir).weighting.convergence()


def normalize_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = Study(spark, tables_dir).weighting.rows(["norm_weight"])
    return rows.select("response_id", "wave_id", F.col("norm_weight").alias("weight"))


def trim_weights(spark: SparkSession, tables_dir: str, approximate: bool = False) -> DataFrame:
    rows = Study(spark, tables_dir, approximate_trim=approximate).weighting.rows(
        ["trim_lo", "trim_hi", "trimmed", "weight"]
    )
    return rows.select("response_id", "wave_id", "trim_lo", "trim_hi", "trimmed", "weight")


def approx_trim_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trim_weights(spark, tables_dir, approximate=True)


def weight_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Study(spark, tables_dir).diagnostics


def approx_weight_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    qs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    weighted = Study(spark, tables_dir).weighted
    per_wave = weighted.groupBy(*WAVE).agg(F.percentile_approx("weight", qs, 10_000).alias("_v"))
    return per_wave.select(
        *WAVE, F.posexplode("_v").alias("_i", "value")
    ).select(*WAVE, F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), "value")


def weight_and_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Study(spark, tables_dir).summary


def calibration_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study(spark, tables_dir)
    return s.calibration()


def trimmed_margin_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wave and core category: the gap to the population share after raking and after trimming.

    Trimming caps extreme weights at the cost of margin accuracy; added_error
    shows how much each category pays.
    """
    s = Study(spark, tables_dir)
    return s.weighting.trimming_cost(s.core_targets)


def composition_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_composition(Study(spark, tables_dir))


def sample_composition(s: Study) -> DataFrame:
    """Each wave's unweighted category shares against the population's."""
    out = weighting.composition_bias(s.clean, s.full_targets, WAVE, variables=s.full_variables)
    return out.select(*WAVE, "variable", "category", "sample_share", "pop_share", "gap", "direction", "flagged")


def source_composition_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study(spark, tables_dir)
    out = weighting.composition_bias(s.clean, s.full_targets, [*WAVE, "panel_source"], variables=s.full_variables)
    return out.select(*WAVE, "panel_source", "variable", "category", F.col("rows").alias("n"), "sample_share",
                      "pop_share", "gap", "flagged")


# Estimates ----------------------------------------------------------------------------
def weighted_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Study(spark, tables_dir).weighted_support()


def compare_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Study(spark, tables_dir).weighting.compare()


def subgroup_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return support_by_subgroup(Study(spark, tables_dir))


def support_by_subgroup(s: Study) -> DataFrame:
    """Weighted support per level of the demographics that reports break down by."""
    return estimation.subgroup_estimates(s.weighted, OUTCOME, "weight", WAVE, ["age", "educ", "income", "region"],
                                         s.diagnostics)


def support_by_stress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return support_by_stress_level(Study(spark, tables_dir))


def support_by_stress_level(s: Study) -> DataFrame:
    """Weighted support per valid level of financial stress."""
    level = F.when(in_range(STRESS, 1, 5), F.col(STRESS)).cast("int")
    return estimation.level_estimates(s.weighted, OUTCOME, "weight", WAVE, level, "stress", s.diagnostics)


def area_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study(spark, tables_dir)
    return estimation.level_estimates(s.weighted, OUTCOME, "weight", WAVE, F.col("area_id"), "area_id",
                                      s.diagnostics, keep_null=True)


def frequency_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study(spark, tables_dir)
    return estimation.frequency_table(s.weighted, LABEL_COLUMNS, WAVE, "weight")


CELLS = ["region", "income"]


def cell_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study(spark, tables_dir)
    scored = score_known_model(s.weighted_matrix(*CELLS), s.tables.coefficients)
    return estimation.cell_estimates(scored, OUTCOME, "score", "weight", WAVE, CELLS, s.deff_rounded())


INCOME_COLUMNS = (("Under $40k", "under_40k"), ("$40k–$80k", "mid_40_80k"), ("Over $80k", "over_80k"))


def income_gradient(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = cell_estimates(spark, tables_dir)
    return estimation.cell_contrast(cells, WAVE, "region", "income", "observed", INCOME_COLUMNS,
                                    high="Under $40k", low="Over $80k")


def weighted_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Study(spark, tables_dir).weighting.crosstab("age", "educ")


def wave_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    est = Study(spark, tables_dir).weighted_support().select("wave_id", "p", "moe")
    return estimation.sequential_change(est, "wave_id")


def _stress_support(clean: DataFrame, *others: str) -> DataFrame:
    return clean.select(
        *WAVE,
        *others,
        F.when(in_range(STRESS, 1, 5), F.col(STRESS)).alias("_stress"),
        F.when(F.col(OUTCOME).isin(0, 1), F.col(OUTCOME)).alias("_support"),
    )


def _confidence_stress(clean: DataFrame, *others: str) -> DataFrame:
    return clean.select(
        *WAVE,
        *others,
        F.when(in_range(CONFIDENCE, 1, 5), F.col(CONFIDENCE)).alias("_confidence"),
        F.when(in_range(STRESS, 1, 5), F.col(STRESS)).alias("_stress"),
    )


def pearson_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = Study(spark, tables_dir).clean
    return association.pearson(_stress_support(clean), "_stress", "_support", WAVE)


def spearman_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = Study(spark, tables_dir).clean
    return association.spearman_of_scales(_confidence_stress(clean), "_confidence", "_stress", WAVE)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.roc_auc(Study(spark, tables_dir).clean, OUTCOME, BENCHMARK, WAVE)


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_roc_auc(Study(spark, tables_dir).clean, OUTCOME, BENCHMARK, WAVE)


def brier_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.brier_score(Study(spark, tables_dir).clean, OUTCOME, BENCHMARK, WAVE)


# Quality checks ------------------------------------------------------------------------
def missingness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_missing(Study(spark, tables_dir).clean, CORE_COLUMNS, WAVE)


def range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_ranges(Study(spark, tables_dir).clean, SCALES, WAVE)


def _stress_support_r(answers: DataFrame) -> DataFrame:
    return association.pearson_of_scales(_stress_support(answers, "n"), "_stress", "_support", WAVE, "n")


def _consistency(answers: DataFrame) -> DataFrame:
    confidence = association.spearman_of_scales(_confidence_stress(answers, "n"), "_confidence", "_stress", WAVE, times="n")
    return quality.check_consistency(_stress_support_r(answers), confidence, WAVE)


def consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _consistency(Study(spark, tables_dir).answers)


def weight_health_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_weights(Study(spark, tables_dir).diagnostics, WAVE)


def cell_size_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_cell_sizes(Study(spark, tables_dir).clean, DEMOGRAPHICS, WAVE)


def _precision(s: Study) -> DataFrame:
    return quality.check_precision(s.summary, s.waves, WAVE)


def precision_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _precision(Study(spark, tables_dir))


def _calibration(s: Study) -> DataFrame:
    table = s.calibration()
    return quality.check_calibration(table, WAVE)


def calibration_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _calibration(Study(spark, tables_dir))


def delivery_findings(s: Study) -> DataFrame:
    """All seven checks, from two passes over the respondents: one into answer patterns, one into weighting cells."""
    parts = [
        quality.check_missing(s.answers, CORE_COLUMNS, WAVE, times="n"),
        quality.check_ranges(s.answers, SCALES, WAVE, times="n"),
        _consistency(s.answers),
        quality.check_weights(s.diagnostics, WAVE),
        quality.check_cell_sizes(s.answers, DEMOGRAPHICS, WAVE, times="n"),
        _precision(s),
        _calibration(s),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delivery_qa(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_findings(Study(spark, tables_dir))


def _headline(s: Study) -> DataFrame:
    r = _stress_support_r(s.answers).select(*WAVE, F.round("r", 4).alias("stress_support_r"))
    return (
        s.summary.select(*WAVE, "n", F.round("deff", 4).alias("deff"), "eff_n", F.round("moe", 4).alias("moe"))
        .join(s.waves.select(*WAVE, "target_moe"), WAVE)
        .join(r, WAVE, "left")
        .select(*WAVE, "n", "deff", "eff_n", "moe", "target_moe", "stress_support_r")
    )


def verdict_from_findings(s: Study, findings: DataFrame) -> DataFrame:
    return quality.qa_verdict(findings, _headline(s), WAVE)


def _verdict(s: Study) -> DataFrame:
    return verdict_from_findings(s, delivery_findings(s))


def qa_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _verdict(Study(spark, tables_dir))


def release_rows(s: Study, verdict: DataFrame) -> DataFrame:
    """One row per wave: headline estimate, QA verdict, and whether it is released."""
    est = s.summary.select(*WAVE, "n", "deff", "eff_n", "weighted", "moe")
    return est.join(verdict.select(*WAVE, "status", "errors", "warnings"), WAVE).select(
        *WAVE, "n", "deff", "eff_n", "weighted", "moe", "status", "errors", "warnings",
        (F.col("status") == "PASS").alias("released"),
    )


def survey_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study(spark, tables_dir)
    return release_rows(s, _verdict(s))


def frame_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wave, panel source and demographic: how often interviews contradict the frame's record."""
    s = Study(spark, tables_dir)
    variables = ["age", "gender", "educ", "region", "income"]
    frame = s.tables.frame_units
    labels = {v: clean_label(v, LABELS[v], dash_fix=(v == "income")) for v in variables}
    frame = frame.select("unit_id", F.struct(*[labels[v].alias(v) for v in variables]).alias("listed"))
    answers = s.clean.select(*WAVE, "panel_source", "unit_id", *variables)
    pair = lambda v: F.struct(F.lit(v).alias("variable"), F.col(v).alias("a"), F.col(f"listed.{v}").alias("b"))
    long = answers.join(frame, "unit_id", "left").select(
        *WAVE, "panel_source", "listed", F.inline(F.array(*[pair(v) for v in variables]))
    )
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    counts = long.groupBy(*WAVE, "panel_source", "variable").agg(
        F.count("listed").alias("matched"),
        F.count_if(both).alias("compared"),
        F.count_if(both & (F.col("a") != F.col("b"))).alias("differing"),
    )
    return counts.withColumn("rate", F.try_divide(F.col("differing").cast("double"), F.col("compared")))


# Modelling ---------------------------------------------------------------------------------
def median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.feature_medians(modeling.training_rows(Study(spark, tables_dir).matrix))


def approx_median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.feature_medians(modeling.training_rows(Study(spark, tables_dir).matrix), accuracy=10_000)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.standardization_table(modeling.training_rows(Study(spark, tables_dir).matrix))


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = modeling.training_rows(Study(spark, tables_dir).matrix).select("response_id", "label")
    return modeling.with_folds(train)


def fit_weighted_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = Study(spark, tables_dir).keep_training().logistic
    return modeling.coefficient_table(model, spark, FEATURES, intercept=True)


def logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = Study(spark, tables_dir).keep_training().logistic
    return modeling.odds_ratios(modeling.coefficient_table(model, spark, FEATURES))


def logistic_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study(spark, tables_dir).keep_training()
    model, pre = s.logistic
    return modeling.predict_probability(model, pre, s.training, "prob_logit", standardize=True).select(
        "response_id", "prob_logit"
    )


def fit_weighted_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = Study(spark, tables_dir).keep_training().forest
    return modeling.forest_summary(model, spark)


def forest_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = Study(spark, tables_dir).keep_training().forest
    return modeling.importance_table(model, spark)


def cross_validated_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cross_validate(modeling.training_rows(Study(spark, tables_dir).matrix))


def cross_validate(train: DataFrame, k: int = 5) -> DataFrame:
    """AUC of both models in each of `k` folds, refitting preprocessing and models without weights.

    The folds' fits are independent Spark jobs and run concurrently, as
    MLlib's own cross-validator does with its parallelism setting. Rows of a
    fold that agree in label and features are counted once and for all, so
    that the fits don't grow with the number of responses.
    """
    counted = modeling.with_folds(train, k).groupBy("fold", "label", *FEATURES).agg(F.count(F.lit(1)).alias("_rows"))
    data = save_table(counted, "folds")

    def score_fold(fold: int) -> list[DataFrame]:
        fit_rows = data.where(F.col("fold") != fold)
        held = data.where(F.col("fold") == fold)
        lr, lr_pre = modeling.fit_logistic(fit_rows, count="_rows")
        rf, rf_pre = modeling.fit_forest(fit_rows, count="_rows")
        return [
            modeling.predict_probability(model, pre, held, "_p", standardize=std).select(
                F.lit(name).alias("model"), F.lit(fold).alias("fold"), "label", "_p", "_rows"
            )
            for name, model, pre, std in (("logit", lr, lr_pre, True), ("forest", rf, rf_pre, False))
        ]

    with ThreadPoolExecutor(max_workers=k) as pool:
        scored = [df for part in pool.map(score_fold, range(k)) for df in part]
    union = scored[0]
    for p in scored[1:]:
        union = union.unionByName(p)
    return metrics.roc_auc(union, "label", "_p", ["model", "fold"], count="_rows").select(
        "model", F.col("fold").cast("int").alias("fold"), "auc"
    )


def cross_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_auc(cross_validated_auc(spark, tables_dir))


def mean_auc(folds: DataFrame) -> DataFrame:
    """Mean and population deviation of each model's cross-validated AUC over its folds."""
    return folds.groupBy("model").agg(
        F.count("auc").cast("int").alias("folds"),
        F.avg("auc").alias("auc_mean"),
        F.stddev_pop("auc").alias("auc_sd"),
    )


def ensemble_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_metrics(Study(spark, tables_dir).keep_training())


def model_metrics(s: Study) -> DataFrame:
    """AUC and Brier score of both models and their ensemble on the training rows."""
    preds = s.predictions()
    long = preds.select(
        "label",
        F.expr("stack(3, 'logit', prob_logit, 'forest', prob_rf, 'ensemble', prob_ensemble) AS (model, prob)"),
    )
    auc = metrics.roc_auc(long, "label", "prob", ["model"])
    brier = metrics.brier_score(long, "label", "prob", ["model"])
    return auc.join(brier, "model").select("model", "n", "n_pos", "n_neg", "auc", "brier")


def small_area_model_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wave and area: weighted observed and ensemble-predicted support with clamped intervals."""
    s = Study(spark, tables_dir).keep_training()
    cells = estimation.cell_estimates(s.scored(s.weighted_matrix("area_id")), OUTCOME, "prob_ensemble", "weight",
                                      WAVE, ["area_id"], s.deff_rounded(), min_n=1)
    areas = s.tables.areas.select("area_id", "area_name", F.col("region").alias("area_region"), "urbanicity")
    return cells.join(areas, "area_id", "left").select(
        *WAVE, "area_id", "area_name", "area_region", "urbanicity", "n", "observed", "predicted", "ci_lo", "ci_hi"
    )


