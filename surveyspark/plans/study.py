"""The survey's derived tables, built lazily from one folder of source tables.

A `Study` wires the operators into the standard flow - clean, weight per
wave, estimate, model, check - so every job below reads the same definitions.
Nothing is computed until a job asks for a table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.codebook import BENCHMARK, CORE_COLUMNS, FEATURES, OUTCOME
from surveyspark.operators import cleaning, modeling
from surveyspark.operators.weighting import TARGET_SCHEMA, Margins, margins_from_rows
from surveyspark.plans.weighting import WeightedSurvey
from surveyspark.session import save_table
from surveyspark.sources.tables import Tables

WAVE = ["wave_id"]


def load_margins(margins: DataFrame, target_set: str = "core") -> DataFrame:
    """The margins of one target set as (var_order, variable, category, share), copies removed."""
    return (
        margins.where(F.col("target_set") == F.lit(target_set))
        .dropDuplicates(["variable", "category"])
        .select("var_order", "variable", "category", "share")
    )


def score_known_model(df: DataFrame, coefficients: DataFrame, out: str = "score") -> DataFrame:
    """Probability from known log-odds: coefficient rows matched to feature columns by exact name.

    A missing feature contributes 0. Only coefficients of columns that `df` has are
    read, at most one per column, and become literals in one projection.
    """
    usable = F.col("feature").isin("intercept", *df.columns)
    rows = coefficients.where(usable).groupBy("feature").agg(F.max("coef").alias("coef")).collect()
    intercept = sum(float(r["coef"]) for r in rows if r["feature"] == "intercept")
    eta = F.lit(intercept)
    for r in sorted(rows, key=lambda r: r["feature"]):
        if r["feature"] != "intercept" and r["feature"] in df.columns:
            eta = eta + F.lit(float(r["coef"])) * F.coalesce(F.col(r["feature"]), F.lit(0.0))
    return df.withColumn(out, F.lit(1.0) / (F.lit(1.0) + F.exp(-eta)))


class Study:
    """Lazily derived tables of one survey (all waves) under `tables_dir`."""

    def __init__(self, spark: SparkSession, tables_dir: str, approximate_trim: bool = False):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.approximate_trim = approximate_trim

    # Source and clean tables -------------------------------------------------
    @cached_property
    def responses(self) -> DataFrame:
        return self.tables.responses

    @cached_property
    def waves(self) -> DataFrame:
        return self.tables.waves

    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.ingest_responses(self.responses, self.waves)

    @cached_property
    def _margin_rows(self) -> list[tuple]:
        """The population targets, one row per category of the raked questions, read once."""
        rows = self.tables.margins.where(F.col("variable").isin(self.responses.columns)).distinct().collect()
        return [tuple(r) for r in rows]

    def _targets(self, target_set: str) -> DataFrame:
        seen: dict[tuple, tuple] = {}
        for t_set, order, variable, category, share in self._margin_rows:
            if t_set == target_set:
                seen.setdefault((variable, category), (order, variable, category, share))
        return self.spark.createDataFrame(list(seen.values()), TARGET_SCHEMA)

    @cached_property
    def core_targets(self) -> DataFrame:
        return self._targets("core")

    @cached_property
    def full_targets(self) -> DataFrame:
        return self._targets("full")

    @cached_property
    def core_margins(self) -> Margins:
        return margins_from_rows([r[1:] for r in self._margin_rows if r[0] == "core"])

    @cached_property
    def full_margins(self) -> Margins:
        return margins_from_rows([r[1:] for r in self._margin_rows if r[0] == "full"])

    @property
    def core_variables(self) -> list[str]:
        return [v for v, _ in self.core_margins]

    @property
    def full_variables(self) -> list[str]:
        return [v for v, _ in self.full_margins]

    # Weights --------------------------------------------------------------------
    @cached_property
    def weighting(self) -> WeightedSurvey:
        bounds = self._approx_trim_bounds() if self.approximate_trim else None
        return WeightedSurvey(self.clean, self.core_margins, WAVE, trim_bounds=bounds)

    def _approx_trim_bounds(self) -> DataFrame:
        exact = WeightedSurvey(self.clean, self.core_margins, WAVE)
        rows = exact.rows(["norm_weight"])
        pct = F.percentile_approx("norm_weight", [0.05, 0.95], 10_000)
        return rows.groupBy(*WAVE).agg(pct.alias("_b")).select(
            *WAVE, F.col("_b")[0].alias("trim_lo"), F.col("_b")[1].alias("trim_hi")
        )

    @cached_property
    def weighted(self) -> DataFrame:
        """Clean responses plus their final weight."""
        return self.weighting.rows(["weight"])

    @cached_property
    def diagnostics(self) -> DataFrame:
        return self.weighting.diagnostics()

    @cached_property
    def summary(self) -> DataFrame:
        return self.weighting.summary()

    # Estimates ------------------------------------------------------------------
    def weighted_support(self) -> DataFrame:
        return self.weighting.support()

    def calibration(self) -> DataFrame:
        return self.weighting.calibration(self.core_targets)

    def weighted_matrix(self, *columns: str) -> DataFrame:
        """Design matrix of every weighted response beside its wave, outcome, weight and `columns`."""
        return modeling.design_matrix(self.weighted, keys=(*columns, *WAVE, OUTCOME, "weight"))

    def deff_rounded(self, digits: int = 4) -> DataFrame:
        return self.diagnostics.select(*WAVE, F.round("deff", digits).alias("deff"))

    # Modelling --------------------------------------------------------------------
    @cached_property
    def matrix(self) -> DataFrame:
        return modeling.design_matrix(self.clean)

    @cached_property
    def training(self) -> DataFrame:
        """Training rows: design-matrix rows with a label, pooled over waves, with final weights."""
        weighted = modeling.design_matrix(self.weighted, keys=("response_id", "wave_id", "weight"))
        return modeling.training_rows(weighted)

    # Quality checks -------------------------------------------------------------------
    @cached_property
    def answers(self) -> DataFrame:
        """How often (n) each combination of the core columns' answers occurs per wave, written once."""
        return save_table(self.clean.groupBy(*WAVE, *CORE_COLUMNS).agg(F.count(F.lit(1)).alias("n")), "answers")

    # Written tables ---------------------------------------------------------------------
    def write_weighted(self, root: str) -> "Study":
        """Write the clean responses with their weight below `root`; later steps read them from there.

        A lost executor then costs a re-read rather than a recompute.
        """
        self.weighted.write.parquet(f"{root}/weighted")
        weighted = self.spark.read.parquet(f"{root}/weighted")
        self.__dict__["weighted"] = weighted
        self.__dict__["clean"] = weighted.drop("weight")
        return self

    def keep_training(self) -> "Study":
        """Write the training rows, and nothing else, for models that read them many times."""
        self.__dict__["training"] = save_table(self.training, "training")
        return self

    @cached_property
    def logistic(self):
        return modeling.fit_logistic(self.training, FEATURES, weight="weight")

    @cached_property
    def forest(self):
        return modeling.fit_forest(self.training, FEATURES, weight="weight")

    def fit_models(self) -> None:
        """Fit the weighted logistic model and the forest concurrently (independent Spark jobs)."""
        missing = [name for name in ("logistic", "forest") if name not in self.__dict__]
        if not missing:
            return
        with ThreadPoolExecutor(max_workers=len(missing)) as pool:
            fitted = dict(zip(missing, pool.map(lambda name: getattr(self, name), missing)))
        self.__dict__.update(fitted)

    def scored(self, matrix: DataFrame) -> DataFrame:
        """Rows of a design matrix scored by both weighted models and their equal-weight ensemble."""
        self.fit_models()
        lr, lr_pre = self.logistic
        rf, rf_pre = self.forest
        one = modeling.predict_probability(lr, lr_pre, matrix, "prob_logit", standardize=True, keep_features=True)
        both = modeling.predict_probability(rf, rf_pre, one, "prob_rf")
        return modeling.ensemble(both, ["prob_logit", "prob_rf"], "prob_ensemble")

    def predictions(self) -> DataFrame:
        """The training rows, scored."""
        return self.scored(self.training)


__all__ = ["Study", "load_margins", "score_known_model", "WAVE", "OUTCOME", "BENCHMARK"]
