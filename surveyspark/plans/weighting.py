"""Per-wave weighting of the clean responses: rake, normalise, trim, diagnose.

The respondent table is scanned once into raking cells per wave, carrying
the outcome sums the headline estimates need. Raking, normalising, trimming,
diagnostics and the headline estimate all run on those cells; respondents get
their weights through one join of the finished cell table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyspark.codebook import BENCHMARK, OUTCOME
from surveyspark.functions.columns import Z95, wald_moe
from surveyspark.operators.estimation import compare_estimates, weighted_crosstab, weighted_proportion
from surveyspark.operators.weighting import (
    Margins,
    calibration_table,
    collect_targets,
    normalize_weights,
    rake_cells,
    rake_spread_cells,
    spread_weight_percentiles,
    trim_weights,
    weight_diagnostics,
)

CELL_WEIGHT_COLUMNS = ("raw_weight", "iters", "converged", "norm_weight", "trim_lo", "trim_hi", "trimmed", "weight")
# Up to this many possible cells, a group is raked in one task; beyond, its cells stay spread over all tasks.
CELLS_PER_TASK = 1_000_000
COUNTS = ("n", "n_valid", "y_sum", "bench_sum", "bench_n", "bench_valid_sum", "bench_valid_n")


def count_cells(
    rows: DataFrame,
    keys: Sequence[str],
    outcome: str = OUTCOME,
    benchmark: str = BENCHMARK,
    times: str | None = None,
) -> DataFrame:
    """One row per combination of `keys`, with the counts and sums (`COUNTS`) that estimates need.

    A row counts once, or as often as its column `times` says. Counts of parts of a
    table add up to those of the whole (`add_cells`).
    """
    y, bench = F.col(outcome), F.col(benchmark)
    valid = y.isin(0, 1)
    often = F.col(times) if times else F.lit(1)
    number = lambda condition: F.coalesce(F.sum(F.when(condition, often)), F.lit(0)).cast("bigint")
    return rows.groupBy(*keys).agg(
        F.sum(often).cast("bigint").alias("n"),
        number(valid).alias("n_valid"),
        F.coalesce(F.sum(F.when(valid, y.cast("double") * often)), F.lit(0.0)).alias("y_sum"),
        F.sum(bench * often).alias("bench_sum"),
        number(bench.isNotNull()).alias("bench_n"),
        F.sum(F.when(valid, bench * often)).alias("bench_valid_sum"),
        number(valid & bench.isNotNull()).alias("bench_valid_n"),
    )


def add_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counted cells, added up to the coarser cells of `keys`."""
    return cells.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in COUNTS])


def estimates(cells: DataFrame, by: Sequence[str], *others: Column, z: float = Z95) -> DataFrame:
    """Per group of weighted cells: size, design effect, spread of the weights and support; `others` are more aggregates."""
    w, n = F.col("weight"), F.col("n")
    rows = F.sum(n)
    mean = F.sum(w * n) / rows
    sd = F.sqrt(F.greatest(F.sum(w * w * n) / rows - mean * mean, F.lit(0.0)))
    per_group = cells.groupBy(*by).agg(
        rows.cast("long").alias("n"),
        *others,
        mean.alias("_mean"),
        F.min(w).alias("weight_min"),
        F.max(w).alias("weight_max"),
        sd.alias("weight_std"),
        F.try_divide(F.sum("y_sum"), F.sum("n_valid")).alias("unweighted"),
        F.try_divide(F.sum(w * F.col("y_sum")), F.sum(w * F.col("n_valid"))).alias("weighted"),
        F.try_divide(F.sum("bench_sum"), F.sum("bench_n")).alias("true_pop"),
    )
    deff = F.lit(1.0) + F.pow(F.col("weight_std") / F.col("_mean"), 2)
    report = per_group.withColumn("deff", deff).withColumn("eff_n", F.round(F.col("n") / F.col("deff"), 1))
    return report.withColumn("moe", wald_moe(F.col("weighted"), F.col("eff_n"), z)).drop("_mean")


class WeightedSurvey:
    """Weights of the clean responses, raked to `targets` within each group of `by`.

    Where only estimates are wanted, `counts` (see `count_cells`) may take the place of the responses.
    """

    def __init__(
        self,
        clean: DataFrame | None,
        targets: DataFrame | Margins,
        by: Sequence[str] = ("wave_id",),
        outcome: str = OUTCOME,
        benchmark: str = BENCHMARK,
        lower: float = 0.05,
        upper: float = 0.95,
        max_iter: int = 100,
        tol: float = 1e-8,
        trim_bounds: DataFrame | None = None,
        counts: DataFrame | None = None,
    ):
        self.clean = clean
        self.margins = collect_targets(targets)
        self.by = list(by)
        self.outcome = outcome
        self.benchmark = benchmark
        self.variables = [v for v, _ in self.margins]
        self.lower, self.upper = lower, upper
        self.max_iter, self.tol = max_iter, tol
        self.trim_bounds = trim_bounds
        self.counts = counts

    @cached_property
    def cells(self) -> DataFrame:
        """One row per group and raking cell with counts, outcome sums and every weight stage."""
        cells = self.counts
        if cells is None:
            cells = count_cells(self.clean, [*self.by, *self.variables], self.outcome, self.benchmark)
        # The raked cells feed several aggregates below; keep them so the
        # fitting stage runs once.
        possible = prod(len(categories) + 1 for _, categories in self.margins)
        rake = rake_cells if possible <= CELLS_PER_TASK else rake_spread_cells
        raked = rake(cells, self.margins, self.by, "n", self.max_iter, self.tol).persist()
        normed = normalize_weights(raked, "raw_weight", self.by, out="norm_weight", freq="n")
        bounds = self.trim_bounds
        if bounds is None and possible > CELLS_PER_TASK:
            found = spread_weight_percentiles(normed, "norm_weight", self.by, (self.lower, self.upper), "n")
            bounds = found.select(*self.by, F.col("_pct")[0].alias("trim_lo"), F.col("_pct")[1].alias("trim_hi"))
        trimmed = trim_weights(
            normed, "norm_weight", self.by, self.lower, self.upper, out="weight", freq="n", bounds=bounds
        )
        return trimmed.persist()

    def _key_match(self, rows: DataFrame, cells: DataFrame) -> Column:
        cond = None
        for k in self.by:
            c = rows[k] == cells[f"_c_{k}"]
            cond = c if cond is None else cond & c
        for v in self.variables:
            c = rows[v].eqNullSafe(cells[f"_c_{v}"])
            cond = c if cond is None else cond & c
        return cond

    def rows(self, columns: Sequence[str] = CELL_WEIGHT_COLUMNS) -> DataFrame:
        """The clean responses with the requested weight columns of their cell."""
        keys = [*self.by, *self.variables]
        side = self.cells.select(*[F.col(k).alias(f"_c_{k}") for k in keys], *columns)
        joined = self.clean.join(side, self._key_match(self.clean, side), "inner")
        return joined.drop(*[f"_c_{k}" for k in keys])

    def diagnostics(self) -> DataFrame:
        """weight_diagnostics of the final weights, computed from the cells."""
        return weight_diagnostics(self.cells, "weight", self.by, freq="n")

    def raking_summary(self) -> DataFrame:
        return self.cells.groupBy(*self.by).agg(
            F.first("iters").alias("iters"),
            F.first("converged").alias("converged"),
            F.first("trace").alias("trace"),
        )

    def convergence(self) -> DataFrame:
        """Per group: sweeps, whether raking converged, the last sweep's largest weight change,
        and the category whose multiplier was furthest from 1 in that sweep."""
        per_group = self.cells.groupBy(*self.by).agg(
            F.first("iters").cast("int").alias("iters"),
            F.first("converged").alias("converged"),
            F.first("trace").alias("_trace"),
            F.first("last_step").alias("_last"),
        )
        step = F.explode_outer("_last").alias("_step")
        exploded = per_group.select(*self.by, "iters", "converged", "_trace", step)
        distance = F.abs(F.log(F.col("_step.multiplier")))
        return exploded.groupBy(*self.by).agg(
            F.first("iters").alias("iters"),
            F.first("converged").alias("converged"),
            F.element_at(F.first("_trace"), -1).alias("last_change"),
            F.max_by(F.col("_step.variable"), distance).alias("moving_variable"),
            F.max_by(F.col("_step.category"), distance).alias("moving_category"),
            F.max_by(F.col("_step.multiplier"), distance).alias("moving_multiplier"),
        )

    def trace(self) -> DataFrame:
        """Largest weight change per group and sweep."""
        return self.raking_summary().select(
            *self.by, F.posexplode("trace").alias("_pos", "max_change")
        ).select(*self.by, (F.col("_pos") + 1).cast("int").alias("sweep"), "max_change")

    def summary(self, z: float = Z95) -> DataFrame:
        """Per group: size, raking, trimming, design effect and the headline estimate (one aggregate)."""
        report = estimates(
            self.cells,
            self.by,
            F.first("iters").cast("int").alias("iters"),
            F.first("converged").alias("converged"),
            F.first("trim_lo").alias("trim_lo"),
            F.first("trim_hi").alias("trim_hi"),
            F.sum(F.when(F.col("trimmed"), F.col("n")).otherwise(0)).cast("long").alias("n_trimmed"),
            z=z,
        )
        return report.select(
            *self.by, "n", "iters", "converged", "trim_lo", "trim_hi", "n_trimmed", "deff", "eff_n",
            "weight_min", "weight_max", "weight_std", "unweighted", "weighted", "true_pop", "moe",
        )

    def support(self, z: float = Z95) -> DataFrame:
        """Weighted support per group from the cells: no second pass over respondents."""
        return weighted_proportion(self.cells, "y_sum", "weight", self.by, self.diagnostics(), z, freq="n_valid")

    def compare(self) -> DataFrame:
        return compare_estimates(self.cells, "y_sum", "weight", self.by, "bench_valid_sum", freq="n_valid",
                                 benchmark_n="bench_valid_n")

    def crosstab(self, row: str, col: str, z: float = Z95) -> DataFrame:
        """Weighted crosstab of two raking variables, from the cells."""
        return weighted_crosstab(self.cells, "y_sum", "weight", self.by, row, col, self.diagnostics(), z,
                                 freq="n_valid")

    def calibration(self, targets: DataFrame, tol: float = 0.005, weight: str = "weight") -> DataFrame:
        """Raw and weighted shares of the raking categories against their targets, from the cells.

        `weight` picks the stage: raw_weight, norm_weight or the final weight.
        """
        return calibration_table(self.cells, targets, weight, self.by, tol, self.variables, freq="n")

    def trimming_cost(self, targets: DataFrame) -> DataFrame:
        """Per group and target category: the gap to target before and after trimming."""
        before = self.calibration(targets, weight="norm_weight").select(
            *self.by, "variable", "category", "target", F.col("gap").alias("gap_raked")
        )
        after = self.calibration(targets).select(*self.by, "variable", "category", F.col("gap").alias("gap_trimmed"))
        return before.join(after, [*self.by, "variable", "category"]).select(
            *self.by,
            "variable",
            "category",
            "target",
            "gap_raked",
            "gap_trimmed",
            (F.abs("gap_trimmed") - F.abs("gap_raked")).alias("added_error"),
        )
