"""Raking, normalising, trimming and diagnosing survey weights.

Raking works on *cells*: rows that share the raking variables share a weight,
so the respondent table is aggregated once (map-side combined) into at most
prod(levels + 1) cells per group, and iterative proportional fitting runs on
those few rows. Only the finished cell weights travel back to the respondents,
through a broadcast join of a table whose size is bounded by the codebook.

Normalising, trimming and diagnostics accept an optional frequency column, so
they run equally on respondent rows (frequency 1) or on weighted cells.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, mul

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyspark.operators.ranking import running_totals
from surveyspark.session import save_table

Margins = list[tuple[str, list[tuple[str, float]]]]
TARGET_SCHEMA = "var_order int, variable string, category string, share double"


def margins_from_rows(rows) -> Margins:
    """[(variable, [(category, share), ...])] in raking order from (var_order, variable, category, share) rows.

    Repeated (variable, category) rows are copies and count once.
    """
    order: dict[str, int] = {}
    cats: dict[str, dict[str, float]] = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        order.setdefault(r[1], r[0])
        cats.setdefault(r[1], {}).setdefault(r[2], float(r[3]))
    return [(v, list(cats[v].items())) for v in sorted(order, key=lambda v: (order[v], v))]


def collect_targets(targets: DataFrame | list) -> Margins:
    """Margins in raking order; a DataFrame has one row per category of the raked questions."""
    if not isinstance(targets, DataFrame):
        return targets
    rows = targets.select("var_order", "variable", "category", "share").distinct().collect()
    return margins_from_rows([tuple(r) for r in rows])


def _fit_margins(
    cells: pd.DataFrame, counts: np.ndarray, margins: Margins, max_iter: int, tol: float
) -> tuple[np.ndarray, list[float], list[dict]]:
    """Weight of each cell, the largest change of each sweep, and the last sweep's multipliers.

    A variable is adjusted at once: its weighted category totals give one multiplier per
    category. Cells without a targeted category share a last place with multiplier 1.
    """
    wanted, places = [], []
    for variable, categories in margins:
        names = pd.Index([name for name, _ in categories])
        place = names.get_indexer(cells[variable])
        places.append(np.where(place < 0, len(names), place))
        wanted.append(np.array([share for _, share in categories] + [0.0]) * counts.sum())
    weights, changes, multipliers = np.ones(len(cells)), [], []
    while len(changes) < max_iter and (not changes or changes[-1] >= tol):
        start, multipliers = weights, []
        for place, target in zip(places, wanted):
            totals = np.bincount(place, weights * counts, minlength=len(target))
            totals[-1] = 0
            factor = np.divide(target, totals, out=np.ones(len(target)), where=totals > 0)
            weights = weights * factor[place]
            multipliers.append(np.where(totals > 0, factor, np.nan))
        changes.append(float(np.abs(weights - start).max(initial=0.0)))
    last = [
        {"variable": variable, "category": name, "multiplier": float(m)}
        for (variable, categories), found in zip(margins, multipliers)
        for (name, _), m in zip(categories, found)
        if not np.isnan(m)
    ]
    return weights, changes, last


LAST_STEP_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("variable", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("multiplier", T.DoubleType()),
        ]
    )
)


def rake_cells(
    cells: DataFrame,
    targets: DataFrame | Margins,
    by: Sequence[str],
    count: str = "n",
    max_iter: int = 100,
    tol: float = 1e-8,
) -> DataFrame:
    """Rake cell counts to one-way margins, separately for each group of `by`.

    `cells` holds one row per group and combination of the raking variables
    (NULL is a level of its own, with multiplier 1) and a row count. A sweep
    visits the variables in target order; each category with rows and a
    positive weight total is multiplied by share*N / total, N being the group's
    row count. Empty categories are skipped without rescaling other shares.
    Raking stops after the first sweep whose largest weight change is below
    `tol`, or after `max_iter` sweeps.

    Adds raw_weight, iters, converged, trace (largest change per sweep) and
    last_step (each category's multiplier in the final sweep).
    """
    margins = collect_targets(targets)
    variables = [v for v, _ in margins]
    missing = [v for v in variables if v not in cells.columns]
    if missing:
        raise ValueError(f"cells lack raking variables {missing}")
    schema = T.StructType(
        list(cells.schema.fields)
        + [
            T.StructField("raw_weight", T.DoubleType()),
            T.StructField("iters", T.IntegerType()),
            T.StructField("converged", T.BooleanType()),
            T.StructField("trace", T.ArrayType(T.DoubleType())),
            T.StructField("last_step", LAST_STEP_TYPE),
        ]
    )

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        # In a fixed order, so that sums and weights do not depend on how the cells arrived.
        out = pdf.sort_values(variables, na_position="first", ignore_index=True)
        weights, trace, last = _fit_margins(out, out[count].to_numpy(dtype=float), margins, max_iter, tol)
        out["raw_weight"] = weights
        out["iters"] = len(trace)
        out["converged"] = bool(trace) and trace[-1] < tol
        out["trace"] = [trace] * len(out)
        out["last_step"] = [last] * len(out)
        return out

    return cells.groupBy(*by).applyInPandas(fit, schema)


def rake_spread_cells(
    cells: DataFrame,
    targets: DataFrame | Margins,
    by: Sequence[str],
    count: str = "n",
    max_iter: int = 100,
    tol: float = 1e-8,
) -> DataFrame:
    """`rake_cells` for cells too many for one task per group, with the same columns and results.

    With ten questions almost every respondent is a cell of their own. The cells are written once and stay
    spread over all tasks; what moves are each group's weighted totals per category of one variable,
    and the multipliers that follow from them: groups times categories numbers, whatever the number of
    cells. That takes one pass over the cells per variable and sweep.
    """
    margins = collect_targets(targets)
    spark = cells.sparkSession
    sizes = _group_stats(cells, by, F.sum(count).cast("double").alias("_size")).collect()
    numbered = spark.createDataFrame(
        [(*[row[b] for b in by], number) for number, row in enumerate(sizes)],
        T.StructType([*[cells.schema[b] for b in by], T.StructField("_group", T.IntegerType())]),
    )
    same = reduce(and_, [cells[b].eqNullSafe(numbered[b]) for b in by], F.lit(True))
    # The place of a category in its variable's targets, from 1; 0 without a targeted category.
    places = [
        F.coalesce(F.array_position(F.array(*[F.lit(name) for name, _ in categories]), cells[variable]), F.lit(0))
        for variable, categories in margins
    ]
    placed = save_table(
        cells.join(numbered, same).select(
            *[cells[c] for c in cells.columns],
            "_group",
            *[place.cast("int").alias(f"_place_{i}") for i, place in enumerate(places)],
        ),
        "raking-cells",
    )

    def weight(multipliers: str) -> F.Column:
        factors = [F.col(multipliers)[i][F.col(f"_place_{i}")] for i in range(len(margins))]
        return reduce(mul, factors, F.lit(1.0))

    def factors_of(start: dict[int, list[list[float]]]) -> DataFrame:
        """The multipliers now and at the sweep's start, one row per group: small enough for every task."""
        columns = {"_group": list(start), "_now": [now[g] for g in start], "_start": list(start.values())}
        return F.broadcast(spark.createDataFrame(pa.table(columns)))

    now = {g: [[1.0] * (len(categories) + 1) for _, categories in margins] for g in range(len(sizes))}
    traces: dict[int, list[float]] = {g: [] for g in now}
    steps: dict[int, list[tuple]] = {g: [] for g in now}
    moving = list(now)
    for _ in range(max_iter):
        if not moving:
            break
        start = {g: [list(factors) for factors in now[g]] for g in moving}
        for g in moving:
            steps[g] = []
        for i, (variable, categories) in enumerate(margins):
            totals = placed.where(F.col(f"_place_{i}") > 0).join(factors_of(start), "_group").groupBy("_group", f"_place_{i}").agg(
                F.sum(F.col(count) * weight("_now")).alias("total")
            )
            for g, place, total in sorted(totals.where("total > 0").collect()):
                name, share = categories[place - 1]
                factor = share * sizes[g]["_size"] / total
                now[g][i][place] *= factor
                steps[g].append((variable, name, factor))
        changes = placed.join(factors_of(start), "_group").groupBy("_group").agg(F.max(F.abs(weight("_now") - weight("_start"))))
        for g, change in changes.collect():
            traces[g].append(change)
        moving = [g for g in moving if traces[g][-1] >= tol]

    found = spark.createDataFrame(
        [(g, now[g], len(traces[g]), g not in moving, traces[g], steps[g]) for g in now],
        T.StructType(
            [
                T.StructField("_group", T.IntegerType()),
                T.StructField("_now", T.ArrayType(T.ArrayType(T.DoubleType()))),
                T.StructField("iters", T.IntegerType()),
                T.StructField("converged", T.BooleanType()),
                T.StructField("trace", T.ArrayType(T.DoubleType())),
                T.StructField("last_step", LAST_STEP_TYPE),
            ]
        ),
    )
    return placed.join(found, "_group").select(
        *cells.columns, weight("_now").alias("raw_weight"), "iters", "converged", "trace", "last_step"
    )


def raking_cells(df: DataFrame, by: Sequence[str], variables: Sequence[str], extra_aggs: Sequence = ()) -> DataFrame:
    """Collapse rows to (group, raking-variable levels) cells with a row count `n`."""
    return df.groupBy(*by, *variables).agg(F.count(F.lit(1)).alias("n"), *extra_aggs)


def _group_stats(df: DataFrame, by: Sequence[str], *aggs) -> DataFrame:
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def _attach(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Attach per-group statistics (one small row per group) to every row."""
    return df.join(stats, list(by)) if by else df.crossJoin(stats)


def _freq(freq: str | None):
    return F.col(freq).cast("double") if freq else F.lit(1.0)


def normalize_weights(
    df: DataFrame, weight: str, by: Sequence[str] = (), out: str = "weight", freq: str | None = None
) -> DataFrame:
    """Divide `weight` by its mean within each group, so every group averages 1."""
    f = _freq(freq)
    stats = _group_stats(
        df, by, (F.sum(F.col(weight) * f) / F.sum(f)).alias("_mean_w")
    )
    return _attach(df, stats, by).withColumn(out, F.col(weight) / F.col("_mean_w")).drop("_mean_w")


def weight_percentiles(
    df: DataFrame, weight: str, by: Sequence[str], qs: Sequence[float], freq: str | None = None
) -> DataFrame:
    """Exact interpolated percentiles of the weights of each group.

    Equal weights are first collapsed to (value, frequency), so the exact
    percentile holds one entry per distinct weight, not per row.
    """
    f = F.col(freq) if freq else F.lit(1)
    distinct = df.groupBy(*by, weight).agg(F.sum(f).cast("long").alias("_f"))
    pct = F.percentile(F.col(weight), [float(q) for q in qs], F.col("_f"))
    return _group_stats(distinct, by, pct.alias("_pct"))


def spread_weight_percentiles(
    df: DataFrame, weight: str, by: Sequence[str], qs: Sequence[float], freq: str
) -> DataFrame:
    """`weight_percentiles` where a group's distinct weights are too many for one task.

    Weights are ranked in blocks; a percentile lies between the weights at the two ranks around it.
    """
    distinct = df.groupBy(*by, weight).agg(F.sum(freq).cast("long").alias("_f"))
    ranked = running_totals(distinct, by, [weight], ["_f"])
    ranked = _attach(ranked, _group_stats(distinct, by, (F.sum("_f") - 1).alias("_last")), by)
    first, after = F.col("_f_before"), F.col("_f_before") + F.col("_f")

    def at(rank: F.Column) -> F.Column:
        return F.max(F.when((first <= rank) & (rank < after), F.col(weight)))

    found = []
    for q in qs:
        rank = F.col("_last") * F.lit(float(q))
        low, high = at(F.floor(rank)), at(F.ceil(rank))
        found.append(low + F.max(rank - F.floor(rank)) * (high - low))
    return _group_stats(ranked, by, F.array(*found).alias("_pct"))


def trim_weights(
    df: DataFrame,
    weight: str,
    by: Sequence[str] = (),
    lower: float = 0.05,
    upper: float = 0.95,
    out: str = "weight",
    freq: str | None = None,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Winsorise weights at the group's `lower` and `upper` percentiles and renormalise.

    Adds trim_lo, trim_hi, trimmed (strictly outside the bounds) and `out`, the
    clipped weight divided by the group mean of clipped weights. No row is
    dropped and there is no second raking. `bounds` may supply precomputed
    (by..., trim_lo, trim_hi) instead of exact percentiles.
    """
    if bounds is None:
        bounds = weight_percentiles(df, weight, by, (lower, upper), freq).select(
            *by, F.col("_pct")[0].alias("trim_lo"), F.col("_pct")[1].alias("trim_hi")
        )
    w = F.col(weight)
    clipped = (
        _attach(df, bounds, by)
        .withColumn("trimmed", (w < F.col("trim_lo")) | (w > F.col("trim_hi")))
        .withColumn("_clipped", F.least(F.greatest(w, F.col("trim_lo")), F.col("trim_hi")))
    )
    return normalize_weights(clipped, "_clipped", by, out, freq).drop("_clipped")


def weight_diagnostics(df: DataFrame, weight: str, by: Sequence[str] = (), freq: str | None = None) -> DataFrame:
    """Kish design effect, effective size, efficiency and range of each group's weights.

    deff = 1 + (sd/mean)^2 with the population deviation; eff_n = n/deff
    rounded to one decimal; efficiency = eff_n/n.
    """
    f = _freq(freq)
    w = F.col(weight)
    if freq:
        # One pass: with weights near 1 the second-moment form loses nothing material.
        n = F.sum(f)
        mean = F.sum(w * f) / n
        var = F.greatest(F.sum(w * w * f) / n - mean * mean, F.lit(0.0))
        stats = _group_stats(
            df,
            by,
            n.cast("long").alias("n"),
            mean.alias("weight_mean"),
            F.min(w).alias("weight_min"),
            F.max(w).alias("weight_max"),
            F.sqrt(var).alias("weight_sd"),
        )
    else:
        stats = _group_stats(
            df,
            by,
            F.count(F.lit(1)).alias("n"),
            F.avg(w).alias("weight_mean"),
            F.min(w).alias("weight_min"),
            F.max(w).alias("weight_max"),
            F.stddev_pop(w).alias("weight_sd"),
        )
    deff = F.lit(1.0) + F.pow(F.try_divide(F.col("weight_sd"), F.col("weight_mean")), 2)
    return (
        stats.withColumn("deff", deff)
        .withColumn("eff_n", F.round(F.col("n") / F.col("deff"), 1))
        .withColumn("efficiency", F.col("eff_n") / F.col("n"))
        .select(*by, "n", "weight_mean", "weight_min", "weight_max", "weight_sd", "deff", "eff_n", "efficiency")
    )


def stack_categories(df: DataFrame, variables: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Unpivot label columns to (variable, category) rows, keeping `keep` columns."""
    pairs = ", ".join(f"'{v}', CAST(`{v}` AS STRING)" for v in variables)
    return df.select(*keep, F.expr(f"stack({len(variables)}, {pairs}) AS (variable, category)"))


def category_shares(
    df: DataFrame,
    targets: DataFrame,
    by: Sequence[str],
    weight: str | None = None,
    variables: Sequence[str] | None = None,
    freq: str | None = None,
) -> DataFrame:
    """Share of each group's rows (and weight) in every target category.

    A row counts towards a category when its value equals it exactly; rows
    whose value is NULL or unlisted stay in the denominator. Every target
    category appears for every group present in `df`, with share 0 if nobody
    chose it. Returns by..., rows, var_order, variable, category, target, n,
    raw_share and weighted_share (NULL without `weight`). With `freq`, each
    input row stands for `freq` respondents (weighted cells).
    """
    if variables is None:
        variables = [v for v, _ in collect_targets(targets)]
    f = F.col(freq).cast("long") if freq else F.lit(1).cast("long")
    w = F.col(weight) if weight else F.lit(1.0)
    base = df.withColumns({"_f": f, "_w": w * f.cast("double")})
    counts = stack_categories(base, variables, [*by, "_f", "_w"]).groupBy(*by, "variable", "category").agg(
        F.sum("_f").alias("n"), F.sum("_w").alias("_cat_w")
    )
    # Every row counts once per variable, so any one variable's counts add up to the group's totals.
    listed = targets.select("variable", "category").distinct().withColumn("_listed", F.lit(True))
    one = F.col("variable") == variables[0]
    groups = _group_stats(
        counts.join(listed, ["variable", "category"], "left"),
        by,
        F.sum(F.when(one, F.col("n"))).alias("rows"),
        F.sum(F.when(one, F.col("_cat_w"))).alias("_wsum"),
        F.collect_list(F.when(F.col("_listed"), F.struct("variable", "category", "n", "_cat_w"))).alias("_counts"),
    )
    # Groups x target categories is small: both sides are aggregates.
    frame = groups.crossJoin(targets.select("var_order", "variable", "category", "share"))
    mine = F.filter(
        "_counts", lambda c: (c["variable"] == F.col("variable")) & (c["category"] == F.col("category"))
    )
    out = frame.withColumn("_count", F.get(mine, F.lit(0))).withColumns(
        {"n": F.col("_count.n"), "_cat_w": F.col("_count._cat_w")}
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select(
        *by,
        "rows",
        "var_order",
        "variable",
        "category",
        F.col("share").alias("target"),
        n.alias("n"),
        (n / F.col("rows")).alias("raw_share"),
        (F.coalesce(F.col("_cat_w"), F.lit(0.0)) / F.col("_wsum")).alias("weighted_share")
        if weight
        else F.lit(None).cast("double").alias("weighted_share"),
    )


def calibration_table(
    df: DataFrame, targets: DataFrame, weight: str, by: Sequence[str], tol: float = 0.005,
    variables: Sequence[str] | None = None, freq: str | None = None,
) -> DataFrame:
    """Raw and weighted shares against targets, the signed gap, and whether all are within `tol`."""
    shares = category_shares(df, targets, by, weight, variables, freq)
    gap = F.col("weighted_share") - F.col("target")
    flagged = shares.withColumn("gap", gap).withColumn("ok", F.abs(F.col("gap")) < tol)
    return flagged.withColumn("all_ok", F.bool_and("ok").over(Window.partitionBy(*by))).select(
        *by, "var_order", "variable", "category", "raw_share", "weighted_share", "target", "gap", "ok", "all_ok"
    )


def composition_bias(df: DataFrame, targets: DataFrame, by: Sequence[str], threshold: float = 0.05,
                     variables: Sequence[str] | None = None) -> DataFrame:
    """Unweighted shares against population shares: gap, direction and a flag over `threshold`.

    `rows` is the group's row count and `n` the rows in the category.
    """
    shares = category_shares(df, targets, by, None, variables)
    gap = F.col("raw_share") - F.col("target")
    return shares.select(
        *by,
        "rows",
        "variable",
        "category",
        "n",
        F.col("raw_share").alias("sample_share"),
        F.col("target").alias("pop_share"),
        gap.alias("gap"),
        F.when(gap > 0, "over").when(gap < 0, "under").otherwise("even").alias("direction"),
        (F.abs(gap) > threshold).alias("flagged"),
    )
