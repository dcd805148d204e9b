"""Weighted estimates of a 0/1 outcome with Kish-adjusted Wald intervals.

Every interval is p +/- z*sqrt(p(1-p)/eff), where eff is an effective sample
size from the Kish design effect of the group's weights. There are no strata,
clusters or replicate weights. Estimates use only rows with a valid outcome.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.functions.columns import Z95, wald_moe
from surveyspark.operators.weighting import stack_categories


def valid_outcome(y: str) -> F.Column:
    return F.col(y).isin(0, 1)


def _valid_rows(df: DataFrame, y: str, freq: str | None) -> DataFrame:
    """Respondent rows with a valid outcome; cells already hold valid-row sums."""
    return df if freq else df.where(valid_outcome(y))


def _weighted_sums(w: str, y: str, freq: str | None = None):
    """n, sum(w) and sum(w*y) over valid rows.

    With `freq`, the input is weighted cells: `freq` counts the cell's valid
    rows and `y` holds the sum of their outcomes.
    """
    wc, yc = F.col(w), F.col(y).cast("double")
    if freq:
        fc = F.col(freq)
        return [F.sum(fc).alias("n"), F.sum(wc * fc).alias("_sw"), F.sum(wc * yc).alias("_swy")]
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(wc).alias("_sw"),
        F.sum(wc * yc).alias("_swy"),
    ]


def _p():
    return F.try_divide(F.col("_swy"), F.col("_sw"))


def _subgroup_moe(p: F.Column, n: F.Column, deff: F.Column, z: float) -> F.Column:
    eff = F.greatest(n / deff, F.lit(1.0))
    return wald_moe(p, eff, z)


def weighted_proportion(
    df: DataFrame, y: str, weight: str, by: Sequence[str], eff_n: DataFrame, z: float = Z95,
    freq: str | None = None,
) -> DataFrame:
    """Per group: valid rows, p = sum(w*y)/sum(w), se, moe and the unclamped interval.

    `eff_n` holds (by..., eff_n), the effective size of each group's weights
    over all its rows (rounded, as reported).
    """
    sums = _valid_rows(df, y, freq).groupBy(*by).agg(*_weighted_sums(weight, y, freq))
    out = sums.join(eff_n.select(*by, "eff_n"), list(by), "right")
    p = _p()
    se = F.sqrt(F.try_divide(p * (F.lit(1.0) - p), F.col("eff_n")))
    return out.select(
        *by,
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_valid"),
        p.alias("p"),
        "eff_n",
        se.alias("se"),
        (F.lit(z) * se).alias("moe"),
        (p - F.lit(z) * se).alias("ci_lo"),
        (p + F.lit(z) * se).alias("ci_hi"),
    )


def compare_estimates(df: DataFrame, y: str, weight: str, by: Sequence[str], benchmark: str,
                      freq: str | None = None, benchmark_n: str | None = None) -> DataFrame:
    """Unweighted and weighted means, their shift, and the mean of a benchmark column.

    With `freq` the input is weighted cells: `y` and `benchmark` hold sums over
    the cell's valid rows, `freq` and `benchmark_n` their counts.
    """
    yc, w = F.col(y).cast("double"), F.col(weight)
    if freq:
        aggs = [
            F.try_divide(F.sum(yc), F.sum(freq)).alias("unweighted"),
            F.try_divide(F.sum(w * yc), F.sum(w * F.col(freq))).alias("weighted"),
            F.try_divide(F.sum(benchmark), F.sum(benchmark_n)).alias("benchmark"),
        ]
    else:
        aggs = [
            F.avg(yc).alias("unweighted"),
            F.try_divide(F.sum(w * yc), F.sum(w)).alias("weighted"),
            F.avg(benchmark).alias("benchmark"),
        ]
    sums = _valid_rows(df, y, freq).groupBy(*by).agg(*aggs)
    return sums.select(
        *by,
        "unweighted",
        "weighted",
        (F.col("weighted") - F.col("unweighted")).alias("shift"),
        "benchmark",
        (F.col("weighted") - F.col("benchmark")).alias("weighted_error"),
        (F.col("unweighted") - F.col("benchmark")).alias("unweighted_error"),
    )


def subgroup_estimates(
    df: DataFrame,
    y: str,
    weight: str,
    by: Sequence[str],
    variables: Sequence[str],
    deff: DataFrame,
    z: float = Z95,
) -> DataFrame:
    """Weighted proportion for each non-missing level of each variable within each group.

    The margin of error uses the group's overall design effect (by..., deff):
    moe = z*sqrt(p(1-p)/max(n/deff, 1)). All variables share one unpivoted
    aggregate, so the table is scanned once.
    """
    rows = df.where(valid_outcome(y)).select(*by, *variables, weight, y)
    stacked = stack_categories(rows, variables, [*by, weight, y]).where(F.col("category").isNotNull())
    sums = stacked.groupBy(*by, "variable", "category").agg(*_weighted_sums(weight, y))
    out = sums.join(deff.select(*by, "deff"), list(by))
    p = _p()
    return out.select(
        *by,
        "variable",
        "category",
        F.col("n").cast("long").alias("n"),
        p.alias("p"),
        _subgroup_moe(p, F.col("n"), F.col("deff"), z).alias("moe"),
    )


def level_estimates(
    df: DataFrame, y: str, weight: str, by: Sequence[str], level: F.Column, name: str, deff: DataFrame, z: float = Z95,
    keep_null: bool = False,
) -> DataFrame:
    """As subgroup_estimates for a single level expression.

    NULL levels are left out unless `keep_null`, in which case they form a
    level of their own, so the levels' n add up to the group's valid rows.
    """
    rows = df.where(valid_outcome(y)).withColumn(name, level)
    if not keep_null:
        rows = rows.where(F.col(name).isNotNull())
    sums = rows.groupBy(*by, name).agg(*_weighted_sums(weight, y))
    out = sums.join(deff.select(*by, "deff"), list(by))
    p = _p()
    return out.select(
        *by,
        name,
        F.col("n").cast("long").alias("n"),
        p.alias("p"),
        _subgroup_moe(p, F.col("n"), F.col("deff"), z).alias("moe"),
    )


def weighted_crosstab(
    df: DataFrame, y: str, weight: str, by: Sequence[str], row: str, col: str, deff: DataFrame, z: float = Z95,
    freq: str | None = None,
) -> DataFrame:
    """Every observed row x col cell: n, weighted p, moe and the cell's share of the group's weight."""
    rows = _valid_rows(df, y, freq).where(F.col(row).isNotNull() & F.col(col).isNotNull())
    sums = rows.groupBy(*by, row, col).agg(*_weighted_sums(weight, y, freq)).where(F.col("n") > 0)
    totals = sums.groupBy(*by).agg(F.sum("_sw").alias("_total_w"))
    out = sums.join(totals, list(by)).join(deff.select(*by, "deff"), list(by))
    p = _p()
    return out.select(
        *by,
        row,
        col,
        F.col("n").cast("long").alias("n"),
        p.alias("p"),
        _subgroup_moe(p, F.col("n"), F.col("deff"), z).alias("moe"),
        (F.col("_sw") / F.col("_total_w")).alias("weighted_share"),
    )


def frequency_table(df: DataFrame, variables: Sequence[str], by: Sequence[str], weight: str | None = None) -> DataFrame:
    """Count and share of each non-missing level, with weighted share and rank within variable.

    Shares are over the group's rows where the variable is non-missing. Rank 1
    is the largest count; ties go to the smaller category in binary order.
    The window runs over the aggregate (levels per variable), not over rows.
    """
    w = F.col(weight) if weight else F.lit(1.0)
    stacked = stack_categories(df.withColumn("_w", w), variables, [*by, "_w"]).where(F.col("category").isNotNull())
    counts = stacked.groupBy(*by, "variable", "category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_w").alias("_sw")
    )
    per_var = Window.partitionBy(*by, "variable")
    ranking = per_var.orderBy(F.desc("n"), F.col("category").cast("binary"))
    return counts.select(
        *by,
        "variable",
        "category",
        F.col("n").cast("long").alias("n"),
        (F.col("n") / F.sum("n").over(per_var)).alias("share"),
        (F.col("_sw") / F.sum("_sw").over(per_var)).alias("weighted_share"),
        F.row_number().over(ranking).cast("int").alias("rank"),
    )


def cell_estimates(
    df: DataFrame,
    y: str,
    pred: str,
    weight: str,
    by: Sequence[str],
    cells: Sequence[str],
    deff: DataFrame,
    min_n: int = 10,
    z: float = Z95,
) -> DataFrame:
    """Observed and predicted weighted means per cell, with a [0, 1]-clamped interval.

    Rows need a valid outcome and every cell key; cells with fewer than
    `min_n` rows are dropped. eff = max(n/deff, 1) with the group's deff as
    given (rounded to 4 decimals by the caller when reports require it).
    """
    keys_ok = F.lit(True)
    for c in cells:
        keys_ok = keys_ok & F.col(c).isNotNull()
    rows = df.where(valid_outcome(y) & keys_ok)
    wc = F.col(weight)
    sums = rows.groupBy(*by, *cells).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(wc).alias("_sw"),
        F.sum(wc * F.col(y).cast("double")).alias("_swy"),
        F.sum(wc * F.col(pred)).alias("_swp"),
    ).where(F.col("n") >= min_n)
    out = sums.join(deff.select(*by, "deff"), list(by))
    predicted = F.col("_swp") / F.col("_sw")
    eff = F.greatest(F.col("n") / F.col("deff"), F.lit(1.0))
    se = F.sqrt(predicted * (F.lit(1.0) - predicted) / eff)
    return out.select(
        *by,
        *cells,
        F.col("n").cast("long").alias("n"),
        (F.col("_swy") / F.col("_sw")).alias("observed"),
        predicted.alias("predicted"),
        F.greatest(F.lit(0.0), predicted - F.lit(z) * se).alias("ci_lo"),
        F.least(F.lit(1.0), predicted + F.lit(z) * se).alias("ci_hi"),
    )


def cell_contrast(
    cells: DataFrame,
    by: Sequence[str],
    row: str,
    col: str,
    value: str,
    levels: Sequence[tuple[str, str]],
    high: str,
    low: str,
    out: str = "gap",
) -> DataFrame:
    """Pivot cells into one row per (group, row) and give value[high] - value[low].

    `levels` maps each pivoted level to its output column name; absent cells
    are NULL, and so is the contrast when either side is.
    """
    names = dict(levels)
    pivoted = cells.groupBy(*by, row).pivot(col, [lvl for lvl, _ in levels]).agg(F.first(value))
    renamed = pivoted.select(*by, row, *[F.col(f"`{lvl}`").alias(name) for lvl, name in levels])
    return renamed.withColumn(out, F.col(names[high]) - F.col(names[low]))


def sequential_change(est: DataFrame, order: str, value: str = "p", moe: str = "moe") -> DataFrame:
    """Pair each group with the nearest earlier one: change and the moe of the change.

    The window runs over one row per group (waves), never over respondents.
    """
    w = Window.orderBy(order)
    prev = est.select(
        order,
        value,
        moe,
        F.lag(order).over(w).alias(f"previous_{order}"),
        F.lag(value).over(w).alias(f"previous_{value}"),
        F.lag(moe).over(w).alias("_prev_moe"),
    ).where(F.col(f"previous_{order}").isNotNull())
    return prev.select(
        order,
        f"previous_{order}",
        value,
        f"previous_{value}",
        (F.col(value) - F.col(f"previous_{value}")).alias("change"),
        F.sqrt(F.col(moe) ** 2 + F.col("_prev_moe") ** 2).alias("moe_change"),
    )
