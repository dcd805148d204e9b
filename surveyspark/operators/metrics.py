"""Discrimination and calibration of probability scores against a 0/1 label.

All metrics are unweighted. Exact AUC aggregates to distinct scores first and
accumulates negatives below each score with distributed running totals, so no
task holds a whole group. The approximate AUC bins scores, bounding state by
the bin count regardless of data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.operators.ranking import running_totals


def _labelled(df: DataFrame, label: str, score: str, by: Sequence[str], count: str | None = None) -> DataFrame:
    return df.where(F.col(label).isin(0, 1) & F.col(score).isNotNull()).select(
        *by, F.col(label).alias("_y"), F.col(score).cast("double").alias("_s"),
        (F.col(count) if count else F.lit(1)).alias("_n"),
    )


def _auc_from_counts(counts: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """counts: (by..., order, _pos, _neg) with `order` unique within a group."""
    before = running_totals(counts, by, [order], ["_neg"])
    credit = F.col("_pos") * (F.col("_neg_before") + F.lit(0.5) * F.col("_neg"))
    per_group = before.groupBy(*by).agg(
        F.sum("_pos").cast("long").alias("n_pos"),
        F.sum("_neg").cast("long").alias("n_neg"),
        F.sum(credit).alias("_credit"),
    )
    auc = F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
        F.col("_credit") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
    )
    return per_group.select(*by, "n_pos", "n_neg", auc.alias("auc"))


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = (), count: str | None = None) -> DataFrame:
    """Exact area under the ROC curve per group; tied (positive, negative) pairs count one half.

    With `count`, a row stands for that many equal ones.
    """
    rows = _labelled(df, label, score, by, count)
    of_class = lambda y: F.sum(F.when(F.col("_y") == y, F.col("_n")).otherwise(0))
    counts = rows.groupBy(*by, "_s").agg(of_class(1).alias("_pos"), of_class(0).alias("_neg"))
    return _auc_from_counts(counts, by, "_s")


def approx_roc_auc(
    df: DataFrame, label: str, score: str, by: Sequence[str] = (), points: int = 1200
) -> DataFrame:
    """AUC from `points` approximate quantiles of each class's scores.

    Every quantile stands for an equal part of its class, whatever the scores' spread, so the
    error is at most about 1 / `points`. One pass with bounded state per group; equal scores
    count one half.
    """
    rows = _labelled(df, label, score, by)
    ranks = [(i + 0.5) / points for i in range(points)]
    of_class = lambda y: F.percentile_approx(F.when(F.col("_y") == y, F.col("_s")), ranks, 100_000)
    aggs = [
        F.count_if(F.col("_y") == 1).alias("n_pos"),
        F.count_if(F.col("_y") == 0).alias("n_neg"),
        of_class(1).alias("_pos"),
        of_class(0).alias("_neg"),
    ]
    groups = rows.groupBy(*by).agg(*aggs)
    below = lambda s: F.aggregate(
        "_neg", F.lit(0.0), lambda total, n: total + F.when(n < s, 1.0).when(n == s, 0.5).otherwise(0.0)
    )
    credit = F.aggregate("_pos", F.lit(0.0), lambda total, s: total + below(s))
    return groups.select(*by, "n_pos", "n_neg", (credit / float(points * points)).alias("auc"))


def brier_score(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Mean squared difference between the probability and the 0/1 label."""
    rows = _labelled(df, label, score, by)
    err = F.pow(F.col("_s") - F.col("_y").cast("double"), 2)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(err).alias("brier")]
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)
