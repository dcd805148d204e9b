"""Unequal-probability sampling from a frame, repeatable at any partitioning.

Every random draw is a hash of the unit's key with a salt per purpose
(`key_uniform`), so a unit's fate never depends on which task reads it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.functions.columns import key_uniform
from surveyspark.functions.draws import uniforms
from surveyspark.session import save_table


def inclusion_probability(
    frame: DataFrame,
    factors: DataFrame,
    base: float = 0.04,
    bounds: tuple[float, float] = (0.001, 0.99),
    out: str = "incl_prob",
) -> DataFrame:
    """Base rate times one factor per listed variable, clamped to `bounds`.

    A unit's value matches a factor's category exactly; an unlisted level or
    NULL has factor 1. Each variable's factors are joined by category; only the
    names of the frame's listed variables reach the driver.
    """
    known = factors.where(F.col("variable").isin(frame.columns))
    prob, joined = F.lit(base), frame
    for variable in sorted(r["variable"] for r in known.select("variable").distinct().collect()):
        listed = known.where(F.col("variable") == variable).groupBy(F.col("category").alias(variable))
        joined = joined.join(listed.agg(F.max("factor").alias(f"_factor_{variable}")), variable, "left")
        prob = prob * F.coalesce(F.col(f"_factor_{variable}"), F.lit(1.0))
    lo, hi = bounds
    clamped = F.least(F.lit(hi), F.greatest(F.lit(lo), prob))
    return joined.select(*[c for c in frame.columns if c != out], clamped.alias(out))


def poisson_sample(df: DataFrame, prob: str, key: str, salt: str = "sel", out: str = "u") -> DataFrame:
    """Keep each row independently when its key's uniform draw is below its own probability."""
    return df.withColumn(out, key_uniform(salt, key)).where(F.col(out) < F.col(prob))


def sample_exact(df: DataFrame, n: int, key: str, salt: str = "pick", out: str = "u_pick",
                 rank: str = "pick_rank") -> DataFrame:
    """Simple random sample of exactly `n` rows without replacement.

    Keeps the `n` rows with the smallest key draw (ties by key): a top-k that
    each task reduces to k rows before one merge. Fewer than `n` input rows is
    an error, never a shorter sample.
    """
    drawn = df.withColumn(out, key_uniform(salt, key))
    top = drawn.orderBy(F.col(out), F.col(key)).limit(n)
    # The window spans the k kept rows only.
    ranked = top.withColumn(rank, F.row_number().over(Window.orderBy(F.col(out), F.col(key))).cast("int")).persist()
    got = ranked.count()
    if got < n:
        ranked.unpersist()
        raise ValueError(f"only {got} rows to sample from; {n} required")
    return ranked


def _first_in_order(frame: DataFrame, surveys: int, share: float, key: str) -> DataFrame:
    """Per survey, the rows among the first `share` of all in its random order, with their `survey` and draw (`pick`)."""

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            for survey, draw in enumerate(uniforms([f"pick{r + 1}" for r in range(surveys)], keys), 1):
                at = np.flatnonzero(draw < share)
                if len(at):
                    columns = [*batch.take(pa.array(at)).columns, pa.array(np.full(len(at), survey, np.int32)), pa.array(draw[at])]
                    yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "survey", "pick"])

    schema = frame.withColumns({"survey": F.lit(1), "pick": F.lit(0.0)}).schema
    return frame.where(F.col(key).isNotNull()).mapInArrow(picked, schema)


def repeated_samples(frame: DataFrame, surveys: int, n: int, prob: str, key: str) -> DataFrame:
    """The respondents of surveys 1 to `surveys`, each a Poisson draw from the frame and `n` of those drawn (all if fewer).

    The `n` with the smallest draws respond, so only the start of a survey's random order is looked
    at: as much as holds `n` drawn rows by the sum of the probabilities, and more if that was too little.
    """
    expected = frame.agg(F.sum(prob)).first()[0] or 0.0
    share = min(1.4 * n / expected, 1.0) if expected else 1.0
    while True:
        chosen = key_uniform(F.concat(F.lit("sel"), F.col("survey").cast("string")), key) < F.col(prob)
        drawn = save_table(_first_in_order(frame, surveys, share, key).where(chosen), "drawn")
        if share == 1.0 or drawn.groupBy("survey").count().where(F.col("count") >= n).count() == surveys:
            break
        share = min(8 * share, 1.0)
    place = F.row_number().over(Window.partitionBy("survey").orderBy("pick", key))
    return drawn.withColumn("_place", place).where(F.col("_place") <= n).drop("_place", "pick")


def expected_sample_size(frame: DataFrame, areas: DataFrame, prob: str = "incl_prob") -> DataFrame:
    """Per area: listed units, expected Poisson draws (sum of probabilities) and their mean."""
    per_area = frame.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("_units"), F.sum(prob).alias("_draws")
    )
    out = areas.select("area_id").join(per_area, "area_id", "left")
    units = F.coalesce(F.col("_units"), F.lit(0)).cast("long")
    draws = F.coalesce(F.col("_draws"), F.lit(0.0))
    return out.select(
        "area_id",
        units.alias("units"),
        draws.alias("expected_draws"),
        F.when(units > 0, draws / units).alias("mean_incl_prob"),
    )
