"""Mixing sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.session import save_table

WORD = r"[^\x20\x09-\x0D]+"
DRAW_BINS = 4096


def word_count(text: Column) -> Column:
    """Number of words, runs without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, most: float, source_col: str = "source"
) -> DataFrame:
    """(source, source_size, target): how many words the mix takes from each source.

    `sizes` has the source and `size` of every document. The sources, in code point order with
    null last, take `weights` in turn and share `share` times all words by weight. A target
    stops at `most` times its source's size; the excess goes to the others by weight until no
    target is above. The windows run over one row per source.
    """
    totals = sizes.groupBy(F.col(source_col).alias("source")).agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    limited = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most)))
    # Fill all sources to one level per unit of weight. In the order in which sources reach their
    # limit, the level that remains for the rest rises while limits bind and falls afterwards, so
    # the level sought is the highest.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    full = F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = (wanted - full) / F.sum("weight").over(onward)
    levelled = limited.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
    return levelled.select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def mixing_plan(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """`docs` with size, source_size, target and copies, how often the mix takes each document.

    A source's repetition rate is target / source_size. Each document is taken floor(rate) times,
    and once more with a probability equal to the fraction: when its draw, a hash of its id and
    `seed`, is below the fraction. Where a source has few, long documents, such draws alone
    could miss its target widely, so the fraction gives way to the draw up to which the
    documents' words come nearest to the target. Reruns agree on any cluster. Null texts have
    size 0. A source without words has rate 0. Rows with equal ids share their draw.
    Existing columns with the names of the new ones are replaced. An empty table gives an empty result.
    """
    added = ["size", "source_size", "target", "copies"]
    draw = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(f"mix {seed}")), 11) * F.lit(2.0**-53)
    size = word_count(F.col(text_col))
    sizes = save_table(docs.select(F.col(source_col).alias("source"), size.alias("size"), draw.alias("draw")), "text-sizes")
    targets = source_targets(sizes, weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = save_table(targets.withColumn("whole", F.floor(rate)), "source-targets")
    limits = save_table(_with_draw_limits(targets, sizes).withColumnRenamed("source", "_source"), "draw-limits")
    sized = docs.drop(*[c for c in added if c not in (id_col, text_col, source_col)]).withColumn("size", size)
    joined = sized.join(limits, sized[source_col].eqNullSafe(limits["_source"]))
    return joined.withColumn("copies", F.col("whole") + (draw < F.col("limit")).cast("bigint")).drop("_source", "whole", "limit")


def _with_draw_limits(targets: DataFrame, sizes: DataFrame) -> DataFrame:
    """`targets` with `limit`: documents whose draw is below it are taken once more.

    The words of each source are added up in `DRAW_BINS` ranges of draws. Only in the range in which
    its target is reached are documents put in order.
    """
    binned = sizes.withColumn("bin", F.floor(F.col("draw") * DRAW_BINS))
    upward = Window.partitionBy("of").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = binned.groupBy(F.col("source").alias("of"), "bin").agg(F.sum("size").alias("words"))
    bins = bins.withColumn("before", F.coalesce(F.sum("words").over(upward), F.lit(0)))
    wanted = F.col("target") - F.col("whole") * F.col("source_size")
    reached = bins.join(targets, bins["of"].eqNullSafe(targets["source"])).where(
        (F.col("before") <= wanted) & (wanted < F.col("before") + F.col("words"))
    )
    reached = reached.select("of", F.col("bin").alias("last_bin"), (wanted - F.col("before")).alias("missing"))
    rows = binned.join(reached, binned["source"].eqNullSafe(reached["of"]) & (binned["bin"] == reached["last_bin"]))
    by_draw = Window.partitionBy("of").orderBy("draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    too_many = F.sum("size").over(by_draw) - F.col("size") / 2 > F.col("missing")
    limits = rows.select("of", "draw", "last_bin", too_many.alias("too_many")).groupBy("of").agg(
        F.coalesce(F.min(F.when(F.col("too_many"), F.col("draw"))), (F.min("last_bin") + 1) / DRAW_BINS).alias("limit")
    )
    limit = F.when(wanted > 0, F.col("limit")).otherwise(F.lit(0.0))
    return targets.join(limits, targets["source"].eqNullSafe(limits["of"]), "left").withColumn("limit", limit).drop("of")


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options
) -> DataFrame:
    """The mix itself: the columns of `docs`, each document as often as `mixing_plan` takes it."""
    own = docs.toDF(*(f"own {c}" for c in docs.columns))  # apart from the plan's columns
    names = {"id_col": f"own {id_col}", "text_col": f"own {text_col}", "source_col": f"own {source_col}"}
    planned = mixing_plan(own, **names, **options).where("copies > 0")
    repeated = planned.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*(F.col(f"`own {c}`").alias(c) for c in docs.columns))
