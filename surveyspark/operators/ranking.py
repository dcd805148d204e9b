"""Row numbers and running totals within groups, without one task per group.

A window partitioned only by a wave (or by a 0/1 label) puts a whole group,
possibly a third of the table, on one task. Here rows are range-partitioned on
the full sort key (group first), so a large group spreads over many blocks,
and the tagged blocks are checkpointed so every later step sees the same ones.
Each block is numbered or summed locally by a window partitioned by
(group, block) - balanced by construction - and block totals, a table of at
most (blocks + groups) rows, are accumulated into offsets per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark.session import checkpoint_root


def _blocks(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def _sort_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _ranged(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], blocks: int | None) -> DataFrame:
    """Rows range-partitioned on (group, order) and tagged with their block.

    The blocks are written once to the checkpoint folder: range bounds come
    from sampling, and two evaluations of an input whose row order varies
    (anything after a shuffle) could otherwise place a row in different
    blocks for the local numbering and for the block totals.
    """
    checkpoint_root(df.sparkSession)
    n = blocks or _blocks(df.sparkSession)
    keys = [*[F.col(b) for b in by], *_sort_cols(order)]
    return df.repartitionByRange(n, *keys).withColumn("_block", F.spark_partition_id()).checkpoint(eager=True)


def _offsets(ranged_totals: DataFrame, by: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Per (group, block): the sum of each value over the group's earlier blocks."""
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    return ranged_totals.select(
        *by,
        "_block",
        *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
    )


def row_numbers(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    out: str = "row_number",
    blocks: int | None = None,
) -> DataFrame:
    """Number the rows of each group from 0 in `order` (which must be a total order)."""
    ranged = _ranged(df, by, order, blocks)
    local = Window.partitionBy(*by, "_block").orderBy(*_sort_cols(order))
    numbered = ranged.withColumn("_local", F.row_number().over(local) - 1)
    totals = numbered.groupBy(*by, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = _offsets(totals, by, ["_rows"])
    return (
        numbered.join(offsets, [*by, "_block"])
        .withColumn(out, (F.col("_local") + F.col("_off__rows")).cast("long"))
        .drop("_block", "_local", "_off__rows")
    )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    values: Sequence[str],
    blocks: int | None = None,
    suffix: str = "_before",
) -> DataFrame:
    """For each row, the sum of each value over the group's rows strictly earlier in `order`.

    `order` must be a total order within the group (e.g. distinct values after
    an aggregation), so 'earlier' is well defined.
    """
    ranged = _ranged(df, by, order, blocks)
    local = Window.partitionBy(*by, "_block").orderBy(*_sort_cols(order)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    summed = ranged.withColumns(
        {f"_loc_{v}": F.coalesce(F.sum(v).over(local), F.lit(0)) for v in values}
    )
    totals = summed.groupBy(*by, "_block").agg(*[F.sum(v).alias(v) for v in values])
    offsets = _offsets(totals, by, values)
    joined = summed.join(offsets, [*by, "_block"])
    return joined.withColumns(
        {f"{v}{suffix}": F.col(f"_loc_{v}") + F.col(f"_off_{v}") for v in values}
    ).drop("_block", *[f"_loc_{v}" for v in values], *[f"_off_{v}" for v in values])


def midranks(df: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    """Average rank (from 1) of every distinct non-null value within each group.

    Returns (by..., value, count, out): tied values share the mean of the
    ranks they span. Works on the aggregate of distinct values, so a heavily
    repeated value is one row.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_cnt"))
    before = running_totals(counts, by, [value], ["_cnt"])
    return before.select(
        *by,
        value,
        "_cnt",
        (F.col("_cnt_before") + (F.col("_cnt") + F.lit(1)) / F.lit(2.0)).alias(out),
    )
