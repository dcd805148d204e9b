"""Connected components: of a link table, as a distributed job, and of the rows of one group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.session import save_table


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every linked id that is not itself its component's smallest id.

    `links` has two bigint columns; direction, repeats, self links and nulls do not
    matter. An id missing from the result is the smallest of its component (or has
    no link), so callers use `coalesce(component, id)`. No links give no rows.

    Alternates two steps until nothing changes: attach every larger neighbour of an
    id to the smallest id around it, then attach the smaller neighbours to the
    smallest of them. Both are a minimum per id (combined before the shuffle) and a
    join, so an id with very many links never has to fit in one task.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(
        a.isNotNull() & b.isNotNull() & (a != b)
    )
    edges = save_table(edges.distinct(), "links")
    before = _fingerprint(edges)
    while before[0]:
        edges = save_table(_small_star(_large_star(edges)), "links")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("lo").alias("at"), F.col("hi").alias("near")).unionAll(
        edges.select(F.col("hi").alias("at"), F.col("lo").alias("near"))
    )
    smallest = both.groupBy("at").agg(F.least(F.min("near"), F.col("at")).alias("root"))
    joined = edges.join(smallest, edges["lo"] == smallest["at"])
    return joined.select("hi", F.col("root").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("root"))
    joined = edges.join(smallest, "hi")
    moved = joined.where("lo <> root").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
    return moved.unionAll(smallest.select("hi", F.col("root").alias("lo"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free sum of row hashes; equal tables give equal values."""
    row_hash = F.xxhash64("hi", "lo").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(row_hash)).first())


def smallest_reachable(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each row reaches through a symmetric boolean link matrix."""
    root = ids.copy()
    while True:
        near = np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1)
        near = np.minimum(near, root)
        if (near == root).all():
            return root
        root = near
