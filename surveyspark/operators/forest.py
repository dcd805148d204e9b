"""Random forest of a 0/1 label, grown on distinct patterns instead of rows.

Rows that agree in features, label and weight form a pattern. A bootstrap takes each row
Poisson(1) times, so it takes the n rows of a pattern Poisson(n) times together: drawing that
number gives the same trees as drawing row by row, but no pass over the rows per tree or level.

All trees grow together, one level per Spark job. Tasks tally their patterns by tree, node and
feature value; only these totals, whose number doesn't depend on the data's size, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Most values of a feature between which splits are looked for; beyond it, quantiles stand for them.
MAX_VALUES = 32
# Patterns that one task tallies, at most, in a large table.
TASK_PATTERNS = 50_000

NODES_SCHEMA = "tree int, node int, feature int, cut double, weight double, share double, decrease double"


@dataclass
class Forest:
    """Binary trees as arrays by tree and node: the root is node 1, node i has children 2i and 2i + 1.

    A row goes left when its `feature` is at most `cut`; leaves have feature -1. `weight` and `share` are
    the weighted sample size and its share of label 1, `decrease` is the split's weighted impurity decrease.
    """

    feature: np.ndarray
    cut: np.ndarray
    weight: np.ndarray
    share: np.ndarray
    decrease: np.ndarray

    @classmethod
    def empty(cls, trees: int, depth: int) -> "Forest":
        shape = (trees, 2 ** (depth + 1))
        return cls(np.full(shape, -1), np.full(shape, np.inf), *[np.zeros(shape) for _ in range(3)])

    def probability(self, features: Sequence[str]) -> Column:
        """The trees' mean share of label 1 in the leaf that a row reaches."""
        trees = [t for t in range(len(self.feature)) if self.weight[t, 1] > 0]
        depth = int(self.depths().max())

        @F.pandas_udf("double")
        def score(rows: pd.DataFrame) -> pd.Series:
            x = rows.to_numpy(dtype=float)
            total = np.zeros(len(x))
            for t in trees:
                total += self.share[t, reached(x, self.feature[t], self.cut[t], depth)]
            return pd.Series(total / len(trees))

        return score(F.struct(*features))

    def importances(self, n_features: int) -> np.ndarray:
        """Per feature: its share of a tree's impurity decrease, averaged over the trees that split."""
        found = np.zeros((len(self.feature), n_features))
        tree, node = np.nonzero(self.feature >= 0)
        np.add.at(found, (tree, self.feature[tree, node]), self.decrease[tree, node])
        totals = found.sum(axis=1, keepdims=True)
        return (found / np.where(totals > 0, totals, 1.0)).sum(axis=0) / max(int((totals > 0).sum()), 1)

    def node_counts(self) -> np.ndarray:
        return 1 + 2 * (self.feature >= 0).sum(axis=1)

    def depths(self) -> np.ndarray:
        """Per tree: the number of splits on its longest path."""
        last = np.where(self.feature >= 0, np.arange(self.feature.shape[1]), 0).max(axis=1)
        return np.array([int(node).bit_length() for node in last])

    def save(self, path: str) -> None:
        """Write one row per place of a node, from which `load` reads the forest back."""
        columns = (self.feature, self.cut, self.weight, self.share, self.decrease)
        places = np.ndindex(self.feature.shape)
        rows = [(t, i, *[c[t, i].item() for c in columns]) for t, i in places]
        SparkSession.active().createDataFrame(rows, NODES_SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, path: str) -> "Forest":
        nodes = SparkSession.active().read.schema(NODES_SCHEMA).parquet(path).toPandas().sort_values(["tree", "node"])
        shape = (nodes["tree"].nunique(), nodes["node"].nunique())
        return cls(*[nodes[c].to_numpy().reshape(shape) for c in ("feature", "cut", "weight", "share", "decrease")])


def reached(x: np.ndarray, feature: np.ndarray, cut: np.ndarray, steps: int) -> np.ndarray:
    """The node of one tree that each row of `x` is in after `steps` splits, or its leaf if that comes first."""
    nodes, rows = np.arange(len(feature)), np.arange(len(x))
    left = np.where(feature >= 0, 2 * nodes, nodes)
    at = np.ones(len(x), dtype=np.int64)
    for _ in range(steps):
        at = left[at] + (x[rows, feature[at]] > cut[at])
    return at


def grow_forest(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str,
    trees: int,
    depth: int,
    min_leaf: int,
    per_split: int,
    seed: int,
    count: str | None = None,
) -> Forest:
    """Grow `trees` trees (Gini) on bootstrap samples of `df`, whose features must not be missing.

    Every split chooses among `per_split` random features and leaves at least `min_leaf` sampled rows on
    each side. The same rows give the same forest, however they are partitioned. With `count`, a row
    stands for that many equal ones.
    """
    n = F.sum(count) if count else F.count(F.lit(1))
    patterns = df.groupBy(*features, label, weight).agg(n.alias("_n")).persist()
    sample = None
    try:
        tasks = max(df.sparkSession.sparkContext.defaultParallelism, patterns.count() // TASK_PATTERNS)
        cuts = _cut_points(patterns, features)
        sample = _bootstrap(patterns, features, label, weight, cuts, trees, seed, tasks).persist()
        return _merge_leaves(_grow(sample, cuts, trees, depth, min_leaf, per_split, np.random.default_rng(seed)))
    finally:
        patterns.unpersist()
        if sample is not None:
            sample.unpersist()


def _cut_points(patterns: DataFrame, features: Sequence[str]) -> list[np.ndarray]:
    """Per feature: the midpoints between its neighbouring values, or between quantiles of very many values."""
    pairs = [F.struct(F.lit(i).alias("i"), F.col(f).cast("double").alias("value")) for i, f in enumerate(features)]
    ranks = [(r + 1) / MAX_VALUES for r in range(MAX_VALUES)]
    values = patterns.select(F.inline(F.array(*pairs))).distinct()
    found = values.groupBy("i").agg(F.percentile_approx("value", ranks, 10_000).alias("values")).collect()
    points = {r["i"]: np.unique(r["values"]) for r in found}
    return [(points[i][1:] + points[i][:-1]) / 2 for i in range(len(features))]


def _bootstrap(patterns: DataFrame, features: Sequence[str], label: str, weight: str, cuts: list[np.ndarray],
               trees: int, seed: int, tasks: int) -> DataFrame:
    """Each pattern's feature values, as numbers of their interval, and how often each tree's sample takes it.

    The draws depend on the seed and on what the pattern holds, not on its place.
    """

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = np.column_stack([np.searchsorted(c, b[f].to_numpy(float)) for f, c in zip(features, cuts)])
            taken = [
                np.random.Generator(np.random.Philox(key=int(k) % 2**64)).poisson(n, trees).astype(np.int32).tobytes()
                for k, n in zip(b["_key"], b["_n"])
            ]
            yield pd.DataFrame({"x": [r.tobytes() for r in x.astype(np.uint8)], "taken": taken,
                                "label": b[label].astype(float), "weight": b[weight].astype(float)})

    keyed = patterns.withColumn("_key", F.xxhash64(F.lit(seed), *features, label, weight))
    return keyed.repartition(tasks, "_key").mapInPandas(draw, "x binary, taken binary, label double, weight double")


def _grow(sample: DataFrame, cuts: list[np.ndarray], trees: int, depth: int, min_leaf: int, per_split: int,
          rng: np.random.Generator) -> Forest:
    forest = Forest.empty(trees, depth)
    tree = np.arange(trees)[:, None]
    values = max(len(c) for c in cuts) + 1
    for level in range(depth):
        nodes = np.arange(2**level, 2 ** (level + 1))
        tried = rng.random((trees, len(nodes), len(cuts))).argsort(axis=2)[:, :, :per_split]
        left = _tally(sample, forest, level, tried, values).cumsum(axis=-1)
        total = left[:, :, :, :1, -1:]
        right = total - left
        if level == 0:
            forest.weight[:, 1], forest.share[:, 1] = total[1, :, 0, 0, 0], _share(total)[:, 0, 0, 0]

        fall = _impurity(total) - _impurity(left) - _impurity(right)
        allowed = (left[0] >= min_leaf) & (right[0] >= min_leaf)
        # Rounded, so that equally good splits stay equal whatever order the weights were added in.
        gain = np.where(allowed, np.round(fall / np.maximum(total[1], 1e-300), 12), 0.0).reshape(trees, len(nodes), -1)
        best = gain.argmax(axis=2)
        t, i = np.nonzero(gain.max(axis=2) > 0)
        which, value = np.divmod(best[t, i], values)
        node = nodes[i]
        forest.feature[t, node] = tried[t, i, which]
        forest.cut[t, node] = value
        forest.decrease[t, node] = fall[t, i, which, value]
        for child, side in ((2 * node, left), (2 * node + 1, right)):
            held = side[:, t, i, which, value]
            forest.weight[t, child], forest.share[t, child] = held[1], _share(held)
    t, node = np.nonzero(forest.feature >= 0)
    forest.cut[t, node] = [cuts[f][int(c)] for f, c in zip(forest.feature[t, node], forest.cut[t, node])]
    return forest


def _merge_leaves(forest: Forest) -> Forest:
    """Undo splits, from the bottom up, whose two leaves predict the same label."""
    ones = forest.share > 0.5
    for node in range(forest.feature.shape[1] // 2 - 1, 0, -1):
        left, right = 2 * node, 2 * node + 1
        leaves = (forest.feature[:, left] < 0) & (forest.feature[:, right] < 0)
        idle = (forest.feature[:, node] >= 0) & leaves & (ones[:, left] == ones[:, right])
        forest.feature[idle, node], forest.cut[idle, node], forest.decrease[idle, node] = -1, np.inf, 0.0
    return forest


def _share(totals: np.ndarray) -> np.ndarray:
    return np.clip(totals[2] / np.where(totals[1] > 0, totals[1], 1.0), 0.0, 1.0)


def _impurity(totals: np.ndarray) -> np.ndarray:
    """Gini impurity times weight."""
    p = _share(totals)
    return 2 * p * (1 - p) * totals[1]


def _tally(sample: DataFrame, forest: Forest, level: int, tried: np.ndarray, values: int) -> np.ndarray:
    """Sampled rows, their weight and the weight of label 1, by tree, node of the level, tried feature and value."""
    trees, nodes, per_split = tried.shape
    feature, cut = forest.feature, forest.cut

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((3, trees, nodes * per_split * values))
        for b in batches:
            x = np.frombuffer(b"".join(b["x"]), np.uint8).reshape(len(b), -1)
            taken = np.frombuffer(b"".join(b["taken"]), np.int32).reshape(len(b), trees)
            weight, label = b["weight"].to_numpy(), b["label"].to_numpy()
            for t in range(trees):
                at = reached(x, feature[t], cut[t], level) - nodes
                rows = np.flatnonzero((at >= 0) & (taken[:, t] > 0))
                at = at[rows]
                column = x[rows[:, None], tried[t, at]]
                cells = ((at[:, None] * per_split + np.arange(per_split)) * values + column).ravel()
                n = taken[rows, t].astype(float)
                for s, amount in enumerate((n, n * weight[rows], n * weight[rows] * label[rows])):
                    sums[s, t] += np.bincount(cells, np.repeat(amount, per_split), sums.shape[2])
        flat = sums.reshape(3, -1)
        cell = np.flatnonzero(flat[0])
        yield pd.DataFrame({"cell": cell, "n": flat[0, cell], "w": flat[1, cell], "w1": flat[2, cell]})

    parts = sample.mapInPandas(tally, "cell long, n double, w double, w1 double")
    found = parts.groupBy("cell").agg(F.sum("n").alias("n"), F.sum("w").alias("w"), F.sum("w1").alias("w1")).toArrow()
    totals = np.zeros((3, trees * nodes * per_split * values))
    totals[:, found["cell"].to_numpy()] = [found[c].to_numpy() for c in ("n", "w", "w1")]
    return totals.reshape(3, trees, nodes, per_split, values)
