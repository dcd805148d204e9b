"""The forest's bootstrap over patterns, and its trees against a direct search. All rows are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyspark.operators import forest, metrics, modeling

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    """20,000 rows of at most 80 patterns; `a` and `b` together shape the label."""
    draw = lambda name, n: F.pmod(F.xxhash64(F.lit(name), "id"), F.lit(n)).cast("double")
    df = spark.range(20_000).select("id", draw("a", 2).alias("a"), draw("b", 5).alias("b"), draw("c", 2).alias("c"))
    support = F.when(F.col("b") > 2, 0.3 + 0.4 * F.col("a")).otherwise(0.2)
    label = (draw("y", 1000) < 1000 * support).cast("int")
    return df.select(*FEATURES, label.alias("label"), (1.0 + F.col("id") % 2).alias("w"))


def _patterns(rows):
    return rows.groupBy(*FEATURES, "label", "w").agg(F.count(F.lit(1)).alias("_n"))


def test_repeated_rows_are_drawn_together(rows):
    patterns = _patterns(rows)
    cuts = forest._cut_points(patterns, FEATURES)
    assert [list(c) for c in cuts] == [[0.5], [0.5, 1.5, 2.5, 3.5], [0.5]]
    sample = forest._bootstrap(patterns, FEATURES, "label", "w", cuts, 2000, 1, 3).toPandas()
    assert len(sample) == patterns.count() <= 80
    taken = np.stack([np.frombuffer(t, np.int32) for t in sample["taken"]])
    totals = taken.sum(axis=0)
    # 20,000 rows, each taken Poisson(1) times: mean and variance of a sample's size are 20,000.
    assert abs(totals.mean() - 20_000) < 20
    assert 0.8 < totals.var() / 20_000 < 1.2


def test_trees_match_a_direct_search(rows):
    trees, seed, min_leaf = 6, 5, 400
    patterns = _patterns(rows)
    cuts = forest._cut_points(patterns, FEATURES)
    drawn = forest._bootstrap(patterns, FEATURES, "label", "w", cuts, trees, seed, 2)
    grown = forest._grow(drawn, cuts, trees, 3, min_leaf, len(FEATURES), np.random.default_rng(seed))
    sample = drawn.toPandas()
    x = np.stack([np.frombuffer(b, np.uint8) for b in sample["x"]]).astype(float)
    taken = np.stack([np.frombuffer(b, np.int32) for b in sample["taken"]])
    y, w = sample["label"].to_numpy(), sample["weight"].to_numpy()

    def impurity(weights):
        p = (weights * y).sum() / weights.sum()
        return 2 * p * (1 - p) * weights.sum()

    for t in range(trees):
        at = forest.reached(x, grown.feature[t], grown.cut[t], 3)
        for node in range(1, 16):
            below = np.array([node in {a >> s for s in range(4)} for a in at])
            if not below.any():
                continue
            n = taken[:, t] * below
            assert np.isclose(grown.weight[t, node], (n * w).sum())
            assert np.isclose(grown.share[t, node], (n * w * y).sum() / (n * w).sum())
            best = 0.0
            for f, points in enumerate(cuts):
                for cut in points:
                    left = x[:, f] <= cut
                    if min(n[left].sum(), n[~left].sum()) >= min_leaf:
                        parts = impurity(n * w * left) + impurity(n * w * ~left)
                        best = max(best, impurity(n * w) - parts)
            assert np.isclose(grown.decrease[t, node], best if node < 8 else 0.0)


def test_leaves_that_predict_the_same_label_are_merged():
    tree = forest.Forest.empty(1, 2)
    tree.feature[0, [1, 2, 3]] = 0
    tree.share[0, 1:8] = 0.4, 0.2, 0.6, 0.1, 0.3, 0.45, 0.8
    merged = forest._merge_leaves(tree)
    assert list(merged.feature[0, 1:8]) == [0, -1, 0, -1, -1, -1, -1]
    assert merged.node_counts()[0] == 5 and merged.depths()[0] == 2


def test_forest_does_not_depend_on_partitions(rows):
    grow = lambda df: forest.grow_forest(df, FEATURES, "label", "w", 5, 3, 25, 2, 42)
    one, other = grow(rows.repartition(1)), grow(rows.repartition(7, "b"))
    assert (one.feature == other.feature).all() and (one.cut == other.cut).all()
    assert np.allclose(one.share, other.share)
    scored = rows.withColumn("p", one.probability(FEATURES)).groupBy(*FEATURES).agg(F.count_distinct("p").alias("n"))
    assert scored.where("n <> 1").isEmpty()


def test_counted_rows_fit_and_score_like_single_ones(spark, rows):
    counted = rows.groupBy(*FEATURES, "label").agg(F.count(F.lit(1)).alias("n"))
    one, other = modeling.fit_preprocessing(rows, FEATURES), modeling.fit_preprocessing(counted, FEATURES, count="n")
    assert one.medians == other.medians and np.isclose(one.weight_total, other.weight_total)
    for f in FEATURES:
        assert np.isclose(one.means[f], other.means[f]) and np.isclose(one.scales[f], other.scales[f])
    assert metrics.roc_auc(rows, "label", "b").first() == metrics.roc_auc(counted, "label", "b", count="n").first()
