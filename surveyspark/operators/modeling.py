"""Design matrix, preprocessing and survey-weighted support models.

Preprocessing statistics (medians, means, deviations) are one aggregate each
and travel as a single small row; features become an MLlib vector only at the
estimator boundary. Survey weights reach only the final fits: imputation,
scaling, cross-validation and the metrics are unweighted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.codebook import FEATURES, INDICATORS, KEEP_NULL_COLUMNS, NUMERIC_FEATURES, OUTCOME
from surveyspark.functions.columns import key_uniform, valid_or_null
from surveyspark.operators.forest import Forest, grow_forest
from surveyspark.operators.ranking import row_numbers


def design_matrix(
    df: DataFrame,
    keys: Sequence[str] = ("response_id", "wave_id"),
    indicators: Sequence[tuple[str, str, str]] = INDICATORS,
    numeric: Sequence[tuple[str, str, int, int]] = NUMERIC_FEATURES,
    keep_null: Sequence[str] = KEEP_NULL_COLUMNS,
    label: str = OUTCOME,
    order: Sequence[str] = FEATURES,
) -> DataFrame:
    """One 0/1 column per listed level (baseline levels get none), numeric scales as doubles.

    A missing answer gives 0, except in `keep_null` columns, whose indicators
    stay missing. Numeric features outside their scale are missing. The label
    is the outcome when it is 0 or 1, else missing.
    """
    exprs = {}
    for name, column, level in indicators:
        c = F.col(column)
        if column in keep_null:
            exprs[name] = F.when(c.isNotNull(), (c == F.lit(level)).cast("double"))
        else:
            exprs[name] = c.eqNullSafe(F.lit(level)).cast("double")
    for name, column, lo, hi in numeric:
        exprs[name] = valid_or_null(column, lo, hi).cast("double")
    lab = F.when(F.col(label).isin(0, 1), F.col(label)).cast("int")
    return df.select(*keys, *[exprs[f].alias(f) for f in order], lab.alias("label"))


def training_rows(matrix: DataFrame) -> DataFrame:
    return matrix.where(F.col("label").isNotNull())


def feature_medians(df: DataFrame, features: Sequence[str] = FEATURES, accuracy: int | None = None,
                    count: str | None = None) -> DataFrame:
    """Per feature: the median of its non-missing values and its missing count.

    Exact medians (an even count averages the middle pair) by default; with
    `accuracy`, an approximate median of bounded rank error 1/accuracy. With `count`, a row
    stands for that many equal ones, which exact medians respect.
    """
    def med(f: str):
        if accuracy is None:
            return F.percentile(f, 0.5, F.col(count)) if count else F.median(f)
        return F.percentile_approx(f, 0.5, accuracy).cast("double")

    def missing(f: str):
        gap = F.col(f).isNull()
        return F.sum(F.when(gap, F.col(count)).otherwise(0)) if count else F.count_if(gap)

    wide = df.agg(
        *[med(f).alias(f"m_{f}") for f in features],
        *[missing(f).alias(f"z_{f}") for f in features],
    )
    pairs = ", ".join(f"'{f}', `m_{f}`, `z_{f}`" for f in features)
    return wide.select(F.expr(f"stack({len(features)}, {pairs}) AS (feature, median, n_missing)")).select(
        "feature", F.col("median").cast("double").alias("median"), F.col("n_missing").cast("long").alias("n_missing")
    )


@dataclass
class Preprocessing:
    """Fitted imputation and scaling: one value per feature."""

    medians: dict[str, float]
    means: dict[str, float] | None = None
    scales: dict[str, float] | None = None
    weight_total: float | None = None

    def impute(self, df: DataFrame) -> DataFrame:
        return df.withColumns({f: F.coalesce(F.col(f), F.lit(m)) for f, m in self.medians.items()})

    def standardize(self, df: DataFrame) -> DataFrame:
        assert self.means is not None and self.scales is not None
        return df.withColumns(
            {f: (F.col(f) - F.lit(self.means[f])) / F.lit(self.scales[f]) for f in self.means}
        )

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (f, self.medians[f], (self.means or {}).get(f), (self.scales or {}).get(f)) for f in self.medians
        ]
        return spark.createDataFrame(rows, "feature string, median double, mean double, scale double")

    @classmethod
    def read(cls, table: DataFrame) -> "Preprocessing":
        """The preprocessing that `table` describes, one row per feature."""
        rows = table.collect()
        medians = {r["feature"]: r["median"] for r in rows}
        if any(r["mean"] is None for r in rows):
            return cls(medians)
        return cls(medians, {r["feature"]: r["mean"] for r in rows}, {r["feature"]: r["scale"] for r in rows})


def fit_preprocessing(train: DataFrame, features: Sequence[str] = FEATURES, scale: bool = True,
                      accuracy: int | None = None, weight: str | None = None,
                      count: str | None = None) -> Preprocessing:
    """Medians from the training rows; with `scale`, means and population deviations after imputation.

    The scaling pass also totals `weight` (1 per row without it), which the
    penalty of the weighted fit needs. Only one row of statistics per step is
    brought to the driver. With `count`, a row stands for that many equal ones.
    """
    med_row = feature_medians(train, features, accuracy, count).collect()
    medians = {r["feature"]: r["median"] if r["median"] is not None else 0.0 for r in med_row}
    pre = Preprocessing(medians)
    if scale:
        imputed = pre.impute(train)
        w = F.col(weight).cast("double") if weight else F.lit(1.0)
        mean, deviation = F.avg, F.stddev_pop
        if count:
            n = F.col(count)
            w = w * n
            mean = lambda f: F.sum(F.col(f) * n) / F.sum(n)
            # Around the median, so that large values with a small spread lose no digits.
            off = lambda f: F.col(f) - medians[f]
            square = lambda f: F.sum(off(f) * off(f) * n) / F.sum(n) - F.pow(F.sum(off(f) * n) / F.sum(n), 2)
            deviation = lambda f: F.sqrt(F.greatest(square(f), F.lit(0.0)))
        row = imputed.agg(
            *[mean(f).alias(f"a_{f}") for f in features],
            *[deviation(f).alias(f"s_{f}") for f in features],
            F.sum(w).alias("_weight_total"),
        ).first()
        pre.means = {f: float(row[f"a_{f}"]) for f in features}
        pre.scales = {f: (float(row[f"s_{f}"]) if row[f"s_{f}"] else 1.0) or 1.0 for f in features}
        pre.weight_total = float(row["_weight_total"])
    return pre


def standardization_table(train: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: mean, population sd and scale (sd, or 1 when sd is 0) of the imputed feature."""
    pre = Preprocessing({r["feature"]: r["median"] for r in feature_medians(train, features).collect()})
    imputed = pre.impute(train)
    wide = imputed.agg(*[F.avg(f).alias(f"a_{f}") for f in features],
                       *[F.stddev_pop(f).alias(f"s_{f}") for f in features])
    pairs = ", ".join(f"'{f}', `a_{f}`, `s_{f}`" for f in features)
    long = wide.select(F.expr(f"stack({len(features)}, {pairs}) AS (feature, mean, sd)"))
    return long.select("feature", "mean", "sd", F.when(F.col("sd") == 0, 1.0).otherwise(F.col("sd")).alias("scale"))


def _assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def fit_logistic(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    weight: str | None = None,
    c: float = 1.0,
    max_iter: int = 500,
    tol: float = 1e-7,
    count: str | None = None,
) -> tuple[LogisticRegressionModel, Preprocessing]:
    """Median imputation, standardisation, then L2-penalised logistic regression.

    Minimises 0.5*||beta||^2 + C * sum(w * logloss) with an unpenalised
    intercept. MLlib scales its loss by 1/sum(w), so regParam = 1/(C*sum(w)).

    Rows that agree in all features and the label add the same term to the loss, so the solver
    runs on distinct patterns with summed weights, and its passes don't grow with the rows.
    With `count`, a row of `train` already stands for that many equal ones.
    """
    pre = fit_preprocessing(train, features, scale=True, weight=weight, count=count)
    w = F.col(weight) if weight else F.lit(1.0)
    w = w * F.col(count) if count else w
    total = pre.weight_total
    patterns = train.groupBy(*features, "label").agg(F.sum(w.cast("double")).alias("_w"))
    data = _assemble(pre.standardize(pre.impute(patterns)), features)
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="_w",
        regParam=1.0 / (c * float(total)),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    return _fit_cached(lr, data), pre


def _fit_cached(estimator, data: DataFrame):
    """Fit on a persisted copy: iterative solvers rescan their input many times."""
    data = data.select("features", "label", "_w").persist()
    try:
        return estimator.fit(data)
    finally:
        data.unpersist()


def fit_forest(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    weight: str | None = None,
    trees: int = 200,
    depth: int = 5,
    min_leaf: int = 25,
    seed: int = 42,
    subset: int | None = None,
    count: str | None = None,
) -> tuple[Forest, Preprocessing]:
    """Median imputation, then a random forest (Gini, bootstrap, floor(sqrt(p)) features per split).

    With `count`, a row of `train` stands for that many equal ones.
    """
    pre = fit_preprocessing(train, features, scale=False, count=count)
    w = F.col(weight) if weight else F.lit(1.0)
    rows = pre.impute(train).withColumn("_w", w.cast("double"))
    k = int(subset or max(int(len(features) ** 0.5), 1))
    return grow_forest(rows, features, "label", "_w", trees, depth, min_leaf, k, seed, count), pre


def predict_probability(model, pre: Preprocessing, df: DataFrame, out: str, features: Sequence[str] = FEATURES,
                        standardize: bool = False, keep_features: bool = False) -> DataFrame:
    """Append the probability of class 1 under a fitted model, and drop the features unless told to keep them."""
    given = df.withColumn("_given", F.struct(*features)) if keep_features else df
    prepared = pre.impute(given)
    if standardize:
        prepared = pre.standardize(prepared)
    if isinstance(model, Forest):
        scored, probability = prepared, model.probability(features)
    else:
        scored, probability = model.transform(_assemble(prepared, features)), vector_to_array("probability")[1]
    keep = [c for c in df.columns if c not in features]
    again = [F.col(f"_given.{f}").alias(f) for f in features] if keep_features else []
    return scored.select(*keep, *again, probability.alias(out))


def ensemble(df: DataFrame, columns: Sequence[str], out: str) -> DataFrame:
    """Equal-weight mean of several model probabilities."""
    total = F.lit(0.0)
    for c in columns:
        total = total + F.col(c)
    return df.withColumn(out, total / F.lit(float(len(columns))))


def coefficient_table(model: LogisticRegressionModel, spark: SparkSession, features: Sequence[str] = FEATURES,
                      intercept: bool = False) -> DataFrame:
    """Feature and coefficient per model term (per standard deviation of the feature)."""
    rows = [(f, float(c)) for f, c in zip(features, model.coefficients.toArray())]
    if intercept:
        rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coef double")


def odds_ratios(coefs: DataFrame) -> DataFrame:
    """exp(coef), direction, and rank by signed coefficient descending (ties by feature)."""
    from pyspark.sql import Window

    ranking = Window.orderBy(F.desc("coef"), F.col("feature"))
    return coefs.where(F.col("feature") != "intercept").select(
        "feature",
        "coef",
        F.exp("coef").alias("odds_ratio"),
        F.when(F.col("coef") > 0, "up").otherwise("down").alias("direction"),
        F.row_number().over(ranking).cast("int").alias("rank"),
    )


def importance_table(model: Forest, spark: SparkSession,
                     features: Sequence[str] = FEATURES, top: int | None = None) -> DataFrame:
    """Impurity importances (summing to 1), ranked descending, ties by feature; optionally the top few."""
    from pyspark.sql import Window

    values = model.importances(len(features))
    total = float(values.sum()) or 1.0
    rows = [(f, float(v) / total) for f, v in zip(features, values)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    ranking = Window.orderBy(F.desc("importance"), F.col("feature"))
    ranked = df.withColumn("rank", F.row_number().over(ranking).cast("int"))
    return ranked.where(F.col("rank") <= top) if top else ranked


def with_folds(train: DataFrame, k: int = 5, key: str = "response_id", salt: str = "fold") -> DataFrame:
    """`train` with its fold: within each label class, the position by the key's draw, then key, mod k.

    Positions come from distributed row numbers, so a class is never one task.
    """
    drawn = train.withColumn("_u", key_uniform(salt, key))
    numbered = row_numbers(drawn, ["label"], [F.col("_u"), F.col(key)], out="_pos")
    return numbered.withColumn("fold", (F.col("_pos") % k).cast("int")).select(*train.columns, "fold")


def forest_summary(model: Forest, spark: SparkSession) -> DataFrame:
    """One row per tree: its index, node count, depth and weight."""
    rows = [(i, int(n), int(d), 1.0) for i, (n, d) in enumerate(zip(model.node_counts(), model.depths()))]
    return spark.createDataFrame(rows, "tree int, num_nodes int, depth int, tree_weight double")
