"""Labelled numeric vectors: per-class statistics, Gaussian naive Bayes,
least squares, MLlib classifiers, kernels, activations and splits.

Vectors are ``array<double>`` columns; they become MLlib vectors only at the
estimator boundary (``array_to_vector``) and come back as arrays
(``vector_to_array``).  Fitted parameters (class means, centroids) are small
and travel to the driver; rows never do.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import (LinearSVC, LogisticRegression, LogisticRegressionModel,
                                       OneVsRest, RandomForestClassifier)
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityflow.operators.ordering import rank_rows
from cityflow.session import cut_lineage

VAR_FLOOR = 1e-9


def class_stats(train: DataFrame, label: str = "category", vec: str = "x") -> DataFrame:
    """Mean and sample standard deviation of each dimension per class."""
    long = train.select(label, F.posexplode(vec).alias("pos", "v"))
    return (long.groupBy(label, "pos")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"),
                 F.stddev_samp("v").alias("sd"))
            .select(F.col(label).cast("int").alias(label), F.col("pos").cast("int"),
                    "n", "mean", "sd"))


def gaussian_nb_scores(train: DataFrame, test: DataFrame, prior: str = "uniform",
                       label: str = "category", vec: str = "x", key: str = "point_id") -> DataFrame:
    """Log score of every test row for every class: log prior plus the sum of
    log normal densities per dimension (variance floored at 1e-9).

    The class statistics table has classes x dimensions rows, so it is
    broadcast to the exploded test rows.
    """
    stats = class_stats(train, label, vec).withColumn(
        "var", F.greatest(F.coalesce(F.col("sd") * F.col("sd"), F.lit(VAR_FLOOR)), F.lit(VAR_FLOOR)))
    if prior == "empirical":
        counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("nc"))
        total = train.agg(F.count(F.lit(1))).scalar()
        priors = counts.select(label, F.log(F.col("nc") / total).alias("log_prior"))
    else:
        classes = stats.select(label).distinct()
        n_classes = classes.agg(F.count(F.lit(1))).scalar()
        priors = classes.select(label, (-F.log(n_classes.cast("double"))).alias("log_prior"))
    long = test.select(key, F.posexplode(vec).alias("pos", "v"))
    dens = long.join(F.broadcast(stats.select(label, "pos", "mean", "var")), "pos")
    logpdf = (-0.5 * F.log(2 * math.pi * F.col("var"))
              - (F.col("v") - F.col("mean")) ** 2 / (2 * F.col("var")))
    per = dens.groupBy(key, label).agg(F.sum(logpdf).alias("ll"))
    return (per.join(F.broadcast(priors), label)
            .select(key, F.col(label).cast("int").alias(label),
                    (F.col("ll") + F.col("log_prior")).alias("score")))


def argmax_class(scores: DataFrame, key: str = "point_id", label: str = "category",
                 score: str = "score") -> DataFrame:
    """The class with the largest score per key (ties to the smallest)."""
    best = scores.groupBy(key).agg(F.min(F.struct((-F.col(score)).alias("s"),
                                                  F.col(label).alias("c"))).alias("b"))
    return best.select(key, F.col("b.c").cast("int").alias("prediction"),
                       (-F.col("b.s")).alias(score))


def posteriors(scores: DataFrame, key: str = "point_id", label: str = "category",
               n_classes: int | None = None) -> DataFrame:
    """Normalise log scores per key into a probability array over classes
    0..n-1 (log-sum-exp, so large negative scores do not underflow)."""
    w = Window.partitionBy(key)
    p = scores.withColumn("m", F.max("score").over(w)).withColumn(
        "e", F.exp(F.col("score") - F.col("m")))
    p = p.withColumn("p", F.col("e") / F.sum("e").over(w))
    arr = p.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(label, "p"))).alias("ps"))
    return arr.select(key, F.transform("ps", lambda s: s["p"]).alias("probs"))


def classification_metrics(scored: DataFrame, actual: str, prediction: str = "prediction",
                           probs: str | None = None, eps: float = 1e-15) -> DataFrame:
    """n, accuracy, error and (with a probability array) cross-entropy."""
    right = (F.col(prediction) == F.col(actual)).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(right).alias("accuracy"),
            (1 - F.avg(right)).alias("error")]
    if probs:
        p = F.element_at(F.col(probs), F.col(actual).cast("int") + 1)
        p = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
        aggs.append(F.avg(-F.log(p)).alias("log_loss"))
    return scored.agg(*aggs)


def least_squares(train: DataFrame, label: str = "target", vec: str = "x") -> DataFrame:
    """True least-squares coefficients (intercept first), via MLlib's normal
    equations: one distributed pass building the Gram matrix."""
    data = train.select(array_to_vector(vec).alias("features"), F.col(label).alias("label"))
    model = LinearRegression(regParam=0.0, solver="normal", standardization=False,
                             fitIntercept=True).fit(data)
    rows = [("intercept", float(model.intercept))] + [
        (f"x{i}", float(c)) for i, c in enumerate(model.coefficients)]
    return train.sparkSession.createDataFrame(rows, "term string, coef double")


def _features(df: DataFrame, vec: str) -> DataFrame:
    return df.withColumn("features", array_to_vector(vec))


def fit_softmax(train: DataFrame, label: str = "category", vec: str = "x",
                max_iter: int = 200) -> LogisticRegressionModel:
    """Multinomial logistic regression (one softmax layer)."""
    lr = LogisticRegression(family="multinomial", maxIter=max_iter, regParam=0.0,
                            labelCol=label, featuresCol="features")
    return lr.fit(_features(train, vec))


def score_probabilities(model, df: DataFrame, vec: str = "x", key: str = "point_id") -> DataFrame:
    """(key, prediction, probs) from any MLlib probabilistic classifier."""
    out = model.transform(_features(df, vec))
    return out.select(key, F.col("prediction").cast("int").alias("prediction"),
                      vector_to_array("probability").alias("probs"))


def fit_forest(train: DataFrame, n_trees: int = 50, label: str = "category", vec: str = "x",
               seed: int = 42):
    return RandomForestClassifier(numTrees=n_trees, labelCol=label, featuresCol="features",
                                  seed=seed).fit(_features(train, vec))


def mean_probabilities(*scored: DataFrame, key: str = "point_id") -> DataFrame:
    """Average probability arrays of several models; the top class wins
    (ties to the smallest class)."""
    long = scored[0].select(key, "probs")
    for s in scored[1:]:
        long = long.unionByName(s.select(key, "probs"))
    n = len(scored)
    exploded = long.select(key, F.posexplode("probs").alias("c", "p"))
    avg = exploded.groupBy(key, "c").agg((F.sum("p") / n).alias("p"))
    arr = avg.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("c", "p"))).alias("cp"))
    best = F.array_min(F.transform("cp", lambda s: F.struct((-s["p"]).alias("np"), s["c"].alias("c"))))
    return arr.select(key, best["c"].cast("int").alias("prediction"),
                      F.transform("cp", lambda s: s["p"]).alias("probs"))


def one_vs_rest_svm(train: DataFrame, test: DataFrame, label: str = "category", vec: str = "x",
                    key: str = "point_id", reg: float = 0.0) -> DataFrame:
    """One linear hinge-loss model per class; the largest margin wins."""
    ovr = OneVsRest(classifier=LinearSVC(regParam=reg, maxIter=100), labelCol=label,
                    featuresCol="features")
    model = ovr.fit(_features(train, vec).withColumn(label, F.col(label).cast("double")))
    return model.transform(_features(test, vec)).select(
        key, F.col("prediction").cast("int").alias("prediction"))


def one_vs_one_poly_svm(train: DataFrame, test: DataFrame, label: str = "category",
                        vec: str = "x", key: str = "point_id", degree: int = 3,
                        reg: float = 0.0) -> DataFrame:
    """Pairwise linear hinge-loss models on a degree-``degree`` polynomial
    feature expansion; each pair votes and the most votes win (ties to the
    smallest class)."""
    poly = PolynomialExpansion(degree=degree, inputCol="raw", outputCol="features")
    tr = poly.transform(train.withColumn("raw", array_to_vector(vec)))
    te = poly.transform(test.withColumn("raw", array_to_vector(vec))).cache()
    classes = sorted(r[0] for r in tr.select(label).distinct().collect())
    votes = None
    for i, a in enumerate(classes):
        for b in classes[i + 1:]:
            pair = tr.where(F.col(label).isin(a, b)).withColumn(
                "y", (F.col(label) == b).cast("double"))
            model = LinearSVC(regParam=reg, maxIter=100, labelCol="y",
                              featuresCol="features").fit(pair)
            v = model.transform(te).select(key, F.when(F.col("prediction") == 1.0, F.lit(b))
                                           .otherwise(F.lit(a)).alias("c"))
            votes = v if votes is None else votes.unionByName(v)
    counts = votes.groupBy(key, "c").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(key).agg(F.min(F.struct((-F.col("n")).alias("n"), F.col("c"))).alias("b"))
    return best.select(key, F.col("b.c").cast("int").alias("prediction"))


def fourier_features(df: DataFrame, dim: int, gamma: float, n: int, seed: int, vec: str = "x") -> DataFrame:
    """Add ``raw``: ``n`` random waves of the vector.  The dot product of two
    rows' waves approaches the kernel exp(-gamma * squared distance)."""
    rng = np.random.default_rng(seed)
    waves, shifts = rng.normal(0, math.sqrt(2 * gamma), (dim, n)), rng.uniform(0, 2 * math.pi, n)

    @F.pandas_udf("array<double>")
    def raw(x: pd.Series) -> pd.Series:
        return pd.Series(list(np.cos(np.stack(x.to_numpy()) @ waves + shifts) * math.sqrt(2 / n)), dtype=object)

    return df.withColumn("raw", raw(vec))


def radial_svm(train: DataFrame, test: DataFrame, gamma: float, label: str = "label", vec: str = "x", key: str = "point_id",
               waves: int = 200, reg: float = 1e-4, seed: int = 42) -> DataFrame:
    """Support-vector classifier with a radial kernel, for two classes 0 and 1.

    The kernel is approximated by random Fourier features.  That makes the
    model linear, so its work grows with the rows and not with their pairs.
    """
    dim = len(train.select(vec).first()[0])
    fit, score = (fourier_features(df, dim, gamma, waves, seed, vec) for df in (train, test))
    fit, score = _features(cut_lineage(fit.select(label, "raw")), "raw"), _features(score, "raw")
    model = LinearSVC(regParam=reg, maxIter=100, labelCol=label, featuresCol="features").fit(fit)
    return model.transform(score).select(key, F.col("prediction").cast("int").alias("prediction"))


def centroids(train: DataFrame, label: str = "category", vec: str = "x") -> dict[int, list[float]]:
    """Element-wise mean vector per class: fitted parameters, one per class."""
    stats = train.select(label, F.posexplode(vec).alias("pos", "v")).groupBy(label, "pos").agg(
        F.avg("v").alias("m"))
    arr = stats.groupBy(label).agg(F.sort_array(F.collect_list(F.struct("pos", "m"))).alias("pm"))
    return {r[label]: [s["m"] for s in r["pm"]] for r in arr.collect()}


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def kernel_similarity(df: DataFrame, cents: dict[int, list[float]], vec: str = "x",
                      key: str = "point_id", label: str = "category",
                      degree: int = 2, gamma: float | None = None) -> DataFrame:
    """Distances and kernel similarities of every row to each class centroid."""
    dim = len(next(iter(cents.values()))) if cents else 1
    g = gamma if gamma is not None else 1.0 / dim
    cs = F.array(*[F.struct(F.lit(c).alias("c"), F.array(*[F.lit(float(v)) for v in m]).alias("m"))
                   for c, m in sorted(cents.items())])
    x = F.col(vec)
    out = df.select(key, vec, F.explode(cs).alias("cm"))
    m = F.col("cm.m")
    diff = F.zip_with(x, m, lambda a, b: a - b)
    sq = F.aggregate(diff, F.lit(0.0), lambda acc, d: acc + d * d)
    dot = _dot(x, m)
    return out.select(
        key, F.col("cm.c").cast("int").alias(label),
        F.sqrt(sq).alias("euclidean"),
        F.aggregate(diff, F.lit(0.0), lambda acc, d: acc + F.abs(d)).alias("manhattan"),
        F.array_max(F.transform(diff, lambda d: F.abs(d))).alias("chebyshev"),
        dot.alias("linear"),
        F.pow(1 + dot, F.lit(float(degree))).alias("poly"),
        F.exp(-F.lit(g) * sq).alias("rbf"))


def activations(df: DataFrame, t: str = "target", vec: str = "x", key: str = "point_id",
                alpha: float = 0.01) -> DataFrame:
    """Sigmoid, tanh, ReLU, leaky ReLU, ELU and step of a score, and the
    softmax of a vector (shifted by its maximum before exponentiating)."""
    c = F.col(t)
    shifted = F.transform(vec, lambda v: F.exp(v - F.array_max(vec)))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, v: acc + v)
    return df.select(
        key,
        (1 / (1 + F.exp(-c))).alias("sigmoid"),
        F.tanh(c).alias("tanh"),
        F.greatest(c, F.lit(0.0)).alias("relu"),
        F.when(c > 0, c).otherwise(alpha * c).alias("leaky"),
        F.when(c > 0, c).otherwise(alpha * (F.exp(c) - 1)).alias("elu"),
        F.when(c > 0, 1).otherwise(0).alias("step"),
        F.transform(shifted, lambda v: v / total).alias("softmax"))


def positional_split(df: DataFrame, order: str = "point_id", train_fraction: float = 0.8) -> DataFrame:
    """The first floor(fraction * n) rows in ``order`` are 'train', the rest 'test'."""
    ranked = rank_rows(df.select(order), F.col(order), name="pos")
    n = df.agg(F.count(F.lit(1))).scalar()
    return ranked.select(order, F.col("pos").cast("long"),
                         F.when(F.col("pos") <= F.floor(n * train_fraction), "train")
                         .otherwise("test").alias("part"))


def holdout_sample(df: DataFrame, n: int, seed: int = 42, key: str = "point_id") -> DataFrame:
    """Exactly min(n, rows) rows flagged ``in_sample``: the first n in a
    seeded hash order."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    ranked = rank_rows(df.select(key).withColumn("_h", h), F.col("_h"), F.col(key), name="_r")
    return ranked.select(key, (F.col("_r") <= n).alias("in_sample"))


def index_values(df: DataFrame, col: str, key: str) -> DataFrame:
    """Replace a value by its 0-based position among the distinct values in
    ascending order (the distinct values are ranked, then joined back)."""
    values = df.select(col).distinct()
    ranked = rank_rows(values, F.col(col).asc(), name="_r")
    return df.join(ranked, col).select(key, col, (F.col("_r") - 1).cast("int").alias("index"))


# Reference SQL (DuckDB dialect).
CLASS_STATS_SQL = """
SELECT CAST(category AS INTEGER) AS category, CAST(pos - 1 AS INTEGER) AS pos, count(*) AS n,
       avg(v) AS mean, stddev_samp(v) AS sd
FROM (SELECT category, unnest(x) AS v, unnest(range(1, len(x) + 1)) AS pos
      FROM knn_points WHERE role = 'train')
GROUP BY category, pos
"""

POSITIONAL_SPLIT_SQL = """
SELECT point_id, pos, CASE WHEN pos <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS part
FROM (SELECT point_id, row_number() OVER (ORDER BY point_id) AS pos, count(*) OVER () AS n
      FROM knn_points)
"""

SCORE_TRANSFORMS_SQL = """
SELECT point_id, 1 / (1 + exp(-target)) AS sigmoid, tanh(target) AS tanh,
       greatest(target, 0) AS relu,
       CASE WHEN target > 0 THEN target ELSE 0.01 * target END AS leaky,
       CASE WHEN target > 0 THEN target ELSE 0.01 * (exp(target) - 1) END AS elu,
       CASE WHEN target > 0 THEN 1 ELSE 0 END AS step,
       [exp(v - list_max(x)) / list_sum([exp(u - list_max(x)) for u in x]) for v in x] AS softmax
FROM knn_points
"""

CATEGORY_INDEX_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS r FROM income_records)
           WHERE r = 1),
v AS (SELECT e, CAST(row_number() OVER (ORDER BY e) - 1 AS INTEGER) AS index
      FROM (SELECT DISTINCT trim(education) AS e FROM d))
SELECT record_id, trim(education) AS education, index FROM d JOIN v ON trim(education) = v.e
"""
