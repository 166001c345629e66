"""Model and vector jobs over the ``knn_points`` table."""

from __future__ import annotations

import os

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.operators import census, vectors as vx
from cityflow.session import output_path
from cityflow.sources.tables import table


def _points(spark: SparkSession, base_dir: str):
    pts = table(spark, base_dir, "knn_points")
    return pts, pts.where(F.col("role") == "train"), pts.where(F.col("role") == "test")


def class_feature_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    _, train, _ = _points(spark, base_dir)
    return vx.class_stats(train)


def _gnb_scores(spark, base_dir, prior):
    _, train, test = _points(spark, base_dir)
    return vx.gaussian_nb_scores(train, test, prior), test


def gaussian_naive_bayes(spark: SparkSession, base_dir: str, prior: str = "uniform") -> DataFrame:
    scores, _ = _gnb_scores(spark, base_dir, prior)
    return vx.argmax_class(scores)


def gaussian_nb_log_loss(spark: SparkSession, base_dir: str, prior: str = "uniform") -> DataFrame:
    scores, test = _gnb_scores(spark, base_dir, prior)
    pred = vx.argmax_class(scores).join(vx.posteriors(scores), "point_id")
    scored = pred.join(test.select("point_id", "category"), "point_id")
    return vx.classification_metrics(scored, "category", probs="probs")


def linear_least_squares(spark: SparkSession, base_dir: str) -> DataFrame:
    _, train, _ = _points(spark, base_dir)
    return vx.least_squares(train)


def softmax_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    _, train, test = _points(spark, base_dir)
    return vx.score_probabilities(vx.fit_softmax(train), test)


def ensemble_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean class probabilities of softmax, a 50-tree forest and Gaussian NB."""
    _, train, test = _points(spark, base_dir)
    soft = vx.score_probabilities(vx.fit_softmax(train), test)
    forest = vx.score_probabilities(vx.fit_forest(train, 50), test)
    gnb = vx.posteriors(vx.gaussian_nb_scores(train, test))
    return vx.mean_probabilities(soft, forest, gnb)


def save_category_model(spark: SparkSession, base_dir: str, folder: str) -> None:
    """Fit a softmax model on the training points and save it in ``folder``."""
    _, train, _ = _points(spark, base_dir)
    vx.fit_softmax(train).write().overwrite().save(os.path.join(folder, "model"))


def score_points(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    """Score all points with the model that an earlier run saved in ``folder``,
    and write the scores beside it."""
    scores = os.path.join(folder, "scores")
    model = LogisticRegressionModel.load(os.path.join(folder, "model"))
    vx.score_probabilities(model, table(spark, base_dir, "knn_points")).write.mode("overwrite").parquet(scores)
    return spark.read.parquet(scores)


def score_saved_model(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Fit and save a model, then score all points from its folder alone."""
    folder = folder or output_path(spark, "score_saved_model", base_dir)
    save_category_model(spark, base_dir, folder)
    return score_points(spark, base_dir, folder)


def positional_split(spark: SparkSession, base_dir: str, train_fraction: float = 0.8) -> DataFrame:
    pts, _, _ = _points(spark, base_dir)
    return vx.positional_split(pts, "point_id", train_fraction)


def holdout_sample(spark: SparkSession, base_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    pts, _, _ = _points(spark, base_dir)
    return vx.holdout_sample(pts, n, seed)


def vector_kernel_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    pts, train, _ = _points(spark, base_dir)
    return vx.kernel_similarity(pts, vx.centroids(train))


def score_transforms(spark: SparkSession, base_dir: str) -> DataFrame:
    pts, _, _ = _points(spark, base_dir)
    return vx.activations(pts)


def category_index(spark: SparkSession, base_dir: str, col: str = "education") -> DataFrame:
    records = census.distinct_records(table(spark, base_dir, "income_records"))
    return vx.index_values(records.withColumn(col, F.trim(col)), col, "record_id")


def category_svm_one_vs_rest(spark: SparkSession, base_dir: str) -> DataFrame:
    _, train, test = _points(spark, base_dir)
    return vx.one_vs_rest_svm(train, test)


def category_svm_one_vs_one(spark: SparkSession, base_dir: str) -> DataFrame:
    _, train, test = _points(spark, base_dir)
    return vx.one_vs_one_poly_svm(train, test)
