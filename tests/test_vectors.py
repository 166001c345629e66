import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cityflow.operators import vectors as vx
from cityflow.plans import vector_jobs
from oracle import assert_same

CASES = [
    (vector_jobs.class_feature_stats, vx.CLASS_STATS_SQL),
    (vector_jobs.positional_split, vx.POSITIONAL_SPLIT_SQL),
    (vector_jobs.score_transforms, vx.SCORE_TRANSFORMS_SQL),
    (vector_jobs.category_index, vx.CATEGORY_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, which):
    d = f"{data_root}/{which}"
    assert_same(job(spark, d), d, sql)


def _accuracy(spark, sf_dir, df):
    test = spark.read.parquet(f"{sf_dir}/knn_points.parquet").where("role = 'test'")
    j = df.join(test.select("point_id", "category"), "point_id")
    majority = test.groupBy("category").count().agg(F.max("count")).first()[0] / test.count()
    return j.agg(F.avg((F.col("prediction") == F.col("category")).cast("double"))).first()[0], majority


@pytest.mark.parametrize("job,floor,margin", [
    (vector_jobs.softmax_classifier, 0.6, 0.2),
    (vector_jobs.category_svm_one_vs_rest, 0.5, 0.15),
    (vector_jobs.gaussian_naive_bayes, 0.5, 0.15),
    (vector_jobs.ensemble_average, 0.5, 0.15),
])
def test_classifiers_learn(spark, sf_dir, job, floor, margin):
    acc, majority = _accuracy(spark, sf_dir, job(spark, sf_dir))
    assert acc >= floor and acc > majority + margin


def test_least_squares_recovers_known_line(spark):
    # Made-up points on target = 1 + 2 x0 - 3 x1.
    rows = [(i, [float(i % 7), float(i % 5)], float(1 + 2 * (i % 7) - 3 * (i % 5))) for i in range(40)]
    df = spark.createDataFrame(rows, "point_id long, x array<double>, target double")
    coef = {r["term"]: r["coef"] for r in vx.least_squares(df).collect()}
    assert abs(coef["intercept"] - 1) < 1e-6 and abs(coef["x0"] - 2) < 1e-6 and abs(coef["x1"] + 3) < 1e-6


def test_saved_model_scores_like_the_original(spark, sf_dir, scratch):
    reloaded = vector_jobs.score_saved_model(spark, sf_dir, folder=f"{scratch}/m")
    pts = spark.read.parquet(f"{sf_dir}/knn_points.parquet")
    original = vx.score_probabilities(vx.fit_softmax(pts.where("role = 'train'")), pts)
    assert reloaded.select("point_id", "prediction").exceptAll(
        original.select("point_id", "prediction")).count() == 0


def test_holdout_sample_exact_size(spark, sf_dir):
    s = vector_jobs.holdout_sample(spark, sf_dir, n=123)
    assert s.where("in_sample").count() == 123
    assert s.exceptAll(vector_jobs.holdout_sample(spark, sf_dir, n=123)).count() == 0


def test_kernels_known_answer(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0])], "point_id long, x array<double>")
    r = vx.kernel_similarity(df, {0: [3.0, 4.0]}).first()
    assert abs(r["euclidean"] - 2.8284271) < 1e-6
    assert r["manhattan"] == 4.0 and r["chebyshev"] == 2.0 and r["linear"] == 11.0
    assert r["poly"] == 144.0


def test_radial_svm_separates_rings(spark):
    rnd = np.random.default_rng(3)
    angle, label = rnd.uniform(0, 2 * np.pi, 900), rnd.integers(0, 2, 900)
    radius = np.where(label, 2.0, 1.0) + rnd.uniform(-0.2, 0.2, 900)
    rows = spark.createDataFrame([(i, [float(r * np.cos(a)), float(r * np.sin(a))], int(c)) for i, (a, r, c) in enumerate(zip(angle, radius, label))],
                                 "point_id long, x array<double>, label int")
    train, test = rows.where("point_id < 600"), rows.where("point_id >= 600")
    right = vx.radial_svm(train, test, gamma=1.0).join(test, "point_id").where("prediction = label").count()
    assert right >= 0.97 * 300


def test_classification_metrics_known_answer(spark):
    scored = spark.createDataFrame([(0, 0, [.8, .2]), (1, 1, [.5, .5]), (1, 0, [1.0, 0.0])], "actual int, prediction int, p array<double>")
    got = vx.classification_metrics(scored, "actual", probs="p").first()
    assert (got.n, round(got.accuracy, 6), round(got.error, 6)) == (3, .666667, .333333)
    assert got.log_loss == pytest.approx(-(math.log(.8) + math.log(.5) + math.log(1e-15)) / 3)
