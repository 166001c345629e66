import numpy as np
import pytest
from pyspark.sql import functions as F
from cityflow.plans import census_jobs, model_jobs


@pytest.fixture(scope="module")
def split(spark, sf_dir):
    vec, enc = census_jobs.encoded(spark, sf_dir)
    vec = vec.cache()
    return vec.where(~F.col("is_test")), vec.where(F.col("is_test")), enc


def test_naive_bayes_scores(spark, sf_dir):
    nb = model_jobs.income_naive_bayes(spark, sf_dir).collect()
    assert all(r["prediction"] == (1 if r["score1"] > r["score0"] else 0) for r in nb)


def test_smote_balances(spark, sf_dir):
    out = model_jobs.income_smote_balance(spark, sf_dir)
    counts = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    assert len(set(counts.values())) == 1
    assert out.where("synthetic and record_id is not null").count() == 0


def test_selection_jobs(spark, sf_dir):
    imp = model_jobs.feature_importance_selection(spark, sf_dir, n_trees=20).collect()
    assert abs(sum(r["importance"] for r in imp) - 1) < 1e-6 and any(r["kept"] for r in imp)


def test_small_grid(split):
    train, _, _ = split
    g = model_jobs.grid_search(train, k=2, grid=[(0.1, 5, 2), (0.1, 10, 2)]).collect()
    assert sum(r["best"] for r in g) == 1


def test_weakest_feature_goes_first(spark):
    # Made-up rows: the label follows the features with weights 3, 2, 1 and 0.
    rng = np.random.default_rng(4)
    x = rng.normal(size=(4000, 4))
    y = rng.random(4000) < 1 / (1 + np.exp(-x @ [1, 3, 0, 2]))
    data = spark.createDataFrame([(r.tolist(), float(v)) for r, v in zip(x, y)], "features array<double>, label double")
    got = {r.feature: r.dropped_at for r in model_jobs.eliminate_features(data, ["one", "three", "zero", "two"], 1).collect()}
    assert got == {"zero": 1, "one": 2, "two": 3, "three": None}
