import math

import pytest
from pyspark.sql import functions as F

from cityflow.operators import census
from cityflow.plans import census_jobs
from oracle import assert_same, duck

CASES = [
    (census_jobs.income_clean, census.CLEAN_SQL),
    (census_jobs.income_value_counts, census.VALUE_COUNTS_SQL),
    (census_jobs.income_domain_violations, census.DOMAIN_VIOLATIONS_SQL),
    (census_jobs.income_joint_distribution, census.JOINT_SQL),
    (census_jobs.income_conditional_distribution, census.CONDITIONAL_SQL),
    (census_jobs.income_independence_gap, census.INDEPENDENCE_GAP_SQL),
    (census_jobs.income_majority_label, census.MAJORITY_LABEL_SQL),
    (census_jobs.income_standard_scaled, census.STANDARD_SCALED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, which):
    d = f"{data_root}/{which}"
    assert_same(job(spark, d), d, sql)


def test_folds_and_split_are_balanced(spark, sf_dir):
    folds = census_jobs.income_folds(spark, sf_dir)
    labels = census.trimmed(census_jobs._raw(spark, sf_dir)).select("record_id", "label")
    sizes = folds.join(labels, "record_id").groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        s = [r["count"] for r in sizes if r["label"] == lab]
        assert len(s) == 6 and max(s) - min(s) <= 1
    again = census_jobs.income_folds(spark, sf_dir)
    assert folds.exceptAll(again).count() == 0
    split = census_jobs.income_holdout_split(spark, sf_dir).join(labels, "record_id")
    for r in split.groupBy("label").agg(F.count("*").alias("n"), F.count_if("is_test").alias("t")).collect():
        assert abs(r["t"] - 0.2 * r["n"]) <= 1


def test_feature_vectors_scale_and_one_hot(spark, sf_dir):
    vectors, enc = census_jobs.encoded(spark, sf_dir)
    rows = vectors.where(~F.col("is_test")).collect()
    width = len(enc.names)
    assert all(len(r["features"]) == width for r in rows)
    for j in range(6):
        col = [r["features"][j] for r in rows]
        assert min(col) == 0.0 and max(col) == 1.0
    n_cat = 8
    assert all(sum(r["features"][6:]) == n_cat for r in rows)


def test_profile_quartiles_near_exact(spark, sf_dir):
    prof = {r["column"]: r for r in census_jobs.income_column_profile(spark, sf_dir).collect()}
    assert len(prof) == 14
    exact = duck(sf_dir, "SELECT quantile_disc(age, 0.5), min(age), max(age) FROM "
                 "(SELECT DISTINCT * FROM income_records)")[0]
    assert prof["age"]["min"] == exact[1] and prof["age"]["max"] == exact[2]
    assert abs(prof["age"]["median"] - exact[0]) <= 2
    assert prof["workclass"]["min"] is None


def test_scores_rank_and_keep(spark, sf_dir):
    anova = census_jobs.feature_anova_scores(spark, sf_dir).collect()
    assert len(anova) == 6 and sum(r["kept"] for r in anova) == math.ceil(0.7 * 6)
    chi = census_jobs.feature_chi2_scores(spark, sf_dir).collect()
    assert sum(r["kept"] for r in chi) == math.ceil(0.6 * len(chi))
    gain = census_jobs.feature_information_gain(spark, sf_dir).collect()
    assert len(gain) == 14 and all(r["gain"] >= -1e-12 for r in gain)


def test_anova_known_answer(spark):
    # Made-up rows: classes 0 -> (1, 2, 3), 1 -> (5, 6, 7): F = 24.
    rows = [(0, 1), (0, 2), (0, 3), (1, 5), (1, 6), (1, 7)]
    df = spark.createDataFrame(rows, "label int, age int")
    r = census.anova_scores(df, ["age"]).first()
    assert abs(r["f_stat"] - 24.0) < 1e-9


def test_weighted_sample_methods(spark, sf_dir):
    base = census.distinct_records(census_jobs._raw(spark, sf_dir))
    weights = base.groupBy(F.trim("sex").alias("sex")).agg(F.sum("fnlwgt").alias("w")).collect()
    total = sum(r["w"] for r in weights)
    n = 10000
    sex = base.select("record_id", F.trim("sex").alias("sex"))
    for method in ("independent", "systematic", "remainder"):
        draws = census.weighted_sample(base, "fnlwgt", n, 7, method)
        assert draws.count() == n
        assert draws.select("draw").distinct().count() == n
        got = {r["sex"]: r["count"] for r in draws.join(sex, "record_id").groupBy("sex").count().collect()}
        for r in weights:
            p = r["w"] / total
            se = math.sqrt(p * (1 - p) / n)
            assert abs(got.get(r["sex"], 0) / n - p) <= 4 * se + 1e-9


def test_minimal_determinant(spark):
    rows = [(1, "a", "x", 0), (2, "a", "y", 1), (3, "b", "x", 1), (4, "b", "y", 1)]
    df = spark.createDataFrame(rows, "record_id long, p string, q string, label int")
    got = [r["attrs"] for r in census.minimal_determinants(df, ["p", "q"]).collect()]
    assert got == [["p", "q"]]
