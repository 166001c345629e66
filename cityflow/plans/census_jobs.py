"""Census jobs over the ``income_records`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.operators import census
from cityflow.sources.tables import table


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "income_records")


def cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.clean(_raw(spark, base_dir))


def encoded(spark: SparkSession, base_dir: str):
    """(feature vectors, encoder) for the cleaned records."""
    return census.feature_vectors(cleaned(spark, base_dir))


def income_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaned(spark, base_dir)


def income_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.column_profile(_raw(spark, base_dir))


def income_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.value_counts(_raw(spark, base_dir))


def income_folds(spark: SparkSession, base_dir: str, k: int = 6, seed: int = 42) -> DataFrame:
    return census.assign_folds(census.trimmed(_raw(spark, base_dir)), k, seed).select(
        "record_id", "fold")


def income_holdout_split(spark: SparkSession, base_dir: str, test_fraction: float = 0.2,
                         seed: int = 42) -> DataFrame:
    return census.holdout_split(census.trimmed(_raw(spark, base_dir)), test_fraction, seed).select(
        "record_id", "is_test")


def income_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return encoded(spark, base_dir)[0]


def income_standard_scaled(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.standard_scaled(_raw(spark, base_dir))


def feature_anova_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.anova_scores(cleaned(spark, base_dir).where(census.is_training()))


def feature_chi2_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    vectors, encoder = encoded(spark, base_dir)
    return census.chi2_scores(vectors.where(~F.col("is_test")), encoder.names)


def feature_information_gain(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.information_gain(cleaned(spark, base_dir).where(census.is_training()))


def income_minimal_determinant(spark: SparkSession, base_dir: str, max_size: int = 3) -> DataFrame:
    return census.minimal_determinants(cleaned(spark, base_dir), max_size=max_size)


def income_domain_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.domain_violations(_raw(spark, base_dir))


def income_joint_distribution(spark: SparkSession, base_dir: str,
                              weight: str | None = None) -> DataFrame:
    return census.joint_distribution(census.trimmed(_raw(spark, base_dir)),
                                     ["sex", "marital_status", "label"], weight)


def income_conditional_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.conditional_label(census.trimmed(_raw(spark, base_dir)), "education")


def income_independence_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.independence_gap(census.trimmed(_raw(spark, base_dir)), "sex")


def income_majority_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.majority_label(census.trimmed(_raw(spark, base_dir)), "education")


def income_weighted_sample(spark: SparkSession, base_dir: str, n: int = 10000, seed: int = 42,
                           method: str = "independent") -> DataFrame:
    return census.weighted_sample(census.distinct_records(_raw(spark, base_dir)), "fnlwgt",
                                  n, seed, method)
