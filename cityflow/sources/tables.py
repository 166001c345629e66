"""Reading the Parquet tables a job works on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cityflow.session import use_utc


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the session set to UTC."""
    use_utc(spark)
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))
