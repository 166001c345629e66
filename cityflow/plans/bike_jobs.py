"""Bike-share jobs: each reads ``bike_readings`` from a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.operators import bike
from cityflow.session import output_path
from cityflow.sources.bike import usable_by_station_day
from cityflow.sources.tables import table


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "bike_readings")


def bike_reading_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return bike.reading_count(_readings(spark, base_dir))


def bike_station_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return bike.station_count(_readings(spark, base_dir))


def bike_station_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return bike.station_list(_readings(spark, base_dir))


def bike_level_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return bike.level_summary(_readings(spark, base_dir))


def outage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return bike.outage_counts(_readings(spark, base_dir))


def outage_counts_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return bike.outage_counts_by_day(_readings(spark, base_dir))


def hourly_profile(spark: SparkSession, base_dir: str, day: str = "2024-05-26") -> DataFrame:
    return bike.hourly_profile(_readings(spark, base_dir), day)


def outage_onsets(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    return bike.outage_onsets(_readings(spark, base_dir), day)


def best_donor(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    return bike.best_donor(_readings(spark, base_dir), day)


def flow_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return bike.flow_totals(_readings(spark, base_dir))


STORED_READING = "name string, ts timestamp, bikes_available int, day date"
DAILY_REPORT = ("name string, readings long, mean_bikes double, outages long, onsets long, taken long, "
                "returned long, day date")


def store_by_day(rows: DataFrame, path: str, whole: bool = False) -> None:
    """Write rows by day.  They replace the days that they hold, or the
    ``whole`` table, so that days which left the input leave it too."""
    (rows.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
     .partitionBy("day").parquet(path))


def report_days(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Report all stored days, or one day again, and return the whole report.

    A single day reads only its own folder of readings and replaces only its
    own folder of the report.
    """
    readings = spark.read.schema(STORED_READING).parquet(os.path.join(root, "readings"))
    if day:
        readings = readings.where(F.col("day") == F.lit(day).cast("date"))
    store_by_day(bike.daily_report(readings), os.path.join(root, "report"), whole=day is None)
    return spark.read.schema(DAILY_REPORT).parquet(os.path.join(root, "report")).select(
        "name", "day", "readings", "mean_bikes", "outages", "onsets", "taken", "returned")


def bike_daily_report(spark: SparkSession, base_dir: str, day: str = "2024-05-26",
                      target: str | None = None) -> DataFrame:
    """Store the usable readings by day, report every day, then correct ``day``."""
    root = target or output_path(spark, "bike_daily_report", base_dir)
    usable = usable_by_station_day(_readings(spark, base_dir))
    store_by_day(usable.select("name", "ts", "bikes_available", "day"), os.path.join(root, "readings"), whole=True)
    report_days(spark, root)
    return report_days(spark, root, day)


def bike_level_forecast(spark: SparkSession, base_dir: str, cutoff: str = "2024-08-01 00:00:00",
                        target: str | None = None) -> DataFrame:
    """Forecast bikes from the readings before ``cutoff``, keep the forecast as
    a table, and measure its error from then on."""
    path = target or output_path(spark, "bike_level_forecast", base_dir)
    usable = usable_by_station_day(_readings(spark, base_dir))
    past = F.col("ts") < F.lit(cutoff).cast("timestamp")
    bike.level_forecast(usable.where(past)).write.mode("overwrite").parquet(path)
    return bike.forecast_error(spark.read.parquet(path), usable.where(~past))
