"""Bus jobs: each reads ``bus_arrivals`` from a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.operators import bus
from cityflow.session import output_path
from cityflow.sources.files import read_delimited
from cityflow.sources.inference import file_schemas, load_typed, typed_values
from cityflow.sources.ingest import ingest_arrivals, ingest_reading_lines
from cityflow.sources.tables import table


def _arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "bus_arrivals")


def bus_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return bus.row_count(_arrivals(spark, base_dir))


def stop_active_days(spark: SparkSession, base_dir: str, stop: int = 310101) -> DataFrame:
    return bus.active_days(_arrivals(spark, base_dir), stop)


def stop_punctuality(spark: SparkSession, base_dir: str, stop: int = 310561) -> DataFrame:
    return bus.punctuality(_arrivals(spark, base_dir), stop)


def stop_timetable(spark: SparkSession, base_dir: str, stop: int = 311111) -> DataFrame:
    return bus.timetable(_arrivals(spark, base_dir), stop)


def stop_mean_wait(spark: SparkSession, base_dir: str, stop: int = 310491,
                   months=(9, 10, 11)) -> DataFrame:
    return bus.mean_wait(_arrivals(spark, base_dir), stop, months)


def drop_incomplete_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return bus.drop_incomplete(_arrivals(spark, base_dir))


def timetable_export(spark: SparkSession, base_dir: str, stop: int = 311111,
                     path: str | None = None) -> DataFrame:
    """Write the stop's timetable as text lines and return the written lines."""
    lines = bus.timetable_lines(_arrivals(spark, base_dir), stop)
    target = path or output_path(spark, "timetable_export", base_dir)
    bus.write_lines(lines, target)
    written = spark.read.text(target)
    return lines.join(written.withColumnRenamed("value", "line"), "line", "left_semi")


def bus_feed_ingest(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Merge the arrival feed into a date-partitioned typed table."""
    root = target or output_path(spark, "bus_feed_ingest", base_dir)
    return ingest_arrivals(spark, _arrivals(spark, base_dir),
                           os.path.join(root, "arrivals"), os.path.join(root, "quarantine"))


def bike_feed_ingest(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Parse raw bike feed lines into a day-partitioned readings table."""
    root = target or output_path(spark, "bike_feed_ingest", base_dir)
    return ingest_reading_lines(spark, table(spark, base_dir, "reading_lines"),
                                os.path.join(root, "readings"),
                                os.path.join(root, "quarantine"))


ARRIVAL_FIELDS = ("station_number int, station_name string, direction string, day_of_week string, date string, "
                  "query_time string, scheduled_time string, expected_arrival_time string, received_at timestamp")
DELAY_SUMS = "station_number int, month date, n long, behind long, delay long, delivery string"


def take_delivery(spark: SparkSession, folder: str, name: str, target: str) -> DataFrame:
    """Bring the monthly punctuality report under ``target`` up to date with
    the text files of one delivery.

    Only the delivery's own files are read.  Its sums replace what an earlier
    delivery of that name left, so taking it again changes nothing.
    """
    sums, report = os.path.join(target, "sums"), os.path.join(target, "report")
    (bus.delay_sums(read_delimited(spark, folder, ARRIVAL_FIELDS)).withColumn("delivery", F.lit(name))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(sums))
    bus.monthly_punctuality(spark.read.schema(DELAY_SUMS).parquet(sums)).write.mode("overwrite").parquet(report)
    return spark.read.parquet(report)


def feed_schema_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The column types that each raw bike feed file would need."""
    return file_schemas(table(spark, base_dir, "reading_lines"))


def typed_feed_load(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load the raw bike feed files into one typed table and list its values."""
    folder = target or output_path(spark, "typed_feed_load", base_dir)
    types = load_typed(table(spark, base_dir, "reading_lines"), folder)
    return typed_values(spark.read.parquet(f"{folder}/table"), types)
