"""Idempotent loading of raw feeds into typed, day-partitioned tables.

Each loader validates its input, sends bad rows to a quarantine table with a
reason, and appends to the typed table only rows it does not already hold, so
loading the same or overlapping input again adds nothing.  Of the existing
table, only the partitions that the new rows touch are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.sources.bike import reading_time
from cityflow.sources.bus import CLOCK_PATTERN, TIME_COLUMNS, feed_date, seconds_of_day


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def touched_partitions(stored: DataFrame, rows: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``stored`` whose partition ``columns`` each have a value found
    in ``rows``.  The values, such as the days of a delivery, become a filter
    that skips all other folders."""
    for column in columns:
        values = [r[0] for r in rows.select(column).distinct().collect()]
        known = F.col(column).isin([v for v in values if v is not None])
        stored = stored.where(known | F.col(column).isNull() if None in values else known)
    return stored


def merge_new_rows(spark: SparkSession, rows: DataFrame, path: str, keys: list[str],
                   partition_by: list[str] | None = None) -> DataFrame:
    """Append rows whose ``keys`` are not yet in the Parquet table at ``path``.

    Keys compare NULL-safely.  Returns the table's contents.
    """
    if path_exists(spark, path):
        existing = touched_partitions(spark.read.parquet(path), rows, partition_by or []).select(*keys)
        cond = reduce(lambda a, b: a & b,
                      [rows[k].eqNullSafe(existing[k]) for k in keys])
        rows = rows.join(existing, cond, "left_anti")
    writer = rows.dropDuplicates(keys).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- bike lines

READING_FIELDS = 7


def parse_reading_lines(lines: DataFrame) -> DataFrame:
    """Split ``status;name;lon;lat;time;bikes;docks`` lines into typed columns.

    Adds ``reason``: NULL for a valid line, otherwise why it was rejected.
    Empty fields other than the time become NULL and are allowed.
    """
    text = F.regexp_replace("line", r"\r\z", "")
    parts = F.split(text, ";", -1)
    df = lines.withColumn("_f", parts)

    def field(i: int):
        return F.element_at(F.col("_f"), i + 1)

    def typed(i: int, kind: str):
        f = field(i)
        return F.when(f == "", F.lit(None).cast(kind)).otherwise(f.try_cast(kind))

    def bad(i: int, kind: str):
        return (field(i) != "") & field(i).try_cast(kind).isNull()

    df = df.withColumns({
        "status": typed(0, "int"),
        "name": F.when(field(1) == "", F.lit(None)).otherwise(field(1)),
        "longitude": typed(2, "double"),
        "latitude": typed(3, "double"),
        "ts": reading_time(field(4)),
        "bikes": typed(5, "int"),
        "docks": typed(6, "int"),
    })
    reason = (F.when(F.size("_f") != READING_FIELDS, F.lit("field count"))
              .when(F.col("ts").isNull(), F.lit("bad time"))
              .when(bad(0, "int"), F.lit("bad status"))
              .when(bad(2, "double"), F.lit("bad longitude"))
              .when(bad(3, "double"), F.lit("bad latitude"))
              .when(bad(5, "int"), F.lit("bad bikes"))
              .when(bad(6, "int"), F.lit("bad docks")))
    return df.withColumn("reason", reason).withColumn("day", F.to_date("ts")).drop("_f")


READING_COLUMNS = ["file_name", "line_no", "status", "name", "longitude", "latitude",
                   "ts", "day", "bikes", "docks"]


def ingest_reading_lines(spark: SparkSession, lines: DataFrame, table_path: str,
                         quarantine_path: str) -> DataFrame:
    """Load raw bike feed lines into a day-partitioned readings table.

    Every line lands in exactly one of the readings table or the quarantine,
    keyed by (file_name, line_no).  Returns the readings table.
    """
    parsed = parse_reading_lines(lines)
    good = parsed.where(F.col("reason").isNull()).select(*READING_COLUMNS)
    bad = parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")
    merge_new_rows(spark, bad, quarantine_path, ["file_name", "line_no"])
    return merge_new_rows(spark, good, table_path, ["file_name", "line_no", "day"],
                          partition_by=["day"]).select(*READING_COLUMNS)


# ------------------------------------------------------------- bus arrivals

ARRIVAL_COLUMNS = ["station_number", "station_name", "direction", "day_of_week", "date",
                   "query_s", "scheduled_s", "expected_s", "received_at"]


def validate_arrivals(raw: DataFrame) -> DataFrame:
    """Typed arrival rows with ``reason`` NULL when valid."""
    df = raw.withColumn("_date", feed_date("date"))
    df = df.withColumns({v: seconds_of_day(k) for k, v in TIME_COLUMNS.items()})
    reason = (F.when(F.col("station_number").isNull(), F.lit("no stop"))
              .when(F.col("_date").isNull(), F.lit("bad date"))
              .when(F.col("day_of_week").isNull()
                    | (F.date_format("_date", "EEEE") != F.col("day_of_week")),
                    F.lit("weekday does not match date"))
              .when(F.col("query_s").isNull(), F.lit("bad query_time"))
              .when(F.col("scheduled_s").isNull(), F.lit("bad scheduled_time"))
              .when(F.col("expected_s").isNull(), F.lit("bad expected_arrival_time")))
    return df.withColumn("reason", reason)


def ingest_arrivals(spark: SparkSession, raw: DataFrame, table_path: str,
                    quarantine_path: str) -> DataFrame:
    """Merge valid arrival rows into a date-partitioned table, each distinct
    row once; invalid rows go to the quarantine with a reason."""
    checked = validate_arrivals(raw)
    good = (checked.where(F.col("reason").isNull())
            .drop("date").withColumnRenamed("_date", "date").select(*ARRIVAL_COLUMNS))
    bad = checked.where(F.col("reason").isNotNull()).drop("_date", *TIME_COLUMNS.values())
    merge_new_rows(spark, bad, quarantine_path, bad.columns)
    return merge_new_rows(spark, good, table_path, ARRIVAL_COLUMNS,
                          partition_by=["date"]).select(*ARRIVAL_COLUMNS)
