"""Bike-share station readings: typed access to the feed table.

A reading is (status, name, longitude, latitude, date_status, bikes_available,
docks_available).  Status 0 marks a usable reading; the station name is the
natural key and is compared exactly as stored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Wall-clock layout of ``date_status`` in the feed.
READING_TIME_FORMAT = "dd-MM-yyyy HH:mm:ss"

#: Readings that a task orders in memory, as a mean over tasks.
READINGS_PER_TASK = 250_000


def reading_time(col: Column | str) -> Column:
    """Parse a feed time string as UTC wall clock; NULL when it does not parse."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c, F.lit(READING_TIME_FORMAT))


def timed_readings(raw: DataFrame) -> DataFrame:
    """Readings with a station name and a parseable time, plus ``ts`` and ``day``.

    Exact repeated rows are *not* removed here: callers filter first and then
    drop repeats, which is the same result on fewer rows.
    """
    return (raw.where(F.col("name").isNotNull())
            .withColumn("ts", reading_time("date_status"))
            .where(F.col("ts").isNotNull())
            .withColumn("day", F.to_date("ts")))


def usable(df: DataFrame) -> DataFrame:
    """Readings that count for availability: status 0 with a bike count."""
    return df.where((F.col("status") == 0) & F.col("bikes_available").isNotNull())


def usable_by_station_day(raw: DataFrame, day: str | None = None) -> DataFrame:
    """Distinct usable readings, hash-partitioned by (name, day).

    Repartitioning on the window key first lets both the repeat removal and
    the per-station-day window run on that one shuffle.  A (station, day)
    group holds at most one day of polls, so no group grows with the data.
    The number of partitions follows the number of readings, which compress so
    well that partitions sized by their bytes would hold millions of them.
    """
    df = usable(timed_readings(raw))
    if day is not None:
        df = df.where(F.col("day") == F.lit(day).cast("date"))
    parts = max(raw.sparkSession.sparkContext.defaultParallelism, math.ceil(raw.count() / READINGS_PER_TASK))
    return df.repartition(parts, "name", "day").dropDuplicates()
