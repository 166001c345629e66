"""Bus arrival queries: counts, punctuality, timetables and waiting times.

The expressions here are shared with the streaming versions in
:mod:`cityflow.streaming.arrivals`, which add a time window as one more
grouping key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityflow.operators.ordering import rank_rows
from cityflow.sources.bus import feed_date, seconds_between, seconds_of_day, with_seconds

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def row_count(raw: DataFrame) -> DataFrame:
    """Number of predictions, repeats and rows with NULLs included."""
    return raw.agg(F.count(F.lit(1)).alias("n_rows"))


def active_days(raw: DataFrame, stop: int = 310101) -> DataFrame:
    """Exact number of distinct date strings seen at one stop (0 if none)."""
    return (raw.where(F.col("station_number") == stop)
            .agg(F.count_distinct("date").alias("n_days")))


def punctual_rows(raw: DataFrame, stop: int) -> DataFrame:
    """Rows of one stop with parseable scheduled and expected times, plus a
    ``status``: ``ahead`` when scheduled >= expected (on time is ahead)."""
    rows = with_seconds(raw.where(F.col("station_number") == stop),
                        "scheduled_time", "expected_arrival_time")
    rows = rows.where(F.col("scheduled_s").isNotNull() & F.col("expected_s").isNotNull())
    return rows.withColumn("status", F.when(F.col("scheduled_s") >= F.col("expected_s"),
                                            F.lit("ahead")).otherwise(F.lit("behind")))


def punctuality(raw: DataFrame, stop: int = 310561) -> DataFrame:
    """Ahead and behind counts at a stop: always two rows, n may be 0.

    Both counts come from one conditional aggregate over one scan.
    """
    rows = punctual_rows(raw, stop)
    one = rows.agg(F.count_if(F.col("status") == "ahead").alias("ahead"),
                   F.count_if(F.col("status") == "behind").alias("behind"))
    return one.select(F.explode(F.array(
        F.struct(F.lit("ahead").alias("status"), F.col("ahead").alias("n")),
        F.struct(F.lit("behind").alias("status"), F.col("behind").alias("n")))).alias("s")
    ).select("s.status", "s.n")


def timetable_rows(raw: DataFrame, stop: int) -> DataFrame:
    """Rows of one stop whose scheduled time parses."""
    rows = with_seconds(raw.where(F.col("station_number") == stop), "scheduled_time")
    return rows.where(F.col("scheduled_s").isNotNull())


def sorted_distinct_times() -> Column:
    """The ascending array of distinct scheduled time strings of a group.

    ``collect_set`` de-duplicates map-side, so a group never holds more than
    the 86,400 possible clock times, however many rows it covers.
    """
    return F.sort_array(F.collect_set("scheduled_time")).alias("times")


def timetable(raw: DataFrame, stop: int = 311111) -> DataFrame:
    """Sorted distinct scheduled times per weekday at a stop."""
    return timetable_rows(raw, stop).groupBy("day_of_week").agg(sorted_distinct_times())


def wait_rows(raw: DataFrame, stop: int, months=(9, 10, 11), wrap: bool = False) -> DataFrame:
    """Rows of one stop in the chosen months with ``month`` and a signed
    ``wait`` (expected minus query seconds)."""
    rows = with_seconds(raw.where(F.col("station_number") == stop),
                        "query_time", "expected_arrival_time")
    rows = rows.withColumn("month", F.month(feed_date("date")))
    rows = rows.where(F.col("query_s").isNotNull() & F.col("expected_s").isNotNull()
                      & F.col("month").isin(list(months)))
    return rows.withColumn("wait", seconds_between(F.col("query_s"), F.col("expected_s"), wrap))


def mean_wait(raw: DataFrame, stop: int = 310491, months=(9, 10, 11),
              wrap: bool = False) -> DataFrame:
    """Mean predicted wait per weekday and month, shortest first."""
    agg = (wait_rows(raw, stop, months, wrap)
           .groupBy("day_of_week", "month").agg(F.avg("wait").alias("mean_wait")))
    ranked = rank_rows(agg, F.col("mean_wait").asc(), F.col("day_of_week").asc(),
                       F.col("month").asc(), kind="int")
    return ranked.select("day_of_week", "month", "mean_wait", "rank")


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Rows with every field a punctuality or waiting-time query needs.

    A field is missing when it is NULL or an empty or blank string.
    """
    needed = ["date", "query_time", "scheduled_time", "expected_arrival_time"]
    cond = F.col("station_number").isNotNull()
    for c in needed:
        cond = cond & F.col(c).isNotNull() & (F.trim(F.col(c)) != "")
    return raw.where(cond)


def timetable_lines(raw: DataFrame, stop: int = 311111) -> DataFrame:
    """The timetable as ``day;t1,t2,...`` text lines in Monday-to-Sunday order."""
    order = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("day_of_week"))
    lines = timetable(raw, stop).select(
        order.alias("weekday_pos"), F.col("day_of_week"),
        F.concat(F.col("day_of_week"), F.lit(";"),
                 F.array_join("times", ",")).alias("line"))
    ranked = rank_rows(lines, F.col("weekday_pos").asc(), F.col("day_of_week").asc(),
                       name="line_no", kind="int")
    return ranked.select("line_no", "line")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``line`` values in ``line_no`` order as one text file."""
    (lines.orderBy("line_no").select("line").coalesce(1)
     .write.mode("overwrite").text(path))


_STOP_ROWS = """
WITH b AS (
  SELECT *,
    CASE WHEN regexp_matches(scheduled_time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
         THEN CAST(substr(scheduled_time,1,2) AS INT)*3600 + CAST(substr(scheduled_time,4,2) AS INT)*60
              + CAST(substr(scheduled_time,7,2) AS INT) END AS scheduled_s,
    CASE WHEN regexp_matches(expected_arrival_time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
         THEN CAST(substr(expected_arrival_time,1,2) AS INT)*3600 + CAST(substr(expected_arrival_time,4,2) AS INT)*60
              + CAST(substr(expected_arrival_time,7,2) AS INT) END AS expected_s,
    CASE WHEN regexp_matches(query_time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
         THEN CAST(substr(query_time,1,2) AS INT)*3600 + CAST(substr(query_time,4,2) AS INT)*60
              + CAST(substr(query_time,7,2) AS INT) END AS query_s,
    CAST(month(try_strptime(date, '%d/%m/%Y')) AS INT) AS month
  FROM bus_arrivals
)
"""

def delay_sums(arrivals: DataFrame) -> DataFrame:
    """Per stop and month of service: rows, rows behind schedule and summed
    delay in seconds.

    Rows without a readable date, scheduled or expected time are left out.  A
    delay across midnight is taken the short way round the clock.
    """
    delay = F.pmod(seconds_of_day("expected_arrival_time") - seconds_of_day("scheduled_time") + 43200, F.lit(86400)) - 43200
    rows = arrivals.select("station_number", F.trunc(feed_date("date"), "month").alias("month"), delay.alias("delay"))
    return rows.where("month is not null and delay is not null").groupBy("station_number", "month").agg(
        F.count("*").alias("n"), F.count_if(F.col("delay") > 0).alias("behind"), F.sum("delay").alias("delay"))


def monthly_punctuality(sums: DataFrame) -> DataFrame:
    """The stops of each month, those with the longest mean delay first."""
    rows = sums.groupBy("station_number", "month").agg(
        F.sum("n").alias("n"), F.sum("behind").alias("behind"), (F.sum("delay") / F.sum("n")).alias("mean_delay"))
    w = Window.partitionBy("month").orderBy(F.col("mean_delay").desc(), "station_number")
    return rows.withColumn("rank", F.row_number().over(w))


# Reference SQL (DuckDB dialect) for the batch queries above.
ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM bus_arrivals"

ACTIVE_DAYS_SQL = "SELECT count(DISTINCT date) AS n_days FROM bus_arrivals WHERE station_number = 310101"

PUNCTUALITY_SQL = _STOP_ROWS + """
SELECT s.status, count(b.station_number) AS n
FROM (VALUES ('ahead'), ('behind')) s(status)
LEFT JOIN b ON b.station_number = 310561 AND b.scheduled_s IS NOT NULL AND b.expected_s IS NOT NULL
  AND s.status = CASE WHEN b.scheduled_s >= b.expected_s THEN 'ahead' ELSE 'behind' END
GROUP BY s.status
"""

TIMETABLE_SQL = _STOP_ROWS + """
SELECT day_of_week, list_sort(list(DISTINCT scheduled_time)) AS times
FROM b WHERE station_number = 311111 AND scheduled_s IS NOT NULL GROUP BY day_of_week
"""

MEAN_WAIT_SQL = _STOP_ROWS + """
SELECT day_of_week, month, mean_wait,
       CAST(row_number() OVER (ORDER BY mean_wait, day_of_week, month) AS INTEGER) AS rank
FROM (SELECT day_of_week, month, avg(expected_s - query_s) AS mean_wait FROM b
      WHERE station_number = 310491 AND month IN (9, 10, 11)
        AND query_s IS NOT NULL AND expected_s IS NOT NULL
      GROUP BY day_of_week, month)
"""

DROP_INCOMPLETE_SQL = """
SELECT * FROM bus_arrivals
WHERE station_number IS NOT NULL
  AND coalesce(trim(date), '') <> '' AND coalesce(trim(query_time), '') <> ''
  AND coalesce(trim(scheduled_time), '') <> '' AND coalesce(trim(expected_arrival_time), '') <> ''
"""

MONTHLY_PUNCTUALITY_SQL = """
WITH t AS (SELECT station_number, date_trunc('month', try_strptime(date, '%d/%m/%Y'))::DATE AS month,
                  epoch(try_cast(expected_arrival_time AS TIME)) - epoch(try_cast(scheduled_time AS TIME)) AS d
           FROM bus_arrivals),
w AS (SELECT station_number, month, CAST(CASE WHEN d < -43200 THEN d + 86400 WHEN d >= 43200 THEN d - 86400 ELSE d END AS BIGINT) AS d
      FROM t WHERE month IS NOT NULL AND d IS NOT NULL),
g AS (SELECT station_number, month, count(*) AS n, count(*) FILTER (d > 0) AS behind, avg(d) AS mean_delay
      FROM w GROUP BY station_number, month)
SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY mean_delay DESC, station_number) AS INTEGER) AS rank FROM g
"""
