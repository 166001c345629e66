"""Bike-share queries: counts, station lists, outages and flows.

Every query takes the raw ``bike_readings`` DataFrame.  Repeated feed rows
are dropped after filtering (the same result on fewer rows), and per-station
sequences are evaluated with windows partitioned by (station, day), so no
task ever sees more than one station-day of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityflow.operators.ordering import rank_rows
from cityflow.sources.bike import timed_readings, usable_by_station_day


def reading_count(raw: DataFrame) -> DataFrame:
    """Number of rows in the feed, repeats and broken rows included."""
    return raw.agg(F.count(F.lit(1)).alias("n_readings"))


def station_count(raw: DataFrame) -> DataFrame:
    """Exact number of distinct station names; a NULL name counts once."""
    return (raw.select("name").distinct()
            .agg(F.count(F.lit(1)).alias("n_stations")))


def station_list(raw: DataFrame) -> DataFrame:
    """Distinct (name, longitude) pairs ranked east to west, then by name."""
    pairs = (raw.where(F.col("name").isNotNull() & F.col("longitude").isNotNull())
             .select("name", "longitude").distinct())
    ranked = rank_rows(pairs, F.col("longitude").desc(), F.col("name").asc(), kind="int")
    return ranked.select("rank", "name", "longitude")


def level_summary(raw: DataFrame) -> DataFrame:
    """Sum, count and mean of available bikes per station; no status filter."""
    rows = raw.where(F.col("name").isNotNull()).dropDuplicates()
    agg = rows.groupBy("name").agg(
        F.sum("bikes_available").cast("long").alias("total_bikes"),
        F.count("bikes_available").alias("n_readings"))
    return agg.withColumn(
        "mean_bikes",
        F.when(F.col("n_readings") > 0,
               F.col("total_bikes") / F.col("n_readings")).cast("double"))


def _outage_rows(df: DataFrame) -> DataFrame:
    return df.where((F.col("status") == 0) & (F.col("bikes_available") == 0))


def outage_counts(raw: DataFrame) -> DataFrame:
    """Outage readings (status 0, no bikes) per station, largest first."""
    rows = _outage_rows(raw.where(F.col("name").isNotNull())).dropDuplicates()
    counts = rows.groupBy("name").agg(F.count(F.lit(1)).alias("n_outages"))
    ranked = rank_rows(counts, F.col("n_outages").desc(), F.col("name").asc(), kind="int")
    return ranked.select("name", "n_outages", "rank")


def outage_counts_by_day(raw: DataFrame) -> DataFrame:
    """Outage readings per calendar day, busiest day first."""
    rows = _outage_rows(timed_readings(raw)).dropDuplicates()
    counts = rows.groupBy("day").agg(F.count(F.lit(1)).alias("n_outages"))
    ranked = rank_rows(counts, F.col("n_outages").desc(), F.col("day").asc(), kind="int")
    return ranked.select("day", "n_outages", "rank")


def hourly_profile(raw: DataFrame, day: str = "2024-05-26") -> DataFrame:
    """Mean available bikes per station and integer hour of one day."""
    rows = usable_by_station_day(raw, day)
    return (rows.groupBy("name", F.hour("ts").alias("hour"))
            .agg(F.avg("bikes_available").alias("mean_bikes")))


def _with_previous(raw: DataFrame, day: str | None) -> DataFrame:
    """Usable readings with the bike count of the previous usable reading of
    the same station and day (NULL for the first)."""
    rows = usable_by_station_day(raw, day)
    w = Window.partitionBy("name", "day").orderBy(
        F.col("ts").asc(), F.col("bikes_available").desc())
    return rows.withColumn("prev_bikes", F.lag("bikes_available").over(w))


def outage_onsets(raw: DataFrame, day: str | None = None) -> DataFrame:
    """The first reading of each run of zero bikes, per station and day.

    Readings with another status are removed before ordering, so they neither
    start nor break a run; a day that opens at zero counts as an onset.
    """
    rows = _with_previous(raw, day)
    onsets = rows.where((F.col("bikes_available") == 0)
                        & (F.col("prev_bikes").isNull() | (F.col("prev_bikes") > 0)))
    return onsets.select("name", "ts", "day")


def best_donor(raw: DataFrame, day: str | None = None) -> DataFrame:
    """At each outage onset instant, the usable station with the most bikes.

    Ties go to the smallest name.  The arg-max is ``min(struct(-bikes, name))``,
    which Spark aggregates partially before the shuffle.
    """
    instants = outage_onsets(raw, day).select("ts").distinct()
    candidates = usable_by_station_day(raw, day).join(instants, "ts", "left_semi")
    best = candidates.groupBy("ts").agg(F.min(F.struct(
        (-F.col("bikes_available")).alias("neg_bikes"), F.col("name"))).alias("b"))
    return best.select("ts", F.col("b.name").alias("name"),
                       (-F.col("b.neg_bikes")).cast("int").alias("bikes"))


def flow_totals(raw: DataFrame) -> DataFrame:
    """Bikes taken (sum of falls) and returned (sum of rises) per station.

    Changes are taken between consecutive usable readings of one station and
    day, so they never cross midnight.  Stations without changes show 0.
    """
    rows = _with_previous(raw, None)
    delta = F.col("bikes_available") - F.col("prev_bikes")
    per_station = rows.groupBy("name").agg(
        F.coalesce(F.sum(F.greatest(-delta, F.lit(0))), F.lit(0)).cast("long").alias("taken"),
        F.coalesce(F.sum(F.greatest(delta, F.lit(0))), F.lit(0)).cast("long").alias("returned"))
    per_station = per_station.withColumn("total", F.col("taken") + F.col("returned"))
    ranked = rank_rows(per_station, F.col("total").desc(), F.col("name").asc(), kind="int")
    return ranked.select("name", "taken", "returned", "total", "rank")


def daily_report(readings: DataFrame) -> DataFrame:
    """Service of each station and day from distinct usable readings
    (``name``, ``day``, ``ts``, ``bikes_available``)."""
    w = Window.partitionBy("name", "day").orderBy("ts", F.col("bikes_available").desc())
    rows = readings.withColumn("before", F.lag("bikes_available").over(w))
    empty = F.col("bikes_available") == 0
    change = F.coalesce(F.col("bikes_available") - F.col("before"), F.lit(0)).cast("long")
    return rows.groupBy("name", "day").agg(
        F.count("*").alias("readings"), F.avg("bikes_available").alias("mean_bikes"),
        F.count_if(empty).alias("outages"),
        F.count_if(empty & (F.col("before").isNull() | (F.col("before") > 0))).alias("onsets"),
        F.sum(F.greatest(-change, F.lit(0))).alias("taken"), F.sum(F.greatest(change, F.lit(0))).alias("returned"))


SLOT = ["name", "weekday", "hour"]


def with_slot(readings: DataFrame) -> DataFrame:
    return readings.withColumns({"weekday": F.weekday("ts"), "hour": F.hour("ts")})


def level_forecast(past: DataFrame) -> DataFrame:
    """Mean bikes of each station, weekday and hour, with the sums behind it."""
    return with_slot(past).groupBy(*SLOT).agg(
        F.sum("bikes_available").alias("bikes"), F.count("*").alias("n"), F.avg("bikes_available").alias("forecast"))


def forecast_error(forecast: DataFrame, later: DataFrame) -> DataFrame:
    """Mean absolute error per station on later readings, beside that of the
    station's flat mean, which also stands in for hours without a forecast.

    Equal levels in one slot err alike, so they are counted before the join.
    """
    flat = forecast.groupBy("name").agg((F.sum("bikes") / F.sum("n")).alias("flat"))
    levels = with_slot(later).groupBy(*SLOT, "bikes_available").agg(F.count("*").alias("seen"))
    rows = levels.join(flat, "name").join(forecast.select(*SLOT, "forecast"), SLOT, "left")

    def error(guess):
        return F.sum(F.abs(F.col("bikes_available") - guess) * F.col("seen")) / F.sum("seen")

    return rows.groupBy("name").agg(F.sum("seen").alias("n_test"), error(F.coalesce("forecast", "flat")).alias("mae"),
                                    error(F.col("flat")).alias("flat_mae"))


# Reference SQL (DuckDB dialect, tables registered as views) stating what each
# query returns; tests compare the Spark plans with these.
_TIMED_READINGS_SQL = """
WITH timed AS (
  SELECT DISTINCT *, try_strptime(date_status, '%d-%m-%Y %H:%M:%S') AS ts
  FROM bike_readings WHERE name IS NOT NULL
), t AS (SELECT *, CAST(ts AS DATE) AS day FROM timed WHERE ts IS NOT NULL)
"""

_USABLE_PREV_SQL = _TIMED_READINGS_SQL + """,
u AS (
  SELECT *, lag(bikes_available) OVER (
    PARTITION BY name, day ORDER BY ts, bikes_available DESC) AS prev_bikes
  FROM t WHERE status = 0 AND bikes_available IS NOT NULL
)
"""

READING_COUNT_SQL = "SELECT count(*) AS n_readings FROM bike_readings"

STATION_COUNT_SQL = "SELECT count(*) AS n_stations FROM (SELECT DISTINCT name FROM bike_readings)"

STATION_LIST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY longitude DESC, name) AS INTEGER) AS rank, name, longitude
FROM (SELECT DISTINCT name, longitude FROM bike_readings
      WHERE name IS NOT NULL AND longitude IS NOT NULL)
"""

LEVEL_SUMMARY_SQL = """
SELECT name, CAST(sum(bikes_available) AS BIGINT) AS total_bikes,
       count(bikes_available) AS n_readings,
       CASE WHEN count(bikes_available) > 0
            THEN sum(bikes_available) / count(bikes_available) END AS mean_bikes
FROM (SELECT DISTINCT * FROM bike_readings WHERE name IS NOT NULL) GROUP BY name
"""

OUTAGE_COUNTS_SQL = """
SELECT name, n_outages, CAST(row_number() OVER (ORDER BY n_outages DESC, name) AS INTEGER) AS rank
FROM (SELECT name, count(*) AS n_outages
      FROM (SELECT DISTINCT * FROM bike_readings
            WHERE name IS NOT NULL AND status = 0 AND bikes_available = 0)
      GROUP BY name)
"""

OUTAGE_COUNTS_BY_DAY_SQL = _TIMED_READINGS_SQL + """
SELECT day, n_outages, CAST(row_number() OVER (ORDER BY n_outages DESC, day) AS INTEGER) AS rank
FROM (SELECT day, count(*) AS n_outages FROM t
      WHERE status = 0 AND bikes_available = 0 GROUP BY day)
"""

HOURLY_PROFILE_SQL = _TIMED_READINGS_SQL + """
SELECT name, CAST(hour(ts) AS INTEGER) AS hour, avg(bikes_available) AS mean_bikes
FROM t WHERE status = 0 AND bikes_available IS NOT NULL AND day = DATE '2024-05-26'
GROUP BY name, hour(ts)
"""

OUTAGE_ONSETS_SQL = _USABLE_PREV_SQL + """
SELECT name, ts, day FROM u
WHERE bikes_available = 0 AND (prev_bikes IS NULL OR prev_bikes > 0)
"""

BEST_DONOR_SQL = _USABLE_PREV_SQL + """,
instants AS (SELECT DISTINCT ts FROM u
             WHERE bikes_available = 0 AND (prev_bikes IS NULL OR prev_bikes > 0)),
c AS (SELECT u.ts, u.name, u.bikes_available,
             row_number() OVER (PARTITION BY u.ts ORDER BY u.bikes_available DESC, u.name) AS r
      FROM u JOIN instants USING (ts))
SELECT ts, name, bikes_available AS bikes FROM c WHERE r = 1
"""

FLOW_TOTALS_SQL = _USABLE_PREV_SQL + """,
s AS (SELECT name,
        CAST(coalesce(sum(greatest(prev_bikes - bikes_available, 0)), 0) AS BIGINT) AS taken,
        CAST(coalesce(sum(greatest(bikes_available - prev_bikes, 0)), 0) AS BIGINT) AS returned
      FROM u GROUP BY name)
SELECT name, taken, returned, taken + returned AS total,
       CAST(row_number() OVER (ORDER BY taken + returned DESC, name) AS INTEGER) AS rank
FROM s
"""

DAILY_REPORT_SQL = _USABLE_PREV_SQL + """
SELECT name, day, count(*) AS readings, avg(bikes_available) AS mean_bikes,
       count(*) FILTER (bikes_available = 0) AS outages,
       count(*) FILTER (bikes_available = 0 AND (prev_bikes IS NULL OR prev_bikes > 0)) AS onsets,
       CAST(coalesce(sum(greatest(prev_bikes - bikes_available, 0)), 0) AS BIGINT) AS taken,
       CAST(coalesce(sum(greatest(bikes_available - prev_bikes, 0)), 0) AS BIGINT) AS returned
FROM u GROUP BY name, day
"""

LEVEL_FORECAST_SQL = _TIMED_READINGS_SQL + """,
u AS (SELECT name, ts, dayofweek(ts) AS d, hour(ts) AS h, bikes_available AS b FROM t
      WHERE status = 0 AND bikes_available IS NOT NULL),
p AS (SELECT * FROM u WHERE ts < TIMESTAMP '2024-08-01'),
slot AS (SELECT name, d, h, avg(b) AS m FROM p GROUP BY name, d, h),
flat AS (SELECT name, avg(b) AS m FROM p GROUP BY name)
SELECT u.name, count(*) AS n_test, avg(abs(b - coalesce(slot.m, flat.m))) AS mae, avg(abs(b - flat.m)) AS flat_mae
FROM u JOIN flat USING (name) LEFT JOIN slot ON slot.name = u.name AND slot.d = u.d AND slot.h = u.h
WHERE ts >= TIMESTAMP '2024-08-01' GROUP BY u.name
"""
