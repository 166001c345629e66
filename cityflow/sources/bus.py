"""Bus arrival predictions: typed access to the feed table.

A prediction has a stop number and name, a direction, a weekday, a
``dd/MM/yyyy`` date and three ``HH:mm:ss`` clock times (when the feed was
asked, the timetabled time and the predicted time).  Clock times are turned
into integer seconds of day with a regular expression, entirely JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE_FORMAT = "dd/MM/yyyy"
CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"
TIME_COLUMNS = {"query_time": "query_s", "scheduled_time": "scheduled_s",
                "expected_arrival_time": "expected_s"}


def seconds_of_day(col: Column | str) -> Column:
    """``HH:mm:ss`` (hours 00-23) as seconds of day; NULL when it does not parse."""
    c = F.col(col) if isinstance(col, str) else col

    def part(i: int) -> Column:
        return F.regexp_extract(c, CLOCK_PATTERN, i).cast("int")

    return F.when(c.rlike(CLOCK_PATTERN),
                  part(1) * 3600 + part(2) * 60 + part(3))


def feed_date(col: Column | str) -> Column:
    """A ``dd/MM/yyyy`` date string as a date; NULL when it does not parse."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(F.try_to_timestamp(c, F.lit(DATE_FORMAT)))


def with_seconds(df: DataFrame, *names: str) -> DataFrame:
    """Add the seconds-of-day column for each named clock-time column."""
    return df.withColumns({TIME_COLUMNS[n]: seconds_of_day(n) for n in names})


def seconds_between(start: Column, end: Column, wrap: bool = False) -> Column:
    """``end - start`` in seconds; with ``wrap`` a negative gap wraps past midnight."""
    d = end - start
    return F.pmod(d, F.lit(86400)) if wrap else d
