import os

import pytest

from cityflow.operators import bus
from cityflow.plans import bus_jobs
from cityflow.sources.tables import table
from oracle import assert_same, duck

CASES = [
    (bus.row_count, bus.ROW_COUNT_SQL),
    (bus.active_days, bus.ACTIVE_DAYS_SQL),
    (bus.punctuality, bus.PUNCTUALITY_SQL),
    (bus.timetable, bus.TIMETABLE_SQL),
    (bus.mean_wait, bus.MEAN_WAIT_SQL),
    (bus.drop_incomplete, bus.DROP_INCOMPLETE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, which):
    d = f"{data_root}/{which}"
    assert_same(query(table(spark, d, "bus_arrivals")), d, sql)


def _arrivals(spark, rows):
    cols = ("station_number int, station_name string, direction string, day_of_week string, "
            "date string, query_time string, scheduled_time string, expected_arrival_time string, "
            "received_at timestamp")
    return spark.createDataFrame(rows, cols)


def test_on_time_is_ahead_and_midnight_wait(spark):
    import datetime
    t = datetime.datetime(2024, 9, 2, 23, 59)
    df = _arrivals(spark, [
        (1, "A", "Inbound to X", "Monday", "02/09/2024", "23:59:00", "10:00:00", "10:00:00", t),
        (1, "A", "Inbound to X", "Monday", "02/09/2024", "23:59:00", "00:05:00", "00:01:00", t)])
    p = {r["status"]: r["n"] for r in bus.punctuality(df, 1).collect()}
    assert p == {"ahead": 2, "behind": 0}
    w = bus.wait_rows(df, 1).collect()
    assert sorted(r["wait"] for r in w) == [-86280, -50340]
    wrapped = bus.wait_rows(df, 1, wrap=True).collect()
    assert 120 in [r["wait"] for r in wrapped]


def test_timetable_export_orders_weekdays(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    out = bus_jobs.timetable_export(spark, d, path=os.path.join(scratch, "tt")).collect()
    lines = [r["line"] for r in sorted(out, key=lambda r: r["line_no"])]
    days = [line.split(";")[0] for line in lines]
    assert days == [x for x in bus.WEEKDAYS if x in days]
    text = open([os.path.join(scratch, "tt", f) for f in os.listdir(os.path.join(scratch, "tt"))
                 if f.startswith("part-")][0]).read().splitlines()
    assert text == lines


def test_bus_ingest_is_idempotent(spark, data_root, scratch):
    d = f"{data_root}/odd"
    first = bus_jobs.bus_feed_ingest(spark, d, target=scratch).count()
    second = bus_jobs.bus_feed_ingest(spark, d, target=scratch).count()
    assert first == second > 0
    q = spark.read.parquet(os.path.join(scratch, "quarantine")).count()
    total_distinct = duck(d, "SELECT count(*) FROM (SELECT DISTINCT * FROM bus_arrivals)")[0][0]
    assert first + q == total_distinct


def test_bike_ingest_partitions_every_line(spark, data_root, scratch):
    d = f"{data_root}/odd"
    good = bike_n = bus_jobs.bike_feed_ingest(spark, d, target=scratch).count()
    again = bus_jobs.bike_feed_ingest(spark, d, target=scratch).count()
    bad = spark.read.parquet(os.path.join(scratch, "quarantine")).count()
    lines = duck(d, "SELECT count(DISTINCT (file_name, line_no)) FROM reading_lines")[0][0]
    assert good == again
    assert good + bad == lines
    assert any(p.startswith("day=") for p in os.listdir(os.path.join(scratch, "readings")))
