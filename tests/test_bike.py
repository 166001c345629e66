import pytest
from pyspark.sql import functions as F

from cityflow.operators import bike
from cityflow.plans import bike_jobs
from cityflow.sources import bike as bike_source
from cityflow.sources.tables import table
from oracle import assert_same

CASES = [
    (bike.reading_count, bike.READING_COUNT_SQL),
    (bike.station_count, bike.STATION_COUNT_SQL),
    (bike.station_list, bike.STATION_LIST_SQL),
    (bike.level_summary, bike.LEVEL_SUMMARY_SQL),
    (bike.outage_counts, bike.OUTAGE_COUNTS_SQL),
    (bike.outage_counts_by_day, bike.OUTAGE_COUNTS_BY_DAY_SQL),
    (bike.hourly_profile, bike.HOURLY_PROFILE_SQL),
    (bike.outage_onsets, bike.OUTAGE_ONSETS_SQL),
    (bike.best_donor, bike.BEST_DONOR_SQL),
    (bike.flow_totals, bike.FLOW_TOTALS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, which):
    d = f"{data_root}/{which}"
    assert_same(query(table(spark, d, "bike_readings")), d, sql)


def test_tasks_hold_a_bounded_number_of_readings(spark, monkeypatch):
    monkeypatch.setattr(bike_source, "READINGS_PER_TASK", 500)
    raw = spark.range(30_000).selectExpr(
        "0 AS status", "concat('Stop ', id % 300) AS name", "int(id % 7) AS bikes_available",
        "date_format(timestamp '2024-05-01' + make_interval(0, 0, 0, 0, 0, id), 'dd-MM-yyyy HH:mm:ss') AS date_status")
    rows = bike_source.usable_by_station_day(raw)
    per_task = rows.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert len(per_task) > 50 and per_task.max() < 2000


def _readings(spark, rows):
    cols = "status int, name string, longitude float, latitude float, date_status string, bikes_available int, docks_available int"
    return spark.createDataFrame(rows, cols)


def test_runs_and_flows_by_hand(spark):
    bikes = [0, 0, 3, 0, 0, 2]
    rows = [(0, "A", -8.4, 51.9, f"01-03-2024 10:{5 * i:02d}:00", b, 10) for i, b in enumerate(bikes)]
    df = _readings(spark, rows)
    assert bike.outage_onsets(df).count() == 2
    assert bike.outage_counts(df).collect()[0]["n_outages"] == 4
    r = bike.flow_totals(df).collect()[0]
    assert (r["taken"], r["returned"]) == (3, 5)


def test_other_status_does_not_break_run(spark):
    rows = [(0, "A", -8.4, 51.9, "01-03-2024 10:00:00", 0, 10),
            (1, "A", -8.4, 51.9, "01-03-2024 10:05:00", 5, 10),
            (0, "A", -8.4, 51.9, "01-03-2024 10:10:00", 0, 10)]
    assert bike.outage_onsets(_readings(spark, rows)).count() == 1


def test_station_boundary_and_rising_only(spark):
    rows = [(0, "A", -8.4, 51.9, "01-03-2024 10:00:00", 2, 10),
            (0, "A", -8.4, 51.9, "01-03-2024 10:05:00", 0, 10),
            (0, "B", -8.5, 51.9, "01-03-2024 10:00:00", 0, 10),
            (0, "C", -8.5, 51.9, "01-03-2024 10:00:00", 1, 10),
            (0, "C", -8.5, 51.9, "01-03-2024 10:05:00", 2, 10),
            (0, "C", -8.5, 51.9, "01-03-2024 10:10:00", 4, 10)]
    df = _readings(spark, rows)
    assert sorted(r["name"] for r in bike.outage_onsets(df).collect()) == ["A", "B"]
    c = [r for r in bike.flow_totals(df).collect() if r["name"] == "C"][0]
    assert (c["taken"], c["returned"]) == (0, 3)


def test_empty_input_keeps_schema(spark):
    df = _readings(spark, [])
    for q, _ in CASES:
        out = q(df)
        assert out.count() in (0, 1)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_daily_report_after_a_day_is_run_again(spark, data_root, scratch, which):
    d = f"{data_root}/{which}"
    assert_same(bike_jobs.bike_daily_report(spark, d, target=scratch), d, bike.DAILY_REPORT_SQL)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_forecast_error_matches_sql(spark, data_root, scratch, which):
    d = f"{data_root}/{which}"
    assert_same(bike_jobs.bike_level_forecast(spark, d, target=f"{scratch}/forecast"), d, bike.LEVEL_FORECAST_SQL)


def test_days_that_left_the_input_leave_the_report(spark, small_dir, scratch):
    bike_jobs.bike_daily_report(spark, small_dir, target=f"{scratch}/report")
    rows = spark.read.parquet(f"{small_dir}/bike_readings.parquet").where("date_status LIKE '%-05-2024 %'")
    rows.write.parquet(f"{scratch}/tables/bike_readings.parquet")
    report = bike_jobs.bike_daily_report(spark, f"{scratch}/tables", target=f"{scratch}/report")
    assert {r.m for r in report.selectExpr("month(day) AS m").distinct().collect()} == {5}
