"""Jobs that read raw text files.  Names, texts and lists here are made up."""

import os

import pytest
from pyspark.sql import functions as F

from cityflow.operators import text
from cityflow.plans import bus_jobs
from cityflow.sources import inference, ingest
from cityflow.sources.files import FIELD_OPTIONS, read_delimited, read_documents
from cityflow.sources.tables import table
from cityflow.streaming import arrivals
from oracle import assert_same


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_inferred_types_match_sql(spark, data_root, which):
    d = f"{data_root}/{which}"
    assert_same(inference.file_schemas(table(spark, d, "reading_lines")), d, inference.FILE_SCHEMAS_SQL)


def test_inferred_types_by_hand(spark):
    lines = ["1; 2.5;01-02-2024 10:00:00;;x\r", "+3;-4;31-02-2024 10:00:00;;", "", "\r"]
    got = inference.file_schemas(spark.createDataFrame([("f", x) for x in lines], "file_name string, line string"))
    assert [r.type for r in got.orderBy("position").collect()] == ["bigint", "double", "string", "string", "string"]


NAMES = ["Main; St", 'The "Cross"', "back\\slash", "two\nlines", " spaced ", "", None, "\\", '";"', "O'Brien\r"]


def _arrivals(spark, rows):
    return spark.createDataFrame(
        [(stop, name, "Inbound", "Monday", date, "08:00:00", due, expected, None) for stop, name, date, due, expected in rows],
        bus_jobs.ARRIVAL_FIELDS)


def test_no_name_shifts_a_field(spark, scratch):
    rows = _arrivals(spark, [(i, n, "01/01/2024", "08:00:00", "08:01:00") for i, n in enumerate(NAMES)])
    rows.write.options(**FIELD_OPTIONS).csv(f"{scratch}/in")
    back = read_delimited(spark, f"{scratch}/in", bus_jobs.ARRIVAL_FIELDS)
    assert sorted((r.station_number, r.scheduled_time, r.expected_arrival_time) for r in back.collect()) == [
        (i, "08:00:00", "08:01:00") for i in range(len(NAMES))]


def test_delivery_taken_twice_counts_once(spark, scratch):
    parts = {"a": [(1, "x", "01/01/2024", "23:59:00", "00:01:00"), (2, "x", "31/01/2024", "08:00:00", "07:59:00")],
             "b": [(1, "x", "05/01/2024", "08:00:00", "08:00:00"), (1, "x", "01/02/2024", "08:00:00", None)]}
    for name, rows in parts.items():
        _arrivals(spark, rows).write.options(**FIELD_OPTIONS).csv(f"{scratch}/{name}")
    for name in ("b", "a", "b"):
        report = bus_jobs.take_delivery(spark, f"{scratch}/{name}", name, f"{scratch}/out")
    assert [(r.station_number, r.n, r.behind, r.mean_delay, r["rank"]) for r in report.orderBy("rank").collect()] == [
        (1, 2, 1, 60.0, 1), (2, 1, 0, -60.0, 2)]


def test_documents_from_one_file_each(spark, scratch):
    texts = {1: "  A title\t\r\nTwo words é2", 2: "\n", 3: "only", 4: "\nbody"}
    for key, body in texts.items():
        os.makedirs(f"{scratch}/docs/doc_id={key}")
        with open(f"{scratch}/docs/doc_id={key}/text", "w", newline="") as f:
            f.write(body)
    os.makedirs(f"{scratch}/docs/doc_id=5")
    open(f"{scratch}/docs/doc_id=5/no_bytes", "w").close()
    got = text.catalogue(read_documents(spark, f"{scratch}/docs", "doc_id"))
    assert sorted(tuple(r) for r in got.collect()) == [(1, "A title", 5), (2, "", 0), (3, "only", 1), (4, "", 1), (5, "", 0)]


def test_documents_are_read_by_file_name(spark, scratch):
    for key, body in {1: "A title\nsome words", -2: ""}.items():
        with open(f"{scratch}/doc_id={key}.txt", "w") as f:
            f.write(body)
    for files in (scratch, f"{scratch}/*"):
        got = read_documents(spark, files, "doc_id").collect()
        assert sorted(tuple(r) for r in got) == [(-2, ""), (1, "A title\nsome words")]


def test_late_rows_are_counted(spark, scratch):
    batches = [["02/01/2024", "01/01/2024"], ["01/01/2024", "03/01/2024", "02/01/2024"], ["02/01/2024", None]]
    rows = [_arrivals(spark, [(1, "x", d, None, None) for d in days]) for days in batches]
    for i, part in enumerate(rows):
        part.coalesce(1).write.parquet(f"{scratch}/in/{i}")
    stream = arrivals.read_stream(spark, f"{scratch}/in/*", rows[0].schema, max_files=1)
    arrivals.run_late_counts(stream, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    got = arrivals.late_counts(spark, f"{scratch}/out").orderBy("window_start").collect()
    assert [(r.n_counted, r.n_dropped) for r in got] == [(1, 1), (2, 1), (1, 0)]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_typed_load_matches_sql(spark, data_root, scratch, which):
    d = f"{data_root}/{which}"
    assert_same(bus_jobs.typed_feed_load(spark, d, target=scratch), d, inference.TYPED_VALUES_SQL)


def test_files_whose_types_differ_meet_in_the_wider_one(spark, scratch):
    lines = [("a", 1, "1;2; x;9"), ("a", 2, "2;n/a;;8\r"), ("b", 1, "3;4.5;7;99999999999999999999"), ("b", 2, "1;2"), ("b", 3, "")]
    rows = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    assert inference.load_typed(rows, scratch, width=4) == ["bigint", "double", "string", "double"]
    got = spark.read.parquet(f"{scratch}/table").orderBy("file_name", "line_no").collect()
    assert [tuple(r)[2:] for r in got] == [(1, 2.0, " x", 9.0), (2, None, None, 8.0), (3, 4.5, "7", 1e20)]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == [("b", 2, "1;2")]


def test_merge_reads_only_touched_days(spark, scratch):
    rows = lambda *r: spark.createDataFrame(r, "id int, day string").withColumn("day", F.col("day").cast("date"))
    first = rows((1, "2024-05-01"), (1, "2024-05-01"), (2, "2024-05-02"), (3, None))
    ingest.merge_new_rows(spark, first, f"{scratch}/t", ["id", "day"], ["day"])
    second = rows((2, "2024-05-02"), (4, "2024-05-02"), (3, None))
    touched = ingest.touched_partitions(spark.read.parquet(f"{scratch}/t"), second, ["day"])
    assert sorted(r.id for r in touched.collect()) == [2, 3]
    got = ingest.merge_new_rows(spark, second, f"{scratch}/t", ["id", "day"], ["day"])
    assert sorted(r.id for r in got.collect()) == [1, 2, 3, 4]
    assert ingest.merge_new_rows(spark, second.limit(0), f"{scratch}/t", ["id", "day"], ["day"]).count() == 4
