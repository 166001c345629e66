import datetime
import glob
import os

import pytest
from pyspark.sql import functions as F

from cityflow.plans import stream_jobs
from cityflow.session import output_path
from cityflow.streaming import arrivals


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("job,batch", [
    (stream_jobs.stream_arrival_counts, arrivals.arrival_counts),
    (stream_jobs.stream_stop_active_days, arrivals.stop_active_days),
    (stream_jobs.stream_punctuality, arrivals.punctuality),
    (stream_jobs.stream_timetable, arrivals.timetable),
    (stream_jobs.stream_mean_wait, arrivals.mean_wait),
])
def test_stream_equals_batch(spark, data_root, job, batch):
    d = f"{data_root}/sf0.01"
    streamed = job(spark, d)
    whole = batch(spark.read.parquet(f"{d}/bus_arrivals.parquet"))
    _same(streamed, whole)


def test_arrival_counts_cover_every_row(spark, data_root):
    d = f"{data_root}/odd"
    total = stream_jobs.stream_arrival_counts(spark, d).agg(F.sum("n")).first()[0]
    assert total == spark.read.parquet(f"{d}/bus_arrivals.parquet").count()


def test_late_rows_are_dropped(spark, scratch):
    # Made-up arrivals: a first file on 10 January, then a file holding one
    # row for 1 January, whose window the watermark has closed by then.
    cols = ("station_number int, station_name string, direction string, day_of_week string, "
            "date string, query_time string, scheduled_time string, expected_arrival_time string, "
            "received_at timestamp")

    def row(day):
        return (1, "A", "Inbound to X", "Monday", "01/01/2024", "10:00:00", "10:00:00",
                "10:00:00", datetime.datetime(2024, 1, day, 12))

    src = os.path.join(scratch, "in")
    schema = spark.createDataFrame([], cols).schema
    sink, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def run():
        stream = arrivals.read_stream(spark, os.path.join(src, "*"), schema)
        q = arrivals.window_counts_dropping_late(stream, delay="0 seconds")
        arrivals.run_append_csv(q, sink, ckpt).awaitTermination()
        return q

    spark.createDataFrame([row(10), row(11)], cols).coalesce(1).write.parquet(os.path.join(src, "a"))
    run()
    spark.createDataFrame([row(1), row(12)], cols).coalesce(1).write.parquet(os.path.join(src, "b"))
    q = run()
    got = {r["window_start"].day: r["n"]
           for r in arrivals.read_csv_sink(spark, sink, q.schema).collect()}
    assert 1 not in got
    assert got.get(10) == 1


def test_folder_table_streams_like_one_file(spark, data_root, scratch):
    whole = spark.read.parquet(f"{data_root}/odd/bus_arrivals.parquet")
    whole.repartition(5).write.parquet(os.path.join(scratch, "bus_arrivals.parquet"))
    for job in (stream_jobs.stream_arrival_counts, stream_jobs.stream_punctuality):
        _same(job(spark, scratch), job(spark, f"{data_root}/odd"))
    assert stream_jobs.stream_ranked_batches(spark, scratch).columns
    assert stream_jobs.stream_drop_late(spark, scratch).columns


def test_many_batches_keep_their_state_in_few_parts(spark, small_dir):
    before = set(glob.glob(f"{output_path(spark, 'stream_drop_late', small_dir)}/*"))
    assert stream_jobs.stream_drop_late(spark, small_dir).count()
    run, = set(glob.glob(f"{output_path(spark, 'stream_drop_late', small_dir)}/*")) - before
    parts = [p for p in os.listdir(f"{run}/checkpoint/state/0") if p.isdigit()]
    assert len(parts) == 4
