"""Streaming bus jobs over the arrival table read as a file stream.

Each job reads ``bus_arrivals`` as a stream, runs until the input available
at start has been processed, and returns the final result per window read
back from its sink.  Every run uses a new sink and checkpoint folder under
the session's shared output folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from cityflow.session import output_path, use_utc
from cityflow.sources.ingest import path_exists
from cityflow.streaming import arrivals

TABLE = "bus_arrivals"
#: Parts of a state that holds one row per day.
DAY_STATE_PARTS = 4


def arrival_stream(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    use_utc(spark)
    schema = spark.read.parquet(os.path.join(base_dir, f"{TABLE}.parquet")).schema
    # The braces make the path a pattern, which Spark's file stream takes for a
    # single file as well as for a folder of part files.
    return arrivals.read_stream(spark, os.path.join(base_dir, f"{{{TABLE}.parquet}}"), schema,
                                max_files=max_files)


def few_parts(spark: SparkSession) -> SparkSession:
    """A session whose streams keep their state in ``DAY_STATE_PARTS`` parts.

    Every batch reads and writes all parts, empty ones too.  Where batches are
    many and each adds at most a row per day, that would be most of the work.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", DAY_STATE_PARTS)
    return use_utc(session)


def _run_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    return os.path.join(output_path(spark, job, base_dir), uuid.uuid4().hex)


def final_result(spark: SparkSession, query: DataFrame, job: str, base_dir: str,
                 keys: list[str]) -> DataFrame:
    """Run ``query`` over all available input and return its final rows."""
    run = _run_dir(spark, job, base_dir)
    sink, ckpt = os.path.join(run, "changelog"), os.path.join(run, "checkpoint")
    arrivals.run_changelog(query, sink, ckpt).awaitTermination()
    if not path_exists(spark, sink):
        return spark.createDataFrame([], query.schema)
    return arrivals.latest_rows(spark, sink, keys, query.columns)


def stream_arrival_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    q = arrivals.arrival_counts(arrival_stream(spark, base_dir))
    return final_result(spark, q, "stream_arrival_counts", base_dir, ["window_start"])


def stream_stop_active_days(spark: SparkSession, base_dir: str, stop: int = 310101) -> DataFrame:
    q = arrivals.stop_active_days(arrival_stream(spark, base_dir), stop)
    return final_result(spark, q, "stream_stop_active_days", base_dir, ["window_start"])


def stream_punctuality(spark: SparkSession, base_dir: str, stop: int = 310561) -> DataFrame:
    q = arrivals.punctuality(arrival_stream(spark, base_dir), stop)
    return final_result(spark, q, "stream_punctuality", base_dir, ["window_start", "status"])


def stream_timetable(spark: SparkSession, base_dir: str, stop: int = 311111) -> DataFrame:
    q = arrivals.timetable(arrival_stream(spark, base_dir), stop)
    return final_result(spark, q, "stream_timetable", base_dir, ["window_start", "day_of_week"])


def stream_mean_wait(spark: SparkSession, base_dir: str, stop: int = 310491,
                     months=(9, 10, 11)) -> DataFrame:
    q = arrivals.mean_wait(arrival_stream(spark, base_dir), stop, months)
    return final_result(spark, q, "stream_mean_wait", base_dir,
                        ["window_start", "day_of_week", "month"])


def stream_drop_late(spark: SparkSession, base_dir: str, delay: str = "0 seconds") -> DataFrame:
    """Closed-window counts in append mode: rows for closed windows are dropped."""
    q = arrivals.window_counts_dropping_late(arrival_stream(few_parts(spark), base_dir, max_files=1),
                                             delay=delay)
    run = _run_dir(spark, "stream_drop_late", base_dir)
    sink, ckpt = os.path.join(run, "out"), os.path.join(run, "checkpoint")
    arrivals.run_append_csv(q, sink, ckpt).awaitTermination()
    return arrivals.read_csv_sink(spark, sink, q.schema)


def stream_ranked_batches(spark: SparkSession, base_dir: str, stop: int = 310561) -> DataFrame:
    """Each micro-batch's punctuality rows, ranked by window and status."""
    q = arrivals.punctuality(arrival_stream(spark, base_dir), stop)
    run = _run_dir(spark, "stream_ranked_batches", base_dir)
    sink, ckpt = os.path.join(run, "batches"), os.path.join(run, "checkpoint")
    arrivals.rank_each_batch(q, sink, ckpt, ["window_start", "status"]).awaitTermination()
    return spark.read.parquet(sink)
