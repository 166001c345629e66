"""Streaming bus-arrival queries on Structured Streaming.

Each query groups by a tumbling event-time window on ``received_at`` plus the
batch query's own keys, using the same row expressions as
:mod:`cityflow.operators.bus`.  One watermark bounds the state: a window's
state is dropped once the watermark passes it.

Two ways to deliver results:

* :func:`run_changelog` runs a query in update mode and appends each
  micro-batch's changed rows, tagged with the batch id, to a Parquet folder.
  Writing ``batch_id=N`` with overwrite makes a replayed batch idempotent.
  :func:`latest_rows` reads the folder back and keeps the newest version of
  every key, which is the final result once all input has been processed.
* :func:`run_append_csv` runs a query in append mode into ``;``-separated
  files with a checkpoint: each window is written once, after it closes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cityflow.operators import bus
from cityflow.sources.bus import feed_date, seconds_of_day
from cityflow.sources.ingest import path_exists

TIME_COL = "received_at"


def read_stream(spark: SparkSession, folder: str, schema: StructType,
                max_files: int | None = None) -> DataFrame:
    """New Parquet files of ``folder`` (a path or a pattern of paths), as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _windowed(stream: DataFrame, every: str, delay: str) -> DataFrame:
    return stream.withWatermark(TIME_COL, delay)


def _window_cols(df: DataFrame) -> DataFrame:
    return (df.withColumn("window_start", F.col("window.start"))
            .withColumn("window_end", F.col("window.end")).drop("window"))


def arrival_counts(stream: DataFrame, every: str = "1 day", delay: str = "30 days") -> DataFrame:
    """Rows per tumbling window."""
    s = _windowed(stream, every, delay)
    agg = s.groupBy(F.window(TIME_COL, every)).agg(F.count(F.lit(1)).alias("n"))
    return _window_cols(agg).select("window_start", "window_end", "n")


def stop_active_days(stream: DataFrame, stop: int = 310101, every: str = "1 day",
                     delay: str = "30 days") -> DataFrame:
    """Distinct date strings seen at one stop per window."""
    s = _windowed(stream, every, delay).where(F.col("station_number") == stop)
    agg = s.groupBy(F.window(TIME_COL, every)).agg(
        F.size(F.collect_set("date")).cast("long").alias("n_days"))
    return _window_cols(agg).select("window_start", "window_end", "n_days")


def punctuality(stream: DataFrame, stop: int = 310561, every: str = "1 day",
                delay: str = "30 days") -> DataFrame:
    """Ahead and behind counts at a stop per window, one row per status."""
    s = bus.punctual_rows(_windowed(stream, every, delay), stop)
    agg = s.groupBy(F.window(TIME_COL, every), "status").agg(F.count(F.lit(1)).alias("n"))
    return _window_cols(agg).select("window_start", "window_end", "status", "n")


def timetable(stream: DataFrame, stop: int = 311111, every: str = "1 day",
              delay: str = "30 days") -> DataFrame:
    """Sorted distinct scheduled times per weekday at a stop per window."""
    s = bus.timetable_rows(_windowed(stream, every, delay), stop)
    agg = s.groupBy(F.window(TIME_COL, every), "day_of_week").agg(bus.sorted_distinct_times())
    return _window_cols(agg).select("window_start", "window_end", "day_of_week", "times")


def mean_wait(stream: DataFrame, stop: int = 310491, months=(9, 10, 11),
              every: str = "1 day", delay: str = "30 days") -> DataFrame:
    """Mean predicted wait per weekday and month at a stop per window."""
    s = bus.wait_rows(_windowed(stream, every, delay), stop, months)
    agg = s.groupBy(F.window(TIME_COL, every), "day_of_week", "month").agg(
        F.avg("wait").alias("mean_wait"))
    return _window_cols(agg).select("window_start", "window_end", "day_of_week", "month",
                                    "mean_wait")


def window_counts_dropping_late(stream: DataFrame, every: str = "1 day",
                                delay: str = "0 seconds") -> DataFrame:
    """Rows per window where a row whose window the watermark has already
    closed is dropped; run in append mode, each window is emitted once."""
    return arrival_counts(stream, every, delay)


def run_late_counts(stream: DataFrame, sink: str, checkpoint: str):
    """Count each batch's rows per day of their query time, those on time and
    those too late.

    A row is late when its day had ended by the greatest time in any earlier
    batch.  Spark's own watermark drops late rows without saying how many, so
    every batch writes its counts and its greatest time; a replayed batch
    overwrites its own and looks only at those before it.
    """
    day = 86400
    time = F.unix_date(feed_date("date")).cast("long") * day + seconds_of_day("query_time")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, reached = batch.sparkSession, None
        if path_exists(spark, sink):
            reached = spark.read.parquet(sink).where(F.col("batch_id") < batch_id).agg(F.max("latest")).first()[0]
        late = F.col("start") + day <= reached if reached is not None else F.lit(False)
        (batch.select(time.alias("time")).where("time is not null")
         .withColumn("start", F.floor(F.col("time") / day) * day).groupBy("start")
         .agg(F.count_if(~late).alias("n_counted"), F.count_if(late).alias("n_dropped"), F.max("time").alias("latest"))
         .write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}")))

    return (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def late_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Totals of :func:`run_late_counts` per day."""
    totals = spark.read.parquet(sink).groupBy("start").agg(
        F.sum("n_counted").alias("n_counted"), F.sum("n_dropped").alias("n_dropped"))
    return totals.select(F.timestamp_seconds("start").alias("window_start"),
                         F.timestamp_seconds(F.col("start") + 86400).alias("window_end"), "n_counted", "n_dropped")


# ------------------------------------------------------------------- sinks

def run_changelog(query: DataFrame, sink: str, checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None):
    """Run ``query`` in update mode, appending each batch's changed rows."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}")))

    writer = (query.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "10 seconds"))
    return writer.start()


def latest_rows(spark: SparkSession, sink: str, keys: list[str],
                columns: list[str]) -> DataFrame:
    """The newest version of every key in a changelog folder."""
    log = spark.read.parquet(sink)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (log.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1)
            .select(*columns))


def run_append_csv(query: DataFrame, sink: str, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = None):
    """Run ``query`` in append mode into ``;``-separated files with a checkpoint.

    Array columns are joined with ``,`` because the CSV writer takes only
    atomic types.  A restart with the same checkpoint resumes where it
    stopped; the file sink's commit log keeps replayed batches from writing
    twice.
    """
    cols = [F.array_join(F.col(f.name), ",").alias(f.name)
            if f.dataType.typeName() == "array" else F.col(f.name)
            for f in query.schema.fields]
    writer = (query.select(*cols).writeStream.outputMode("append").format("csv")
              .option("sep", ";").option("header", "false")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "10 seconds"))
    return writer.start()


def read_csv_sink(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """Read a ``;``-separated sink folder back with the query's schema."""
    return spark.read.schema(schema).option("sep", ";").csv(sink)


def rank_each_batch(query: DataFrame, sink: str, checkpoint: str, order: list[str],
                    available_now: bool = True):
    """Emit each micro-batch's own result sorted by ``order``, with its rank.

    Run in update mode, so a batch carries only the groups it changed;
    each batch is written to its own ``batch_id=N`` folder, idempotently.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ranked = batch.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        (ranked.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}")))

    writer = (query.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
