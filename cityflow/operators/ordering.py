"""Ordering, positions and top-k.

A global 1-based position is computed in two levels so that no single task
ever holds the whole input: rows are range-partitioned and sorted on the
order keys, each partition numbers its own rows, and a tiny table of
per-partition row counts gives every partition its starting offset.  Order
keys must end with a unique tie-breaker so that the result is deterministic.

The range partitioner samples its input to pick boundaries, and input order
after a shuffle is not fixed, so the numbered partitions are checkpointed
once: the counts and the rows then come from the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityflow.session import cut_lineage


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def rank_rows(df: DataFrame, *order: Column | str, name: str = "rank",
              partitions: int | None = None, kind: str = "long") -> DataFrame:
    """Add ``name``: the 1-based position of each row under ``order``.  Reports
    of a few rows may ask for an ``int``."""
    n = partitions or _partitions(df)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    tagged = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast(kind))
            .drop("_part", "_local", "_offset"))


def rank_within(df: DataFrame, keys: list[str], *order: Column | str,
                name: str = "rank") -> DataFrame:
    """1-based position of each row within its ``keys`` group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_k(df: DataFrame, k: int, *order: Column | str, by: list[str] | None = None,
          name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, per ``by`` group when given.

    Written as ``row_number() <= k`` so that Spark plans a group limit that
    keeps at most ``k`` rows per group before the shuffle.
    """
    if by:
        ranked = rank_within(df, by, *order, name=name)
        return ranked.where(F.col(name) <= k)
    # A global top-k: Spark plans TakeOrderedAndProject, keeping k rows per
    # task before merging, so the window below sees at most k rows.
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def running_sum(df: DataFrame, value: str, *order: Column | str, name: str = "cum",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: the inclusive running sum of ``value`` under ``order``.

    Two levels, like :func:`rank_rows`: rows are range-partitioned on the
    order keys, each range gets its own running sum by a window over the
    range id, and a tiny table of range totals gives each range its offset.
    Order keys must end with a unique tie-breaker.
    """
    n = partitions or _partitions(df)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    tagged = (df.repartitionByRange(n, *order_cols)
              .withColumn("_part", F.spark_partition_id()))
    w = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = cut_lineage(tagged.withColumn("_local", F.sum(value).over(w)))
    totals = local.groupBy("_part").agg(F.sum(value).alias("_t"))
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_t").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_part", "_local", "_offset"))
