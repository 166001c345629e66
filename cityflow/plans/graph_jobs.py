"""Road-network jobs over the ``stop_links`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityflow.operators import graph
from cityflow.sources.tables import table

INTERCHANGES = [310101, 310561, 311111, 310491]


def stop_hop_distances(spark: SparkSession, base_dir: str,
                       sources: list[int] = INTERCHANGES) -> DataFrame:
    return graph.hop_distances(table(spark, base_dir, "stop_links"), sources)


def stop_shortest_paths(spark: SparkSession, base_dir: str, source: int = 310101) -> DataFrame:
    return graph.shortest_paths(table(spark, base_dir, "stop_links"), source)


def stop_reachability(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.transitive_closure(table(spark, base_dir, "stop_links"))
