"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.session import cut_lineage


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the least node it can reach) for every node
    with a link.

    Each round a node takes the least label among its neighbours and then the
    label of that label, so long chains shorten by half or more per round.
    Rounds are written to the shared checkpoint folder; the loop ends when a
    round changes nothing.
    """
    forward = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    edges = cut_lineage(forward.unionByName(forward.select(
        F.col("other").alias("node"), F.col("node").alias("other"))).distinct())
    labels = cut_lineage(edges.groupBy("node").agg(F.min(F.least("node", "other")).alias("component")))
    while True:
        heard = edges.join(labels.select(F.col("node").alias("other"), "component"), "other").groupBy("node").agg(
            F.min("component").alias("heard"))
        hooked = labels.join(heard, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "heard").alias("component"))
        above = labels.select(F.col("node").alias("component"), F.col("component").alias("above"))
        new = cut_lineage(hooked.join(above, "component").select(
            "node", F.least("component", "above").alias("component"), "before"))
        labels = new.select("node", "component")
        if new.where("component != before").isEmpty():
            return labels
