"""Graph traversal over an edge table, as iterated joins.

Each round joins the current frontier to the edges, keeps what is new or
better, and loops until nothing changes.  Only changed rows form the next
frontier (semi-naive evaluation).  Each round's new rows are checkpointed,
so plans stay one round deep and a lost executor recomputes from the last
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.session import cut_lineage

def clean_links(edges: DataFrame, weight: str | None = None) -> DataFrame:
    """Directed links without self-links; repeated pairs keep the least weight."""
    e = edges.where(F.col("src") != F.col("dst"))
    if weight is None:
        return e.select("src", "dst").distinct()
    return e.groupBy("src", "dst").agg(F.min(weight).cast("long").alias("w"))


def hop_distances(edges: DataFrame, sources: list[int]) -> DataFrame:
    """Fewest links from each source to every other stop it reaches
    (breadth-first search, one round per hop)."""
    links = clean_links(edges).cache()
    src = edges.sparkSession.createDataFrame([(s,) for s in sources], "source int")
    known = src.select("source", F.col("source").alias("stop"), F.lit(0).alias("hops"))
    frontier = known
    hops = 0
    while True:
        hops += 1
        step = (frontier.join(links, frontier["stop"] == links["src"])
                .select("source", F.col("dst").alias("stop")).distinct()
                .join(known.select("source", "stop"), ["source", "stop"], "left_anti")
                .withColumn("hops", F.lit(hops)))
        step = cut_lineage(step)
        if step.isEmpty():
            break
        known = known.unionByName(step)
        frontier = step
    links.unpersist()
    return known.where(F.col("hops") > 0).select(
        F.col("source").cast("int"), F.col("stop").cast("int"), F.col("hops").cast("int"))


def shortest_paths(edges: DataFrame, source: int, weight: str = "metres") -> DataFrame:
    """Least total weight from ``source`` to every reachable stop.

    Among least-weight paths the fewest hops win, then the smallest
    predecessor.  Relaxation is ``min(struct(weight, hops, via))`` per stop,
    repeated from the stops that improved in the previous round.
    """
    links = clean_links(edges, weight).cache()
    spark = edges.sparkSession
    best = spark.createDataFrame([(source, 0, 0, None)],
                                 "stop int, metres long, hops int, via int")
    frontier = best
    while True:
        cand = (frontier.join(links, frontier["stop"] == links["src"])
                .select(F.col("dst").alias("stop"),
                        (F.col("metres") + F.col("w")).alias("metres"),
                        (F.col("hops") + 1).alias("hops"),
                        F.col("src").cast("int").alias("via")))
        cand = cand.groupBy("stop").agg(F.min(F.struct("metres", "hops", "via")).alias("c"))
        cur = best.select("stop", F.struct("metres", "hops", "via").alias("b"))
        improved = (cand.join(cur, "stop", "left")
                    .where(F.col("b").isNull() | (F.col("c") < F.col("b")))
                    .select("stop", "c.metres", "c.hops", "c.via"))
        improved = cut_lineage(improved)
        if improved.isEmpty():
            break
        best = cut_lineage(best.join(improved.select("stop"), "stop", "left_anti")
                           .unionByName(improved))
        frontier = improved
    links.unpersist()
    return best.select(F.col("stop").cast("int"), F.col("metres").cast("long"),
                       F.col("hops").cast("int"), F.col("via").cast("int"))


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All (src, dst) joined by a directed path, found by semi-naive rounds:
    each round extends only the pairs discovered in the previous one.  Pairs pack
    well on disk and look small to Spark, so joins are told not to broadcast them."""
    links = edges.select("src", "dst").distinct().cache()
    reach = links
    delta = links
    while True:
        step = (delta.alias("d").join(links.hint("merge").alias("l"), F.col("d.dst") == F.col("l.src"))
                .select(F.col("d.src").alias("src"), F.col("l.dst").alias("dst")).distinct()
                .join(reach.hint("merge"), ["src", "dst"], "left_anti"))
        step = cut_lineage(step)
        if step.isEmpty():
            break
        reach = cut_lineage(reach.unionByName(step))
        delta = step
    return reach.select(F.col("src").cast("int"), F.col("dst").cast("int"))


# Reference SQL (DuckDB dialect) for the closure and hop counts, stated as
# recursive queries.
STOP_REACHABILITY_SQL = """
WITH RECURSIVE reach(src, dst) AS (
  SELECT DISTINCT src, dst FROM stop_links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN stop_links l ON r.dst = l.src
)
SELECT src, dst FROM reach
"""

STOP_HOP_DISTANCES_SQL = """
WITH RECURSIVE links AS (SELECT DISTINCT src, dst FROM stop_links WHERE src <> dst),
bfs(source, stop, hops) AS (
  SELECT s, s, 0 FROM (VALUES (310101), (310561), (311111), (310491)) v(s)
  UNION
  SELECT b.source, l.dst, b.hops + 1 FROM bfs b JOIN links l ON b.stop = l.src
  WHERE b.hops < (SELECT count(*) FROM links)
)
SELECT CAST(source AS INTEGER) AS source, CAST(stop AS INTEGER) AS stop, CAST(min(hops) AS INTEGER) AS hops
FROM bfs WHERE source <> stop GROUP BY source, stop
"""
