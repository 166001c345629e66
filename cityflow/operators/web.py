"""Web pages: head stripping, link extraction, neighbourhoods and HITS.

Links are the double-quoted ``href="..."`` values of a page, resolved against
the page's URL as RFC 3986 relative references.  Extraction is a JVM regular
expression; only the resolution runs in Python, as an Arrow-batched pandas
UDF over (base, reference) pairs.
"""

from __future__ import annotations

from urllib.parse import urldefrag, urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from cityflow.session import cut_lineage, ship_package

HREF_PATTERN = r'href="([^"]*)"'
HEAD_PATTERN = r"(?s)<head>.*?</head>"


def strip_head(pages: DataFrame) -> DataFrame:
    """Delete every ``<head>...</head>`` block (shortest match, across lines)."""
    return pages.select("page_id", F.regexp_replace("html", HEAD_PATTERN, "").alias("html"))


def _resolve_one(base: str, ref: str) -> str:
    """The absolute link; one that is no valid URL stays as it was written."""
    try:
        return urljoin(base, ref) if ref else urldefrag(base)[0]
    except ValueError:
        return ref


@pandas_udf(StringType())
def resolve_url(base: pd.Series, ref: pd.Series) -> pd.Series:
    """Resolve relative references against base URLs (RFC 3986)."""
    return pd.Series([None if b is None or r is None else _resolve_one(b, r)
                      for b, r in zip(base, ref)])


def page_targets(pages: DataFrame) -> DataFrame:
    """Distinct (page_id, url, target) for every href of a page."""
    ship_package(pages.sparkSession)
    refs = pages.select("page_id", "url", F.explode(
        F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(HREF_PATTERN), 1)).alias("ref"))
    refs = refs.distinct()
    return (refs.select("page_id", "url", resolve_url("url", "ref").alias("target"))
            .distinct())


def link_graph(pages: DataFrame) -> DataFrame:
    """Each page's distinct absolute targets (its own URL excluded) with the
    number of distinct pages linking to each target."""
    links = page_targets(pages).where(F.col("target") != F.col("url")).select("page_id", "target")
    n_in = links.groupBy("target").agg(F.count(F.lit(1)).alias("n_in"))
    return links.join(n_in, "target").select("page_id", "target", "n_in")


def page_edges(pages: DataFrame) -> DataFrame:
    """Page-to-page links (src, dst): targets that equal another page's URL."""
    targets = page_targets(pages).select(F.col("page_id").alias("src"), "target")
    urls = pages.select(F.col("page_id").alias("dst"), F.col("url").alias("target"))
    return (targets.join(urls, "target").where(F.col("src") != F.col("dst"))
            .select("src", "dst").distinct())


def seed_pages(pages: DataFrame, words=("the", "and")) -> DataFrame:
    """Pages whose html holds every word as a case-insensitive substring."""
    low = F.lower("html")
    cond = F.col("html").isNotNull()
    for w in words:
        cond = cond & low.contains(w.lower())
    return pages.where(cond).select("page_id")


def expand_neighbours(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Seeds plus every page one link away in either direction, with ``is_seed``."""
    s = seeds.select("page_id").distinct()
    out_n = edges.join(s.withColumnRenamed("page_id", "src"), "src", "left_semi") \
        .select(F.col("dst").alias("page_id"))
    in_n = edges.join(s.withColumnRenamed("page_id", "dst"), "dst", "left_semi") \
        .select(F.col("src").alias("page_id"))
    others = out_n.unionByName(in_n).distinct().join(s, "page_id", "left_anti")
    return (s.withColumn("is_seed", F.lit(True))
            .unionByName(others.withColumn("is_seed", F.lit(False))))


def hits(nodes: DataFrame, edges: DataFrame, tol: float = 0.01,
         max_rounds: int = 100) -> DataFrame:
    """Hub and authority scores (Kleinberg, 1999) on the subgraph of ``nodes``.

    Both start at 1; each round computes authority from the previous hubs of
    in-linking pages and hub from the previous authorities of linked pages,
    each L2-normalised.  Stops when both mean absolute changes are below
    ``tol``.  Each round is two joins and two sums over the checkpointed
    scores of the round before.
    """
    v = nodes.select("page_id").distinct()
    e = (edges.join(v.withColumnRenamed("page_id", "src"), "src", "left_semi")
         .join(v.withColumnRenamed("page_id", "dst"), "dst", "left_semi")).cache()
    scores = v.select("page_id", F.lit(1.0).alias("hub"), F.lit(1.0).alias("authority"))
    for _ in range(max_rounds):
        auth = (e.join(scores.select(F.col("page_id").alias("src"), "hub"), "src")
                .groupBy(F.col("dst").alias("page_id")).agg(F.sum("hub").alias("a")))
        hub = (e.join(scores.select(F.col("page_id").alias("dst"), "authority"), "dst")
               .groupBy(F.col("src").alias("page_id")).agg(F.sum("authority").alias("h")))
        raw = (scores.join(auth, "page_id", "left").join(hub, "page_id", "left")
               .fillna(0.0, ["a", "h"]))
        norm_a = raw.agg(F.sqrt(F.sum(F.col("a") ** 2))).scalar()
        norm_h = raw.agg(F.sqrt(F.sum(F.col("h") ** 2))).scalar()
        new = raw.select("page_id",
                         F.coalesce(F.try_divide(F.col("h"), norm_h), F.lit(0.0)).alias("hub_new"),
                         F.coalesce(F.try_divide(F.col("a"), norm_a), F.lit(0.0)).alias("auth_new"),
                         "hub", "authority")
        new = cut_lineage(new)
        change = new.agg(F.avg(F.abs(F.col("hub_new") - F.col("hub"))).alias("dh"),
                         F.avg(F.abs(F.col("auth_new") - F.col("authority"))).alias("da")).first()
        scores = new.select("page_id", F.col("hub_new").alias("hub"),
                            F.col("auth_new").alias("authority"))
        if change["dh"] is None or (change["dh"] < tol and change["da"] < tol):
            break
    else:
        raise RuntimeError(f"scores still changed after {max_rounds} rounds")
    e.unpersist()
    return scores


# Reference SQL (DuckDB dialect).
STRIP_HEAD_SQL = """
SELECT page_id, regexp_replace(html, '<head>.*?</head>', '', 'gs') AS html FROM pages
"""
