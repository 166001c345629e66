"""Mix document sources to target weights, counted in words.

Each source gets a target number of words.  Filling it is a subset-sum problem
over the source's document lengths: documents are counted by exact length,
every length gives its proportional share, repeats included, and a bounded
knapsack over the lengths fills what is left, nearly always to the exact word.
Only then are documents drawn, by a seeded order within each length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityflow.llm.words import WORD
from cityflow.operators.ordering import rank_rows
from cityflow.session import cut_lineage, ship_package
from cityflow.sources.tables import table

#: The knapsack solves budgets up to this many words; more than that is first drawn by length.
KNAPSACK_WORDS = 1 << 18
SLOT_BITS = 12


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Give the sources, by code point and null last, the weights in turn."""
    ranked = rank_rows(sources, F.col("source").asc_nulls_last())
    values = F.array(*(F.lit(float(w)) for w in weights))
    return ranked.withColumn("weight", F.get(values, ((F.col("rank") - 1) % len(weights)).cast("int"))).drop("rank")


def source_targets(sources: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Share all words by weight, with no target above ``most_repeats`` times
    its source; what such sources can't take is shared again by weight.

    ``sources`` has one row per source with ``source_size`` and ``weight``.
    Each pass over it finds the sources that the present share overfills; the
    share only rises, so the passes end.
    """
    cap = F.col("source_size") * most_repeats
    share = 0.0
    while True:
        full = F.lit(share) * F.col("weight") >= cap
        total, taken, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, cap).otherwise(0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not weight or (total - taken) / weight <= share:
            return sources.withColumn("target", F.least(F.lit(share) * F.col("weight"), cap).cast("double"))
        share = (total - taken) / weight


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, most_repeats: int = 1, seed: int = 11) -> np.ndarray:
    """How many documents of each length to take, repeats counted, so that
    their words come as near below ``budget`` as the knapsack can bring them.

    Every length first gets its proportional share, rounded down.  What is left
    goes to lengths in seeded order, so long documents are as likely as short
    ones.  No document is taken two times more than another, unless only that
    comes nearer to the budget.
    """
    ratio = budget / int((sizes * counts).sum())
    if ratio >= most_repeats:
        return counts * most_repeats
    random = np.random.default_rng(seed)
    order = random.permutation(len(sizes))
    exact = counts * ratio
    take = np.floor(exact).astype(np.int64)
    rest = budget - int((take * sizes).sum())
    drawn = order[random.random(len(sizes)) < (exact - take)[order]]
    drawn = drawn[np.cumsum(sizes[drawn]) <= rest - KNAPSACK_WORDS]
    take[drawn] += 1
    rest -= int(sizes[drawn].sum())
    even = counts * int(np.ceil(ratio))
    for i in order:
        if rest <= KNAPSACK_WORDS:
            break
        wanted = min(-((KNAPSACK_WORDS - rest) // int(sizes[i])), rest // int(sizes[i]))
        n = min(int(even[i] - take[i]), wanted)
        take[i] += n
        rest -= n * int(sizes[i])
    # The evenest way first; freer ones only if words are still missing.
    none, most = np.zeros_like(take), counts * most_repeats
    best = none
    for base, limit in ((take, even), (take, most), (none, most)):
        found = base
        for _ in range(2):  # what rounding has left over is filled more finely
            found = found + _knapsack(sizes, limit - found, budget - int((found * sizes).sum()), order)
        best = max(best, found, key=lambda t: int((t * sizes).sum()))
        if int((best * sizes).sum()) == budget:
            break
    return best


def _knapsack(sizes: np.ndarray, room: np.ndarray, budget: int, order: np.ndarray) -> np.ndarray:
    """Up to ``room`` documents of each length with the most words that fit
    ``budget``, found by trying the lengths in ``order``.

    Lengths are counted in units that they share.  Budgets of more than
    ``KNAPSACK_WORDS`` units take larger ones, with lengths rounded up.
    """
    if not (room > 0).any():
        return np.zeros(len(sizes), dtype=np.int64)
    unit = int(np.gcd.reduce(sizes[room > 0]))
    unit = max(unit, -(-budget // KNAPSACK_WORDS))
    sizes, goal = -(-sizes // unit), budget // unit
    reached = np.zeros(goal + 1, dtype=bool)
    reached[0] = True
    came = np.zeros(goal + 1, dtype=np.int64)
    pieces = []
    for i in order[(room[order] > 0) & (sizes[order] <= goal)]:
        if reached[goal]:
            break
        left, n = int(room[i]), 1
        while left and min(n, left) * sizes[i] <= goal:
            n = min(n, left)
            step = n * int(sizes[i])
            new = np.flatnonzero(reached[:goal + 1 - step] & ~reached[step:]) + step
            came[new] = len(pieces)
            reached[new] = True
            pieces.append((i, n, step))
            left, n = left - n, 2 * n
    take = np.zeros(len(sizes), dtype=np.int64)
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, n, step = pieces[came[at]]
        take[i] += n
        at -= step
    return take


def _plan(most_repeats: int, seed: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size")
        sizes, counts = group["size"].to_numpy(np.int64), group["n"].to_numpy(np.int64)
        copies = fit_budget(sizes, counts, round(float(group["target"].iloc[0])), most_repeats, seed)
        return group.assign(passes=copies // counts, take=copies % counts)[["source", "size", "n", "passes", "take"]]
    return run


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source", most_repeats: int = 3,
                seed: int = 11) -> DataFrame:
    """How often the mix takes each document.

    ``weights`` has ``source`` and ``weight``; by default the sources weigh 5,
    2 and 1 in turn.  The mix is as large as all documents together.  Returns
    ``doc``, ``digest`` (hash of the text), ``size`` (words), ``source``,
    ``source_size``, ``target`` (words of its source) and ``times``.

    A null source is a source of its own.  Null and empty texts have size 0
    and are taken once, as they cost nothing.  Repeated rows are separate
    documents.  The draw depends only on ids, texts and ``seed``, so reruns
    agree.
    """
    ship_package(docs.sparkSession)
    rows = cut_lineage(docs.select(
        F.col(id_column).alias("doc"), F.xxhash64(text_column).alias("digest"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        weighted = cyclic_weights(sources)
    else:
        own = weights.select(F.col("source").alias("weighted"), "weight")
        weighted = sources.join(own, F.col("source").eqNullSafe(F.col("weighted")), "left").select(
            "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    targets = cut_lineage(source_targets(cut_lineage(weighted), most_repeats).select(
        F.col("source").alias("of"), "source_size", "target"))
    same_source = F.col("source").eqNullSafe(F.col("of"))

    counted = rows.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
    kind = rows.schema["source"].dataType.simpleString()
    plan = cut_lineage(counted.join(targets, same_source).groupBy("source").applyInPandas(
        _plan(most_repeats, seed), f"source {kind}, size long, n long, passes long, take long"))

    drawn = rows.withColumn("draw", F.xxhash64(F.lit(seed), "doc", "digest")).withColumn(
        "slot", F.shiftrightunsigned("draw", 64 - SLOT_BITS))
    planned = drawn.join(cut_lineage(_edges(drawn, plan)), F.col("source").eqNullSafe(F.col("p_source"))
                         & (F.col("size") == F.col("p_size")), "left")
    on_edge = F.coalesce(F.col("slot") == F.col("edge"), F.lit(False))
    inside = planned.where(~on_edge).withColumn("extra", F.col("slot") < F.col("edge"))
    order = Window.partitionBy("source", "size").orderBy("draw", "doc", "digest")
    split = planned.where(on_edge).withColumn("extra", F.row_number().over(order) <= F.col("rest"))
    times = F.when(F.col("size") == 0, 1).otherwise(F.col("passes") + F.col("extra").cast("long"))
    return inside.unionByName(split).join(targets, same_source).select(
        "doc", "digest", "size", "source", "source_size", "target", times.cast("long").alias("times"))


def _edges(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """The slot at which each length's quota runs out, and how many documents
    it still takes from that slot.

    Documents fall evenly into slots by their draw, so counting slots replaces
    ranking all documents of a common length in one task.
    """
    slots = drawn.where("size > 0").groupBy("source", "size", "slot").agg(F.count("*").alias("held"))
    quota = plan.select(F.col("source").alias("p_source"), F.col("size").alias("p_size"), "passes", "take")
    order = Window.partitionBy("p_source", "p_size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    joined = slots.join(quota, F.col("source").eqNullSafe(F.col("p_source")) & (F.col("size") == F.col("p_size")))
    before = joined.withColumn("before", F.coalesce(F.sum("held").over(order), F.lit(0)))
    reached = F.col("before") + F.col("held") > F.col("take")
    return before.groupBy("p_source", "p_size").agg(
        F.first("passes").alias("passes"), F.coalesce(F.min(F.when(reached, F.col("slot"))), F.lit(1 << SLOT_BITS)).alias("edge"),
        F.min(F.when(reached, F.struct("slot", (F.col("take") - F.col("before")).alias("rest")))).getField("rest").alias("rest"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves, each as often as the mix takes it, with
    the columns of ``docs``.  Repeated rows share the copies of their document
    as evenly as they can."""
    id_column, text_column = options.get("id_column", "doc_id"), options.get("text_column", "text")
    mixed = cut_lineage(mix_sources(docs, **options).groupBy("doc", "digest").agg(
        F.sum("times").alias("times"), F.count("*").alias("rows")).where("times > 0"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("hash"))
    same = (F.col("hash") == F.col("digest")) & F.col("id").eqNullSafe(F.col("doc"))
    place = F.row_number().over(Window.partitionBy("doc", "digest").orderBy(F.xxhash64("row")))
    single = rows.join(mixed.where("rows = 1"), same).select("row", "times")
    shared = rows.join(mixed.where("rows > 1"), same).withColumn("place", place).select(
        "row", (F.floor(F.col("times") / F.col("rows")) + (F.col("place") <= F.col("times") % F.col("rows")).cast("long")).alias("times"))
    return single.union(shared).where("times > 0").withColumn("copy", F.explode(F.expr("sequence(1, times)"))).select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the ``documents`` table: sources weigh 5, 2, 1 in turn and
    none is repeated more than three times."""
    return mix_sources(table(spark, folder, "documents")).select(
        F.col("doc").alias("doc_id"), "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))
