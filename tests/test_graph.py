import pytest

from cityflow.operators import graph
from cityflow.plans import graph_jobs
from oracle import assert_same


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_closure_and_hops_match_sql(spark, data_root, which):
    d = f"{data_root}/{which}"
    assert_same(graph_jobs.stop_reachability(spark, d), d, graph.STOP_REACHABILITY_SQL)
    assert_same(graph_jobs.stop_hop_distances(spark, d), d, graph.STOP_HOP_DISTANCES_SQL)


def _romania(spark):
    names = {"A": 1, "S": 2, "F": 3, "B": 4, "R": 5, "P": 6}
    roads = [("A", "S", 140), ("S", "F", 99), ("F", "B", 211), ("S", "R", 80),
             ("R", "P", 97), ("P", "B", 101)]
    rows = []
    for a, b, m in roads:
        rows += [(names[a], names[b], m), (names[b], names[a], m)]
    return spark.createDataFrame(rows, "src int, dst int, metres int")


def test_known_paths(spark):
    g = _romania(spark)
    best = {r["stop"]: r for r in graph.shortest_paths(g, 1).collect()}
    assert (best[4]["metres"], best[4]["hops"], best[4]["via"]) == (418, 4, 6)
    assert (best[1]["metres"], best[1]["hops"], best[1]["via"]) == (0, 0, None)
    hops = {r["stop"]: r["hops"] for r in graph.hop_distances(g, [1]).collect()}
    assert hops[4] == 3


def test_shortest_path_ties_prefer_fewer_hops_then_smaller_via(spark):
    rows = [(1, 2, 5), (2, 4, 5), (1, 4, 10), (1, 3, 5), (3, 4, 5), (1, 1, 0), (1, 4, 12)]
    g = spark.createDataFrame(rows, "src int, dst int, metres int")
    best = {r["stop"]: r for r in graph.shortest_paths(g, 1).collect()}
    assert (best[4]["metres"], best[4]["hops"], best[4]["via"]) == (10, 1, 1)
    rows = [(1, 3, 5), (3, 4, 5), (1, 2, 5), (2, 4, 5)]
    g = spark.createDataFrame(rows, "src int, dst int, metres int")
    best = {r["stop"]: r for r in graph.shortest_paths(g, 1).collect()}
    assert best[4]["via"] == 2


def test_closure_self_pairs_only_on_cycles(spark):
    g = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (4, 4)], "src int, dst int")
    pairs = {(r["src"], r["dst"]) for r in graph.transitive_closure(g).collect()}
    assert (1, 1) in pairs and (2, 2) in pairs and (4, 4) in pairs and (3, 3) not in pairs
