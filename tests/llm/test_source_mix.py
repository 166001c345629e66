import random

import numpy as np
import pytest

from cityflow.llm.source_mix import fit_budget, mix_sources, take_mix


def test_budget_is_met_like_brute_force():
    rnd = random.Random(3)
    for _ in range(200):
        sizes = np.array(sorted(rnd.sample(range(1, 40), 5)))
        counts = np.array([rnd.randrange(1, 4) for _ in sizes])
        budget = rnd.randrange(int((sizes * counts).sum()) + 1)
        take = fit_budget(sizes, counts, budget)
        assert (take >= 0).all() and (take <= counts).all()
        left = budget - int((take * sizes).sum())
        # No document that is left could still be added.
        assert left >= 0 and not ((take < counts) & (sizes <= left)).any()


def test_budget_needs_the_long_document():
    sizes, counts = np.array([10, 20, 3000]), np.array([40, 30, 1])
    assert fit_budget(sizes, counts, 3500) @ sizes == 3500
    assert fit_budget(sizes, counts, 6500, most_repeats=3) @ sizes == 6500


def test_budget_is_met_with_documents_of_book_length():
    sizes, counts = np.array([500_000, 600_000]), np.array([20, 20])
    assert fit_budget(sizes, counts, 2_500_000) @ sizes == 2_500_000
    sizes, counts = np.array([1, 7, 400_003, 900_001]), np.array([500, 500, 9, 9])
    assert fit_budget(sizes, counts, 3_000_000) @ sizes >= 3_000_000 - 400_003


def test_repeated_rows_share_the_copies(spark):
    rows = [(1, "a b c", "x", i, "") for i in range(9)] + [(i, "d e f", "x", 0, "") for i in range(2, 40)] + [(99, "g " * 60, "y", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, times int, digest string")
    mixed, taken = mix_sources(docs), take_mix(docs)
    assert taken.columns == docs.columns
    assert taken.count() == mixed.selectExpr("sum(times)").first()[0]
    copies = [r["count"] for r in taken.where("doc_id = 1").groupBy("times").count().collect()]
    assert max(copies) - (min(copies) if len(copies) == 9 else 0) <= 1


def test_large_budget_takes_long_and_short_documents_alike():
    sizes = np.arange(1, 20_001)
    counts = np.where(sizes < 200, 500, 1)
    total = int(sizes @ counts)
    for ratio in (0.3, 1.6, 2.9):
        take = fit_budget(sizes, counts, round(total * ratio), most_repeats=3)
        assert take @ sizes == round(total * ratio) and (take <= 3 * counts).all()
        assert (take[sizes > 10_000].mean() / ratio) == pytest.approx(1, abs=0.03)


def expected_targets(sizes, weights, most):
    total, capped = sum(sizes.values()), set()
    while True:
        free = {s for s in sizes if s not in capped}
        rest = total - sum(most * sizes[s] for s in capped)
        share = rest / sum(weights[s] for s in free) if free else 0
        over = {s for s in free if share * weights[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in capped else share * weights[s] for s in sizes}
        capped |= over


def test_mix_comes_near_its_targets(spark):
    rnd = random.Random(1)
    rows = [(i, "w " * int(rnd.expovariate(1 / 60)), rnd.choices(["b", "a", "é", "Z", None], [60, 5, 20, 10, 5])[0])
            for i in range(1500)] + [(1, None, "a"), (3000, "x " * 50, "a"), (3000, "x " * 50, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    want = expected_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 3)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.times <= 3
        taken[r.source] += r.times * r.size
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 1
    assert sorted(map(str, mix_sources(docs.repartition(5)).collect())) == sorted(map(str, got))
    assert take_mix(docs).columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0
