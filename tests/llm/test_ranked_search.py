import math
import random
import re
from collections import Counter

import numpy as np

from cityflow.llm.ranked_search import benchmark_ranking, resolve, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k=10):
    """Score every document for every item."""
    held = [(doc, Counter(terms(text))) for doc, text in docs]
    held = [(doc, c, c.total()) for doc, c in held if c]
    n_docs, n_terms = len(held), sum(n for *_, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, counts, n in held:
            m = 25 + 75 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in terms(text) if t in counts)
            if score > 0:
                scored.append((-score, doc is not None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(map(repr, out))


def test_reading_in_order_of_gain_finds_the_best_and_their_scores():
    rnd = np.random.default_rng(5)
    for n in (1, 9, 700, 3000):
        for k in (1, 10):
            lists, total = [], np.zeros(n, dtype=np.int64)
            for _ in range(12):
                docs = rnd.permutation(n)[:rnd.integers(0, n + 1)]
                gains = -np.sort(-rnd.integers(1, 30, len(docs)) * rnd.integers(1, 50))
                total[docs] += gains
                lists.append((docs, gains))
            found, scores = resolve(lists, n, k)
            assert (total[found] == scores).all()
            kth = max(1, np.sort(total)[-k]) if n >= k else 1
            assert found.tolist() == np.flatnonzero(total >= kth).tolist()


def test_search_equals_scoring_everything(spark):
    rnd = random.Random(3)
    words = ["the", "The", "of", "b2b", "été", "naïve", "日本", "x", "rain", "Rain", "in", "spain"]
    docs = [(i, " ,-\n_"[i % 5].join(rnd.choice(words) for _ in range(rnd.randrange(40)))) for i in range(300)]
    docs += [(5, "same rain"), (5, "same rain"), (None, "same rain"), (400, None), (401, ""), (402, "..."), (403, "rain in spain " * 40_000)]
    items = [(1, "Rain, in spain; rain"), (2, "nowhere"), (3, None), (4, ""), (5, "the"), (5, "the"), (5, "of été 日本"), (None, "same b2b")]
    table = spark.createDataFrame([(*d, "x", 0) for d in docs], "doc_id long, text string, term string, score int").repartition(7)
    got = search(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, got))) == plain(docs, items)


def test_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        docs, items = (spark.read.parquet(f"{data_root}/{folder}/{t}.parquet").select(c, "text").collect()
                       for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
        got = benchmark_ranking(spark, f"{data_root}/{folder}").collect()
        assert sorted(map(repr, map(tuple, got))) == plain(docs, items)


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    for docs, items in ((none, some), (some, none), (none, none)):
        assert search(docs, items, item_id_column="doc_id").collect() == []
