import random

import pytest

from cityflow.llm.near_duplicates import near_duplicates


def shingles(text, k):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        w = w.replace(c, " ")
    w = [x for x in w.split(" ") if x]
    return {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} or ({tuple(w)} if w else set())


def brute_force(rows, k, percent):
    """Components over all pairs, by the definition."""
    sets = [shingles(t, k) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    return sorted((r[0], len(s), least[g], r[0] == least[g]) for r, s, g in zip(rows, sets, group))


def family(seed, n, length, edits):
    """Made-up texts: edited copies of one another."""
    rnd = random.Random(seed)
    base = [f"w{rnd.randrange(5000)}" for _ in range(length)]
    out = []
    for _ in range(n):
        copy = list(base)
        for _ in range(rnd.randrange(edits + 1)):
            copy[rnd.randrange(length)] = f"x{rnd.randrange(5000)}"
        out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("k, percent", [(3, 85), (5, 80)])
def test_components_equal_brute_force(spark, k, percent):
    texts = family(1, 60, 80, 5) + family(2, 12, 300, 20) + family(3, 30, 40, 1)
    texts += ["", None, " \n", "one", "One", "two words", "ünï cöde", "two\twords", "a " * 400, "a " * 300]
    rows = [(i, t) for i, t in enumerate(texts)]
    random.Random(4).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(docs, shingle_words=k, percent=percent)
    got = sorted(tuple(r) for r in got.select("doc", "n_shingles", "component_id", "kept").collect())
    assert got == brute_force(rows, k, percent)


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(5, "a b c d", 1), (5, "a b c d", 1), (None, "a b c d", 2), (None, "only here now", 3), (None, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int")
    got = [tuple(r) for r in near_duplicates(docs).select("doc", "component_id", "kept").collect()]
    assert sorted(got, key=str) == sorted(
        [(5, 5, True), (5, 5, True), (None, 5, False), (None, None, True), (None, None, True)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0
