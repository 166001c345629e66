import collections
import random
import re

import numpy as np
import pyarrow as pa

from cityflow.llm.repeated_passages import CELLS, frequent_groups, remove_repeated_passages, shared_minimiser_runs
from cityflow.llm.words import split_words


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(rows, window):
    seen = collections.Counter()
    for _, text in rows:
        w = words_of(text)
        seen.update(tuple(w[i:i + window]) for i in range(len(w) - window + 1))
    out = []
    for doc, text in rows:
        w = words_of(text)
        gone = {i + j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(window)}
        out.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=str)


def test_equals_brute_force(spark):
    # Made-up texts with passages copied between and within them.
    rnd = random.Random(5)
    make = lambda n: [f"w{rnd.randrange(40)}é" if rnd.random() < .1 else f"w{rnd.randrange(40)}" for _ in range(n)]
    passages = [make(n) for n in (34, 35, 36, 60, 200)]
    rows = []
    for i in range(120):
        w = make(rnd.randrange(150))
        for _ in range(rnd.randrange(3)):
            at = rnd.randrange(len(w) + 1)
            w[at:at] = rnd.choice(passages)
        rows.append((i, "".join(x + rnd.choice([" ", "\n", "\t ", "\r\n"]) for x in w)))
    rows += [(200, "same " * 90), (201, "same " * 35), (202, "same " * 34), (203, ""), (204, None), (205, " \n "),
             (None, rows[3][1]), (7, rows[7][1]), (206, "x y " * 40), (207, "long" * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for window in (35, 5):
        got = [tuple(r) for r in remove_repeated_passages(docs, window=window, buckets=7).collect()]
        assert sorted(got, key=str) == brute_force(rows, window)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([("a b", 1, "x")], "text string, digest int, doc_id string")
    assert [tuple(r) for r in remove_repeated_passages(docs).collect()] == [("x", 2, 0, "a b")]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_no_minimiser_of_a_common_passage_gathers_its_surroundings(spark):
    # Made-up texts: one passage, shorter than a window, amid different words.
    rnd = random.Random(8)
    other = lambda: " ".join(f"w{rnd.randrange(10**6)}" for _ in range(60))
    passage = " ".join(f"common{i}" for i in range(25))
    texts = [f"{other()} {passage} {other()}" for _ in range(4000)]
    cells, n_words = frequent_groups(spark.createDataFrame([(t,) for t in texts], "text string"), 4)
    assert n_words == 4000 * 145
    frequent, none = np.zeros(CELLS, dtype=bool), np.zeros(CELLS, dtype=bool)
    frequent[cells] = True
    words = split_words(pa.array(texts))
    largest = lambda marked: np.unique(shared_minimiser_runs(words, 35, marked)[2], return_counts=True)[1].max()
    assert largest(none) > 1000
    assert largest(frequent) < 20
