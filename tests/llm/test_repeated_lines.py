import collections
import random

from cityflow.llm.repeated_lines import drop_repeated_lines

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line):
    return line.strip(" \t\n\v\f\r").translate(FOLD)


def brute_force(rows):
    held = collections.defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        keep = [x for x in lines if len(key(x)) < 20 or len(held[key(x)]) < 3 or doc == max(held[key(x)])]
        out.append((doc, len(lines), len(lines) - len(keep), "\n".join(keep)))
    return sorted(out)


def test_equals_brute_force(spark):
    # Made-up lines, some shared by many texts.
    rnd = random.Random(2)
    shared = ["All rights are reserved here", "  all RIGHTS are reserved here\t", "ÉTÉ comme une ligne commune",
              "été comme une ligne commune", "short line", "exactly twenty chars", "nineteen characters", "", "x" * 3000]
    rows = [(i, "\n".join(rnd.choice(shared) if rnd.random() < .5 else f"an own line with the number {rnd.randrange(900)}"
                          for _ in range(rnd.randrange(12)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (5, rows[5][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in drop_repeated_lines(docs).collect())
    assert got == brute_force(rows)


def test_null_ids_and_empty_table(spark):
    line = "the same line in every text"
    docs = spark.createDataFrame([(None, line, 1), (None, line + "\na", 1), (3, line, 1), (3, line, 1)],
                                 "doc_id long, text string, place int")
    got = [(r.doc, r.kept_text) for r in drop_repeated_lines(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, ""), (None, "a"), (3, line), (3, line)], key=str)
    assert drop_repeated_lines(docs.limit(0)).count() == 0
