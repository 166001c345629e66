import random
import re

from cityflow.llm.repetition_rules import repetition_rules


def brute_force(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    best = [0] * len(w)
    for i in range(len(w)):
        for j in range(i):
            n = 0
            while i + n < len(w) and w[i + n] == w[j + n]:
                n += 1
            best[i], best[j] = max(best[i], n), max(best[j], n)
    best = [b if b >= 8 else 0 for b in best]
    covered = {i + k for i, b in enumerate(best) for k in range(b)}
    lines, seen, again = text.split("\n"), set(), 0
    for line in lines:
        again += line in seen and bool(re.search(r"[^\x20\x09-\x0D]", line))
        seen.add(line)
    failed = len(w) < 20 or 100 * len(covered) > 30 * len(w)
    longest = max(best, default=0)
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered), longest,
            failed, not failed and longest <= 200)


def test_equals_brute_force(spark):
    # Made-up texts with repeats of many lengths, over few words.
    rnd = random.Random(9)
    texts = [None, "", " \n ", "a " * 300, "a b " * 70, "é# <b> " * 9, "x\ny\nx\n\n\nx", "x\nx", "one two three four five six seven eight " * 2]
    for _ in range(60):
        w = [rnd.choice("abcdé|") for _ in range(rnd.randrange(200))]
        for _ in range(rnd.randrange(4)):
            a, n, at = rnd.randrange(len(w) + 1), rnd.choice([7, 8, 9, 16, 17, 40]), rnd.randrange(len(w) + 1)
            w[at:at] = w[a:a + n]
        texts.append("".join(x + rnd.choice("   \n") for x in w))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    got = {r[0]: tuple(r)[1:] for r in repetition_rules(docs).collect()}
    for i, text in enumerate(texts):
        assert got[i] == brute_force(text), (i, text)
    assert repetition_rules(docs.limit(0)).count() == 0
