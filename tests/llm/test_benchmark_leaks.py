import random

from cityflow.llm.benchmark_leaks import drop_leaks, find_leaks


def test_planted_items_are_found_and_no_others(spark):
    # Made-up items and documents over one vocabulary with common and rare words.
    rnd = random.Random(8)
    def prose(n):
        return [f"w{int(rnd.paretovariate(.4)) % 3000}" + rnd.choice(["", "", "", ".", ","]) for _ in range(n)]
    items = [(i, " ".join(prose(rnd.choice([9, 20, 40, 64, 65, 150])))) for i in range(300)] + [(900, None), (901, ""), (902, "in none"), (3, None)]
    docs, planted = [], set()
    for d in range(400):
        w = prose(rnd.randrange(600))
        if d % 4 == 0:
            item, text = items[rnd.randrange(300)]
            at = rnd.randrange(len(w) + 1)
            w[at:at] = [text.upper() if d % 8 else text.replace(" ", "\n")]
            planted.add((d, item))
        docs.append((d, " ".join(w)))
    docs += [(1000, None), (1001, ""), (0, docs[0][1])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("doc_id", "item")
    wanted = spark.createDataFrame(items, "item_id long, text string")
    got = find_leaks(frame, wanted, id_column="item").collect()
    assert {(r.doc, r.item) for r in got} == planted and len(got) == len(planted) + 1
    clean = drop_leaks(frame, wanted, id_column="item")
    assert clean.columns == ["item", "text"]
    assert sorted(r.item for r in clean.collect()) == sorted(d for d, _ in docs if d % 4 or d >= 1000)
    assert find_leaks(frame, wanted.limit(0), id_column="item").count() == 0
    assert find_leaks(frame.limit(0), wanted, id_column="item").count() == 0


def test_items_of_few_words_must_stand_word_for_word(spark):
    docs = spark.createDataFrame([(1, "so THE cat, sat down"), (2, "the cat has sat"), (3, "on the"), (4, "cat sat on the mat"), (5, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "The cat sat."), (2, "the cat sat"), (3, "mat"), (4, "?"), (5, None)], "item_id long, text string")
    assert sorted((r.doc, r.item) for r in find_leaks(docs, items).collect()) == [(1, 1), (1, 2), (4, 3)]
    assert [r.doc_id for r in drop_leaks(docs, items).orderBy("doc_id").collect()] == [2, 3, 5]


def test_an_item_is_found_in_a_very_long_text(spark):
    item = "which two rivers meet below the old town wall? the grey one and the green one"
    docs = spark.createDataFrame([(1, "word " * 400_000 + item + " more" * 9), (2, "word " * 400_000)], "doc_id long, text string")
    assert [r.doc for r in find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()] == [1]
