import os

from cityflow.llm.quality_model import document_quality, fit, score


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = document_quality(spark, folder).collect()
    held = [(r.predicted, labels[r.doc_id], r.score) for r in rows if r.held_out and r.doc_id in labels]
    assert len(rows) == 10_000 and len(held) > 500
    good = [p == y for p, y, _ in held if y == 1]
    bad = [p == y for p, y, _ in held if y == 0]
    assert sum(good) / len(good) > 0.95 and sum(bad) / len(bad) > 0.85
    assert abs(sum(s for *_, s in held) / len(held) - sum(y for _, y, _ in held) / len(held)) < 0.05


def test_odd_texts_and_no_labels(spark):
    # Made-up junk and prose.
    rows = [("BUY!! NOW!! " * 9, 0), ("a calm line of words. " * 9, 1), ("", 0), (None, 1), ("x", None)] * 8
    labelled = spark.createDataFrame(rows, "text string, label int")
    model = fit(labelled)
    got = score(labelled, model).collect()
    assert len(got) == 40 and all(0 <= r.quality_score <= 1 for r in got)
    assert {r.quality_score for r in score(labelled, fit(labelled.limit(0))).collect()} == {0.5}
    assert score(labelled.limit(0), model).count() == 0
