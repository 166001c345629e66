import pytest

from cityflow.operators import text, web
from cityflow.plans import text_jobs
from oracle import assert_same

CASES = [
    (text_jobs.tokenize_documents, text.TOKENIZE_SQL),
    (text_jobs.build_index, text.BUILD_INDEX_SQL),
    (text_jobs.match_all_terms, text.MATCH_ALL_TERMS_SQL),
    (text_jobs.word_ngrams, text.WORD_NGRAMS_SQL),
    (text_jobs.char_ngrams, text.CHAR_NGRAMS_SQL),
    (text_jobs.search_documents, text.SEARCH_SQL),
    (text_jobs.strip_head, web.STRIP_HEAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, which):
    d = f"{data_root}/{which}"
    assert_same(job(spark, d), d, sql)


def test_language_identification_learns(spark, data_root):
    d = f"{data_root}/sf0.01"
    pred = text_jobs.classify_language(spark, d)
    docs = spark.read.parquet(f"{d}/documents.parquet").select("doc_id", "lang")
    joined = pred.join(docs, "doc_id").where("lang is not null")
    assert joined.where("prediction = lang").count() >= 0.9 * joined.count()
    assert pred.count() == docs.where("doc_id % 5 = 0").count()


def test_links_resolve_relative_references(spark):
    pages = spark.createDataFrame([
        (1, "http://a.example/x/y?q=1#top",
         '<a href="../b">b</a><a href="/c">c</a><a href="">self</a><A HREF="/no">'),
        (2, "http://a.example/b", '<a href="http://a.example/x/y?q=1#top">back</a>'),
        (3, "http://a.example/c", None)], "page_id long, url string, html string")
    got = {(r["page_id"], r["target"]): r["n_in"] for r in web.link_graph(pages).collect()}
    assert got == {(1, "http://a.example/b"): 1, (1, "http://a.example/c"): 1,
                   (1, "http://a.example/x/y?q=1"): 1, (2, "http://a.example/x/y?q=1#top"): 1}
    edges = {(r["src"], r["dst"]) for r in web.page_edges(pages).collect()}
    assert edges == {(1, 2), (1, 3), (2, 1)}
    scores = {r["page_id"]: r for r in web.hits(pages.select("page_id"), web.page_edges(pages)).collect()}
    assert scores[1]["hub"] > scores[3]["hub"]
    assert scores[3]["authority"] > 0


def test_malformed_links_stay_as_written(spark):
    # Made-up pages that link to each other and to no valid URL.
    pages = spark.createDataFrame(
        [(1, "http://a.example/x", '<a href="http://[x">1</a><a href="y">the and</a>'), (2, "http://a.example/y", '<a href="x">2</a>')],
        "page_id long, url string, html string")
    got = {(r.page_id, r.target) for r in web.link_graph(pages).collect()}
    assert got == {(1, "http://[x"), (1, "http://a.example/y"), (2, "http://a.example/x")}
    edges = web.page_edges(pages)
    assert {tuple(r) for r in web.expand_neighbours(web.seed_pages(pages), edges).collect()} == {(1, True), (2, False)}
    assert web.hits(pages, edges).count() == 2
