"""Document and web-page jobs over the ``documents`` and ``pages`` tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.operators import text, web
from cityflow.session import cut_lineage
from cityflow.sources.tables import table

SEARCH_QUERIES = [(1, "the of"), (2, "que la"), (3, "der die it")]


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "documents")


def tokenize_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.tokenize(_docs(spark, base_dir))


def build_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.build_index(_docs(spark, base_dir))


def search_documents(spark: SparkSession, base_dir: str,
                     queries: list[tuple[int, str]] = SEARCH_QUERIES) -> DataFrame:
    """The best documents of each query.  The postings of the query words are
    written once, as ranking reads them three times."""
    words = sorted({w for _, query in queries for w in re.findall(text.TOKEN_PATTERN, query.lower())})
    index = cut_lineage(text.build_index(_docs(spark, base_dir), terms=words))
    return text.search(index, text.query_table(spark, queries))


def match_all_terms(spark: SparkSession, base_dir: str, words=("the", "and", "that")) -> DataFrame:
    return text.match_all_terms(_docs(spark, base_dir), words)


def word_ngrams(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    return text.word_ngrams(_docs(spark, base_dir), n)


def char_ngrams(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    return text.char_ngrams(_docs(spark, base_dir), n)


def classify_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on documents with a language and ``doc_id % 5 != 0``; score the rest."""
    docs = _docs(spark, base_dir)
    train = docs.where(F.col("lang").isNotNull() & (F.col("doc_id") % 5 != 0))
    scored = docs.where(F.col("doc_id") % 5 == 0)
    return text.classify_language(train, scored)


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "pages")


def strip_head(spark: SparkSession, base_dir: str) -> DataFrame:
    return web.strip_head(_pages(spark, base_dir))


def link_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    return web.link_graph(_pages(spark, base_dir))


def expand_neighbours(spark: SparkSession, base_dir: str, words=("the", "and")) -> DataFrame:
    pages = _pages(spark, base_dir)
    return web.expand_neighbours(web.seed_pages(pages, words), web.page_edges(pages))


def page_hits(spark: SparkSession, base_dir: str, words=("the", "and")) -> DataFrame:
    pages = _pages(spark, base_dir)
    edges = web.page_edges(pages)
    nodes = web.expand_neighbours(web.seed_pages(pages, words), edges)
    return web.hits(nodes, edges)
