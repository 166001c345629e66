"""The best documents for each of many queries, by sequential reads alone.

Documents are indexed in blocks.  A term's postings lie in the order of what
they add to a score, and are read from the top, some from every list at a time.
What a document has shown so far is the least it can score; with the next
unread value of each list in which it hasn't been seen, it is the most.  Reading
goes on until no document that can reach the best ``k`` has an open interval,
so members, ties and scores are all final.  No list is ever searched for a
given document.

Scores are whole numbers: for each of the query's terms, repeats included, its
weight times ``(10**9 * tf) div (1000 * tf + 8 * m)``, where ``m`` grows with the
document's length.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityflow.llm.words import slices, text_buffer, word_hashes, words_of
from cityflow.session import cut_lineage, ship_package
from cityflow.sources.tables import table

BATCH_BYTES = 8 << 20
#: Bits of the filter that keeps terms of no query out of the index.  More
#: query terms than that only let more of the others in.
FILTER_BITS = 1 << 22
#: Query terms that are searched at once.
QUERY_TERMS = 1 << 20
FIRST_READ = 64

#: Letters and digits, A-Z in lower case; other ASCII characters separate terms.
FOLDED = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)] + [*range(128, 256)], dtype=np.uint8)


def terms_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every term, and where each text's terms begin."""
    data, offsets = text_buffer(column)
    words = words_of(FOLDED[data], offsets)
    return word_hashes(words), words.first


def _counts(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of term and text, by term, and how often each occurs."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((text, hashes))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], text[new], np.diff(np.append(np.flatnonzero(new), len(text)))


def query_terms(items: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row per query row and distinct term: ``query`` (a number of the row),
    ``item``, ``term`` and its ``times``."""
    def run(batches):
        for batch in batches:
            terms, row, times = _counts(*terms_of(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("query").take(pa.array(row)), batch.column("item").take(pa.array(row)),
                                              pa.array(terms.view(np.int64)), pa.array(times, pa.int64())],
                                             names=["query", "item", "term", "times"])

    rows = cut_lineage(items.select(F.monotonically_increasing_id().alias("query"), F.col(id_column).alias("item"),
                                    F.col(text_column).alias("text")))
    return cut_lineage(rows.mapInArrow(run, f"query long, item {rows.schema['item'].dataType.simpleString()}, term long, times long"))


def build_index(docs: DataFrame, terms: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Postings of the given terms, one row per block of documents.

    ``docs`` and ``lengths`` (in terms) describe the documents; ``terms``,
    ``rows`` and ``times`` are postings in the order of their terms.
    """
    slots = terms.select(F.pmod("term", F.lit(FILTER_BITS)).alias("slot")).distinct().toArrow()["slot"].to_numpy()
    wanted = np.zeros(FILTER_BITS, dtype=bool)
    wanted[slots] = True
    wanted = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def run(batches):
        keep = np.unpackbits(wanted.value).view(bool)
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                hashes, first = terms_of(part.column("text"))
                held = keep[(hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)]
                found, row, times = _counts(hashes[held], np.concatenate(([0], np.cumsum(held)))[first])
                columns = [part.column("doc"), pa.array(np.diff(first)), pa.array(found.view(np.int64)),
                           pa.array(row, pa.int32()), pa.array(times, pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns],
                                                 names=["docs", "lengths", "terms", "rows", "times"])

    rows = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    return cut_lineage(rows.mapInArrow(run, f"docs array<{rows.schema['doc'].dataType.simpleString()}>, lengths array<long>, "
                                            "terms array<long>, rows array<int>, times array<int>"))


class Query(NamedTuple):
    """``weights`` are those of its distinct ``terms``, times their repeats."""

    number: int
    terms: np.ndarray
    weights: np.ndarray


def resolve(lists: list[tuple[np.ndarray, np.ndarray]], n: int, k: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Documents (below ``n``) that reach the best ``k``, with their final scores.

    Each list has documents and what they gain, largest first.  ``least`` is the
    k-th best score found elsewhere: documents below it are not wanted.
    """
    low, open_ = np.zeros(n, dtype=np.int64), np.ones((len(lists), n), dtype=bool)
    at, size = 0, FIRST_READ
    while True:
        for i, (docs, gains) in enumerate(lists):
            read = docs[at:at + size]
            low[read] += gains[at:at + size]
            open_[i, read] = False
        at, size = at + size, 2 * size
        ahead = np.array([gains[at] if at < len(gains) else 0 for _, gains in lists], dtype=np.int64)
        kth = max(least, 1, int(np.partition(low, n - k)[n - k]) if n >= k else 0)
        going = np.flatnonzero(ahead)
        reach = low + (ahead[going] @ open_[going] if len(going) else 0)
        able = reach >= kth
        if (reach[able] == low[able]).all():
            found = np.flatnonzero(able)
            return found, low[found]


def _queries(terms: pa.Table, n_docs: int) -> list[Query]:
    terms = terms.sort_by("query")
    number, term, times, df = (terms[c].to_numpy() for c in ("query", "term", "times", "df"))
    weights = times * np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], dtype=np.int64)
    first = np.flatnonzero(np.diff(number, prepend=-1))
    return [Query(int(number[a]), term[a:b].view(np.uint64), weights[a:b]) for a, b in zip(first, [*first[1:], len(number)])]


def _ranked(hit: tuple) -> tuple:
    """Largest score first, then ascending ids, null before all others."""
    doc, score = hit
    return -score, doc is not None, doc


def _search(queries: list[Query], k: int, n_docs: int, n_terms: int):
    """Search all blocks of a task; what one block has found shortens the next."""
    def run(batches):
        best: dict[int, list[tuple]] = {query.number: [] for query in queries}
        for batch in batches:
            for block in range(len(batch)):
                docs, *columns = (batch.column(c)[block].values for c in ("docs", "lengths", "terms", "rows", "times"))
                lengths, terms, rows, times = (c.to_numpy().astype(np.int64) for c in columns)
                m = 25 + 75 * lengths * n_docs // n_terms
                gain = 1_000_000_000 * times // (1000 * times + 8 * m[rows])
                order = np.lexsort((-gain, terms.view(np.uint64)))
                terms, rows, gain, ids = terms.view(np.uint64)[order], rows[order], gain[order], docs.to_pylist()
                for query in queries:
                    begins, ends = np.searchsorted(terms, query.terms), np.searchsorted(terms, query.terms, side="right")
                    lists = [(rows[a:b], w * gain[a:b]) for a, b, w in zip(begins, ends, query.weights) if b > a and w]
                    held = best[query.number]
                    found, scores = resolve(lists, len(ids), k, held[-1][1] if len(held) == k else 0)
                    best[query.number] = sorted(held + [(ids[d], s) for d, s in zip(found.tolist(), scores.tolist())], key=_ranked)[:k]
            kind = docs.type
        hits = [(query, doc, score) for query, held in best.items() for doc, score in held]
        if hits:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*hits), (pa.int64(), kind, pa.int64()))],
                                             names=["query", "doc", "score"])
    return run


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
           item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``k`` best documents with a score above 0 for each query row:
    ``item_id``, ``rank``, ``doc_id`` and ``score``, equal scores by id.

    Texts without a term (null, empty) match nothing.  Repeated documents are
    ranked each, repeated query rows are answered each.  Terms are told apart by
    64-bit hashes.  An empty table on either side gives an empty result.
    """
    ship_package(docs.sparkSession)
    asked = query_terms(items, item_id_column, item_text_column)
    index = build_index(docs, asked, id_column, text_column)
    size = index.select(F.explode("lengths").alias("n")).agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    holding = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weighed = cut_lineage(asked.join(holding, "term"))
    parts = max(1, math.ceil(weighed.count() / QUERY_TERMS))
    schema = f"query long, doc {index.schema['docs'].dataType.elementType.simpleString()}, score long"
    found = docs.sparkSession.createDataFrame([], schema)
    for part in range(parts):
        terms = weighed.where(F.pmod(F.hash("query"), F.lit(parts)) == part).toArrow()
        if len(terms):
            found = found.union(index.mapInArrow(_search(_queries(terms, size.docs), k, size.docs, size.terms), schema))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc").asc_nulls_first()))
    return found.withColumn("rank", place).where(F.col("rank") <= k).join(asked.select("query", "item").distinct(), "query").select(
        F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")


def benchmark_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents nearest to each item of the ``benchmark`` table."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
