"""Find benchmark items inside training documents.

The items form a BM25 inverted index.  Every passage of every document is a
query against it, and all items above the threshold are wanted.  Scores are
relative: an item scores 1 against itself.  As in block-max WAND, items lie in
blocks with the largest score each word can add in the block.  A passage's
rare words and the most its common words could add bound what it can reach in
a block; blocks below the threshold are never scored.  For items that pass,
question and answer must both stand in the document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm.words import Words, sequence_hashes, slices, text_buffer, word_hashes, words_of
from cityflow.session import cut_lineage, ship_package
from cityflow.sources.tables import table

#: Longer items are indexed in parts of this many words; passages are twice as long and overlap by half.
PART_WORDS = 64
BLOCK_PARTS = 16
#: Items per index. More items make more indexes, each searched by all documents.
INDEX_ITEMS = 20_000
BATCH_BYTES = 4 << 20
K1, B = 1.2, 0.75

#: Letters and digits in lower case; other ASCII characters separate words.
FOLDED = np.array([ord(chr(i).lower()) if i > 127 or chr(i).isalnum() else 32 for i in range(256)], dtype=np.int64)
FOLDED[128:] = np.arange(128, 256)
FOLDED = FOLDED.astype(np.uint8)


class Index(NamedTuple):
    """Postings of term t are ``bounds[t]:bounds[t + 1]``; those by block are
    ``block_bounds[t]:block_bounds[t + 1]``, for rare terms only.  ``short`` has
    the items of few words by their number of words: ascending hashes of their
    sequences, and their items."""

    terms: np.ndarray
    bounds: np.ndarray
    part: np.ndarray
    gain: np.ndarray
    block_bounds: np.ndarray
    block: np.ndarray
    block_gain: np.ndarray
    common_gain: np.ndarray
    item: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]
    questions: list[tuple[int, np.ndarray]]
    answers: list[tuple[int, np.ndarray]]


def alphanumeric_words(column: pa.Array) -> Words:
    data, offsets = text_buffer(column)
    return words_of(FOLDED[data], offsets)


def split_question(text: str) -> tuple[str, str]:
    """The item up to its last sentence, and the last sentence."""
    body = text.rstrip()
    cut = max(body[:-1].rfind(mark) for mark in (". ", "? ", "! ", ".\n", "?\n", "!\n", "\n")) + 1
    return (body[:cut], body[cut:]) if cut > 0 else (body, body)


def _shingles(text: str, k: int) -> tuple[int, np.ndarray]:
    """The text's shingles and their words: k, or all of a shorter text."""
    hashes = word_hashes(alphanumeric_words(pa.array([text])))
    k = min(k, len(hashes))
    return k, np.unique(sequence_hashes(hashes, k)) if k else hashes


def _overlap(shingles: tuple[int, np.ndarray], hashes: np.ndarray) -> float:
    k, wanted = shingles
    return float(np.isin(wanted, sequence_hashes(hashes, k)).mean()) if k else 1.0


def build_index(texts: list[str], shingle_words: int, least_words: int, least_score: float) -> Index:
    hashes = [word_hashes(alphanumeric_words(pa.array([t]))) for t in texts]
    parts = [(i, h[a:a + PART_WORDS]) for i, h in enumerate(hashes) if len(h) >= least_words for a in range(0, max(1, len(h) - least_words + 1), PART_WORDS)]
    n = len(parts)
    term_of, counts, owner = [], [], []
    for p, (_, h) in enumerate(parts):
        t, c = np.unique(h, return_counts=True)
        term_of.append(t), counts.append(c), owner.append(np.full(len(t), p))
    flat, tf, owner = (np.concatenate(x) if n else np.zeros(0, dtype=np.int64) for x in (term_of, counts, owner))
    terms, term, df = np.unique(flat, return_inverse=True, return_counts=True)
    length = np.array([len(h) for _, h in parts])
    gain = np.log(1 + (n - df[term] + 0.5) / (df[term] + 0.5)) * tf * (K1 + 1) / (
        tf + K1 * (1 - B + B * length[owner] / max(1, length.mean() if n else 1)))
    gain = gain / np.bincount(owner, gain, n)[owner] if n else gain
    order = np.lexsort((owner, term))
    term, owner, gain = term[order], owner[order], gain[order]
    blocks = -(-n // BLOCK_PARTS)
    # An item's most frequent words count as common until they hold half the threshold, so some rare word must always match.
    by_item = np.lexsort((-df[term], owner))
    running = np.cumsum(gain[by_item])
    before = np.concatenate(([0.0], running))[np.searchsorted(owner[by_item], owner[by_item])]
    rare = np.empty(len(term), dtype=bool)
    rare[by_item] = (df[term[by_item]] <= max(2, n // 50)) | (running - before > least_score / 2)
    common = np.bincount(owner[~rare], gain[~rare], n) if n else np.zeros(0)
    common_gain = np.zeros(blocks)
    np.maximum.at(common_gain, np.arange(n) // BLOCK_PARTS, common)
    pair, at = np.unique(term[rare] * max(1, blocks) + owner[rare] // BLOCK_PARTS, return_inverse=True)
    block_gain = np.zeros(len(pair))
    np.maximum.at(block_gain, at, gain[rare])
    short = {}
    for k in sorted({len(h) for h in hashes if 0 < len(h) < least_words}):
        own = sorted((int(sequence_hashes(h, k)[0]), i) for i, h in enumerate(hashes) if len(h) == k)
        short[k] = np.array([h for h, _ in own], dtype=np.uint64), np.array([i for _, i in own])
    pieces = [split_question(t) for t in texts]
    return Index(terms, np.searchsorted(term, np.arange(len(terms) + 1)), owner, gain,
                 np.searchsorted(pair // max(1, blocks), np.arange(len(terms) + 1)), pair % max(1, blocks), block_gain, common_gain,
                 np.array([i for i, _ in parts], dtype=np.int64), short, [_shingles(q, shingle_words) for q, _ in pieces], [_shingles(a, shingle_words) for _, a in pieces])


def _spread(bounds: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the terms its postings: which term, and which posting."""
    size = bounds[term + 1] - bounds[term]
    which = np.repeat(np.arange(len(term)), size)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + bounds[term][which]


def search(index: Index, hashes: np.ndarray, first: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, item and best score of every passage and item at ``least`` or
    above."""
    nothing = np.zeros(0, dtype=np.int64)
    if not len(index.terms) or not len(hashes):
        return nothing, nothing, nothing.astype(float)
    at = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[at] == hashes)
    text = np.searchsorted(first, known, side="right") - 1
    # Half-passages are numbered so that those of one text follow one another and texts leave a gap.
    halves = np.concatenate(([0], np.cumsum(np.diff(first) // PART_WORDS + 2)))
    half = halves[text] + (known - first[text]) // PART_WORDS + 1
    n_terms, n_blocks = len(index.terms), len(index.common_gain)
    # Each word belongs to the passage that its half begins and to the one that it ends.
    pairs = np.unique(np.concatenate([half, half - 1]) * n_terms + np.tile(at[known], 2))
    passage, term = pairs // n_terms, pairs % n_terms
    which, posting = _spread(index.block_bounds, term)
    key, place = np.unique(passage[which] * n_blocks + index.block[posting], return_inverse=True)
    bound = np.bincount(place, index.block_gain[posting], len(key)) + index.common_gain[key % n_blocks]
    open_ = key[bound >= least]
    live = np.isin(passage, open_ // n_blocks)
    passage, term = passage[live], term[live]
    which, posting = _spread(index.bounds, term)
    part = index.part[posting]
    inside = np.isin(passage[which] * n_blocks + part // BLOCK_PARTS, open_)
    n_parts = len(index.item)
    key, place = np.unique(passage[which][inside] * n_parts + part[inside], return_inverse=True)
    score = np.bincount(place, index.gain[posting][inside], len(key))
    key, score = key[score >= least], score[score >= least]
    found = np.searchsorted(halves, key // n_parts, side="right") - 1
    pair, place = np.unique(found * len(index.questions) + index.item[key % n_parts], return_inverse=True)
    best = np.zeros(len(pair))
    np.maximum.at(best, place, score)
    return pair // len(index.questions), pair % len(index.questions), best


def find_short(index: Index, hashes: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
    """Texts and the items of few words that stand in them word for word."""
    found = set()
    for k, (wanted, items) in index.short.items():
        sequences = sequence_hashes(hashes, k)
        at = np.flatnonzero(np.isin(sequences, wanted))
        text = np.searchsorted(first, at, side="right") - 1
        at, text = at[at + k <= first[text + 1]], text[at + k <= first[text + 1]]
        which, item = _spread(np.searchsorted(wanted, np.append(np.unique(wanted), np.uint64(2**64 - 1))), np.searchsorted(np.unique(wanted), sequences[at]))
        found |= set(zip(text[which].tolist(), items[item].tolist()))
    return found


def _scan(index: Index, items: pa.Array, least_score: float, least_overlap: float):
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                words = alphanumeric_words(part.column("text"))
                hashes = word_hashes(words)
                texts, found, scores = search(index, hashes, words.first, least_score)
                rows = []
                for text, item, score in zip(texts.tolist(), found.tolist(), scores.tolist()):
                    own = hashes[words.first[text]:words.first[text + 1]]
                    overlap = _overlap(index.questions[item], own), _overlap(index.answers[item], own)
                    if min(overlap) >= least_overlap:
                        rows.append((text, item, score, *overlap))
                rows += [(text, item, 1.0, 1.0, 1.0) for text, item in sorted(find_short(index, hashes, words.first))]
                if rows:
                    text, item, *figures = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc").take(pa.array(text)), part.column("digest").take(pa.array(text)), items.take(pa.array(item)),
                         *(pa.array(f, pa.float64()) for f in figures)],
                        names=["doc", "digest", "item", "score", "question_overlap", "answer_overlap"])
    return run


def find_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
               item_text_column: str = "text", shingle_words: int = 5, least_score: float = 0.6, least_overlap: float = 0.8,
               least_words: int = 8) -> DataFrame:
    """Every document and benchmark item whose question and answer it holds.

    An overlap is the share of the five-word shingles of the question or
    answer that stand in the document.  Items of fewer than ``least_words``
    words must stand there word for word.  Items without a word, and null ones,
    are in no document.  Items are indexed ``INDEX_ITEMS`` at a time, so a task never holds more.  Returns
    ``doc``, ``digest`` (hash of the text), ``item``, ``score``,
    ``question_overlap`` and ``answer_overlap``; repeated rows repeat here.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("doc"), F.xxhash64(text_column).alias("digest"), F.col(text_column).alias("text"))
    kinds = rows.schema["doc"].dataType.simpleString(), items.schema[item_column].dataType.simpleString()
    schema = f"doc {kinds[0]}, digest long, item {kinds[1]}, score double, question_overlap double, answer_overlap double"
    wanted = items.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text")).where("text is not null")
    found, held = docs.sparkSession.createDataFrame([], schema), []

    def scanned() -> DataFrame:
        index = build_index([r.text for r in held], shingle_words, least_words, least_score)
        numbers = pa.array([r.item for r in held], pa.string() if kinds[1] == "string" else pa.int64() if kinds[1] == "bigint" else pa.int32())
        return rows.mapInArrow(_scan(index, numbers, least_score, least_overlap), schema)

    for row in wanted.toLocalIterator():
        held.append(row)
        if len(held) == INDEX_ITEMS:
            found, held = found.unionByName(scanned()), []
    return found.unionByName(scanned()) if held else found


def drop_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = cut_lineage(find_leaks(docs, items, id_column, text_column, **options).select(
        F.col("doc").alias("leak_doc"), F.col("digest").alias("leak_digest")).distinct())
    return docs.join(leaks, (F.xxhash64(docs[text_column]) == leaks["leak_digest"]) & docs[id_column].eqNullSafe(leaks["leak_doc"]), "left_anti")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the ``documents`` table that hold an item of the
    ``benchmark`` table, and which."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark")).select(
        F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "score", "question_overlap", "answer_overlap")
