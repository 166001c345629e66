"""Quality rules on repetition inside a text, from a suffix array of its words.

All texts of a batch are sorted together by prefix doubling; the text's own
number leads every rank, so no suffix matches one of another text.  Suffixes
whose first eight words stand only once drop out early, which leaves little to
sort in ordinary prose.  Common prefixes of neighbouring suffixes then give
the longest repeat that starts at each word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm.words import IS_SPACE, Words, packed_words, slices, span_union, text_buffer, words_of
from cityflow.session import ship_package
from cityflow.sources.tables import table

BATCH_BYTES = 4 << 20
#: Repeats shorter than this many words don't count; a power of two.
LEAST_REPEAT = 8
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def word_numbers(words: Words) -> np.ndarray:
    """Equal numbers for equal words, exactly."""
    data, begins = packed_words(words, np.ones(len(words.starts), dtype=bool))
    return pa.Array.from_buffers(pa.large_binary(), len(words.starts), [None, pa.py_buffer(begins), pa.py_buffer(data)]
                                 ).dictionary_encode().indices.to_numpy().astype(np.int64)


def longest_repeats(numbers: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest word sequence that starts
    there and also elsewhere in its text; 0 below ``LEAST_REPEAT``."""
    n = len(numbers)
    out = np.zeros(n, dtype=np.int64)
    if not n:
        return out
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    text_end = first[text + 1]
    rank = text * (numbers.max() + 1) + numbers
    length = 1
    while length < LEAST_REPEAT:
        _, rank = np.unique(rank, return_inverse=True)
        follows = np.zeros(n, dtype=np.int64)
        within = np.arange(n - length)[text_end[:n - length] > np.arange(length, n)]
        follows[within] = rank[within + length] + 1
        rank = rank * (n + 1) + follows
        length *= 2
    _, group, size = np.unique(rank, return_inverse=True, return_counts=True)
    rank = (np.cumsum(size) - size)[group]
    open_ = np.flatnonzero(size[group] > 1)
    whole = text_end[open_] - open_ >= length
    open_ = open_[whole]
    # Ranks are places in the suffix array. Each pass doubles the length that orders the open groups.
    levels, suffixes = [], open_
    while len(open_):
        levels.append((length, np.append(rank, -1)))
        follows = np.where(open_ + length < text_end[open_], rank[np.minimum(open_ + length, n - 1)] + 1, 0)
        order = np.lexsort((follows, rank[open_]))
        open_, follows = open_[order], follows[order]
        old = rank[open_]
        new_old = np.ones(len(open_), dtype=bool)
        new_old[1:] = old[1:] != old[:-1]
        new = new_old.copy()
        new[1:] |= follows[1:] != follows[:-1]
        at = np.arange(len(open_))
        start_old, start = np.flatnonzero(new_old)[np.cumsum(new_old) - 1], np.flatnonzero(new)[np.cumsum(new) - 1]
        rank = rank.copy()
        rank[open_] = old + start - start_old
        alone = new & np.append(new[1:], True)
        open_ = open_[~alone[at]]
        length *= 2
    if not levels:
        return out
    array = suffixes[np.argsort(rank[suffixes], kind="stable")]
    a, b = array[:-1], array[1:]
    common = np.zeros(len(a), dtype=np.int64)
    for length, ranks in reversed(levels):
        equal = ranks[np.minimum(a + common, n)] == ranks[np.minimum(b + common, n)]
        common[equal] += length
    # Below the shortest level, compare word by word.
    live = np.flatnonzero(common)
    for _ in range(LEAST_REPEAT - 1):
        x, y = a[live] + common[live], b[live] + common[live]
        ok = np.maximum(x, y) < text_end[a[live]]
        live, x, y = live[ok], x[ok], y[ok]
        live = live[numbers[x] == numbers[y]]
        common[live] += 1
    np.maximum.at(out, a, common)
    np.maximum.at(out, b, common)
    return out


def _totals(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(mask)))[bounds])


def repeated_lines(column: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of it."""
    closed = pc.binary_join_element_wise(pc.fill_null(column, "").cast(pa.string()), "", "\n")
    data, offsets = text_buffer(closed)
    bounds = np.concatenate(([0], np.flatnonzero(data == 10) + 1)).astype(np.int64)
    line = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]
                                 ).dictionary_encode().indices.to_numpy().astype(np.int64)
    text = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    again = np.ones(len(line), dtype=bool)
    again[np.unique(text * (len(line) + 1) + line, return_index=True)[1]] = False
    again &= _totals(~IS_SPACE[data], bounds) > 0
    return np.bincount(text[again], minlength=len(column))


def _measure(batches):
    for batch in batches:
        for part in slices(batch, "text", BATCH_BYTES):
            column = part.column("text")
            data, offsets = text_buffer(column)
            words = words_of(data, offsets)
            inside = ~IS_SPACE[data]
            repeat = longest_repeats(word_numbers(words), words.first)
            at = np.flatnonzero(repeat)
            covered = span_union(at, at + repeat[at], len(repeat))
            longest = np.zeros(len(part), dtype=np.int64)
            np.maximum.at(longest, np.searchsorted(words.first, at, side="right") - 1, repeat[at])
            measures = (np.diff(words.first), _totals(inside & (data & 0xC0 != 0x80), offsets), _totals(IS_SYMBOL[data], offsets),
                        repeated_lines(column), _totals(covered, words.first), longest)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc"), *(pa.array(m, pa.int64()) for m in measures)],
                names=["doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"])


def repetition_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = 20,
                     most_repeated_percent: int = 30, longest_repeat: int = 200) -> DataFrame:
    """Measure every text and judge it by its repetition.

    ``n_repeat_words`` are the words covered by sequences of eight words or
    more that stand at least twice in the text, and ``longest_repeat`` is the
    longest such sequence.  ``base_failed`` marks texts with too few words or
    too large a covered share.  ``kept`` also asks that no single repeat be
    longer than the limit.  Null and empty texts have no words and fail.
    Repeated rows are all returned.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    measured = rows.mapInArrow(_measure, f"doc {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                         "n_repeat_words long, longest_repeat long")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("longest_repeat") <= longest_repeat))


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict for the ``documents`` table."""
    return repetition_rules(table(spark, folder, "documents")).withColumnRenamed("doc", "doc_id")
