"""Words of many texts at once, as NumPy arrays over one Arrow buffer.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Tasks receive Arrow batches of whole
texts; every function here works on all texts of a batch together, so the
cost per word is a few array operations and no Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 8 << 20

#: The same words as a regular expression for Spark.
WORD = r"[^\x20\x09-\x0D]+"

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Random odd weights: the same in every process, so hashes agree across tasks.
_WEIGHTS = np.random.default_rng(20250611).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_STEP = 1 << 17


class Words(NamedTuple):
    """``data[starts[w]:ends[w]]`` is word w; text i has words ``first[i]`` up
    to ``first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def free_name(columns: list[str], name: str) -> str:
    """The name, with as many underscores as no column has it."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batch: pa.RecordBatch, column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text (or list
    elements) each; a longer one stands alone."""
    length = pc.list_value_length if pa.types.is_list(batch.column(column).type) else pc.binary_length
    sizes = pc.fill_null(length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes)
    start = 0
    while start < len(batch):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (null: none) and where each begins and ends."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(column: pa.Array) -> Words:
    data, offsets = text_buffer(column)
    return words_of(data, offsets)


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = ~IS_SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any bits of the result are usable."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: int, n: int, kept: dict = {}) -> np.ndarray:
    if base not in kept or len(kept[base]) < n:
        kept[base] = np.full(max(n, _STEP + 1), base, dtype=np.uint64)
        kept[base][0] = 1
        np.multiply.accumulate(kept[base], out=kept[base])
    return kept[base]


def word_hashes(words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes, with A-Z as a-z if asked."""
    weights = _WEIGHTS.copy()
    if fold_case:
        weights[65:91] = weights[97:123]
    weights[IS_SPACE] = 0
    return _hashes(words.data, words.starts, words.ends, weights)


def piece_hashes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch between two bounds, white space included."""
    return _hashes(data, bounds[:-1], bounds[1:], _WEIGHTS)


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), dtype=np.uint64)
    lo = 0
    while lo < len(out):
        begin = starts[lo]
        hi = max(lo + 1, int(np.searchsorted(ends, begin + _STEP, side="right")))
        end = ends[hi - 1]
        terms = weights[data[begin:end]]
        terms *= _powers(_BASE, end - begin)[:end - begin]
        at = starts[lo:hi] - begin
        out[lo:hi] = np.add.reduceat(terms, at) * _powers(_BASE_INVERSE, end - begin)[at]
        lo = hi
    return mix(out)


def sequence_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k values from each position on, for all but the last k - 1."""
    n = max(0, len(hashes) - k + 1)
    out = np.zeros(n, dtype=np.uint64)
    for j in range(k):
        out += hashes[j:j + n] * np.uint64(2 * 0x2545F4914F6CDD1D * (j + 1) + 1 & 2**64 - 1)
    return mix(out)


def shingle_sets(words: Words, k: int, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's k-word shingles, ascending within the
    text, and where each text's run begins.

    A text of fewer than k words has one shingle, its whole word sequence; a
    text without words has none.
    """
    hashes = word_hashes(words, fold_case)
    all_shingles = sequence_hashes(hashes, k)
    runs = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= k:
            run = np.sort(all_shingles[a:b - k + 1])
            keep = np.empty(len(run), dtype=bool)
            keep[0] = True
            np.not_equal(run[1:], run[:-1], out=keep[1:])
            runs.append(run[keep])
        elif b > a:
            runs.append(sequence_hashes(hashes[a:b], b - a) ^ np.uint64(b - a))
        else:
            runs.append(hashes[:0])
    first = np.zeros(len(runs) + 1, dtype=np.int64)
    np.cumsum([len(r) for r in runs], out=first[1:])
    return (np.concatenate(runs) if runs else hashes[:0]), first


def span_union(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Mask of the n positions that some span covers."""
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.subtract.at(change, ends, 1)
    return np.cumsum(change[:n]) > 0


def packed_words(words: Words, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words, one space after each, and where each of them begins."""
    sizes = words.ends - words.starts
    kept = sizes[keep]
    begins = np.zeros(len(kept) + 1, dtype=np.int64)
    np.cumsum(kept + 1, out=begins[1:])
    out = np.full(begins[-1], 32, dtype=np.uint8)
    letters = np.ones(begins[-1], dtype=bool)
    letters[begins[1:] - 1] = False
    out[letters] = words.data[~IS_SPACE[words.data]][np.repeat(keep, sizes)]
    return out, begins


def joined_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words joined by one space."""
    data, begins = packed_words(words, keep)
    before = np.concatenate(([0], np.cumsum(keep)))[words.first]
    bounds = begins[before]
    stays = np.ones(len(data), dtype=bool)
    filled = np.diff(before) > 0
    stays[bounds[1:][filled] - 1] = False
    offsets = bounds - np.concatenate(([0], np.cumsum(filled)))
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(data[stays].tobytes())]
                                 ).cast(pa.string())
