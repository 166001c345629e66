"""Encoding texts piece by piece.

A byte-level tokenizer without normaliser never joins text across certain
places, such as the end of a word.  Texts are cut there, and a task encodes
each distinct piece once and not once per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from cityflow.llm.words import IS_SPACE, piece_hashes, text_buffer

REMEMBERED = 1 << 20

_LETTER = np.array([chr(b).isascii() and chr(b).isalpha() for b in range(256)])
#: All but the apostrophe, which may begin a word's ending.
_MARK = np.array([33 <= b < 127 and not chr(b).isalnum() and b != 39 for b in range(256)])


def white_end(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a character that ends at each place may be white space."""
    last, third = data[at], data[np.maximum(at - 2, 0)]
    return (last <= 32) | (last >= 0x80) & ((data[np.maximum(at - 1, 0)] == 0xC2) | (third >= 0xE1) & (third <= 0xE3))


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Places that no token spans whatever surrounds them.

    These are the places before white space that follows a visible character,
    before a mark that follows a letter, and after a line end that stands
    alone between visible characters.
    """
    before, after = data[:-1], data[1:]
    spaces = np.flatnonzero(IS_SPACE[after]) + 1
    spaces = spaces[~white_end(data, spaces - 1)]
    latin = np.zeros(len(before), dtype=bool)
    latin[1:] = (before[:-1] == 0xC3) & (before[1:] != 0x97) & (before[1:] != 0xB7)
    marks = np.flatnonzero(_MARK[after] & (_LETTER[before] | latin)) + 1
    lines = spaces[data[spaces] == 10] + 1
    lines = lines[lines < len(data)]
    follows = data[lines]
    lines = lines[(follows > 32) & (follows != 0xC2) & ((follows < 0xE1) | (follows > 0xE3))]
    return np.concatenate([spaces, marks, lines])


def gather(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Stretches of ``data`` one after the other."""
    ends = np.cumsum(sizes)
    return data[np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def places(sizes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where stretches begin if those marked ``first`` stand before the others."""
    order = np.argsort(~first, kind="stable")
    begins = np.empty(len(sizes), dtype=np.int64)
    begins[order] = np.cumsum(sizes[order]) - sizes[order]
    return begins


class PieceMemory:
    """Ids of the pieces seen so far, which are told apart by 64-bit hashes.

    ``cut`` marks the places to cut, given the bytes and where texts begin.
    ``encode_new`` gets the bytes, and where new pieces begin and end in them.
    It returns ids, and where each piece's ids begin and how many they are.
    """

    def __init__(self, cut: Callable, encode_new: Callable):
        self.cut, self.encode_new = cut, encode_new
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.begins = self.sizes = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> None:
        ids, starts, sizes = self.encode_new(data, begins, ends)
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.begins = np.concatenate([self.begins, len(self.ids) + starts])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the number of ids of each text."""
        data, offsets = text_buffer(column)
        if not len(data):
            return self.ids[:0], np.zeros(len(column), dtype=np.int64)
        bounds = piece_bounds(data, offsets, self.cut)
        pieces, first, piece = np.unique(piece_hashes(data, bounds), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        new = ~np.isin(pieces, self.known, assume_unique=True)
        if new.any():
            self._learn(pieces[new], data, bounds[first[new]], bounds[first[new] + 1])
        place = np.searchsorted(self.known, pieces)[piece]
        ids = gather(self.ids, self.begins[place], self.sizes[place])
        total = np.concatenate(([0], np.cumsum(self.sizes[place])))
        return ids, np.diff(total[np.searchsorted(bounds, offsets)])


def piece_bounds(data: np.ndarray, offsets: np.ndarray, cut: Callable) -> np.ndarray:
    marks = np.zeros(len(data) + 1, dtype=bool)
    cut(marks, data, offsets)
    marks[offsets] = True
    return np.flatnonzero(marks)
