"""Byte-pair encoding and decoding with a compiled lexicon of frequent words.

All documents are counted once.  The most frequent words are compiled into a
minimal acyclic transducer: words with a common ending share its states, and
the numbers along a word's path add up to its place in a table of token ids.
The file goes to every executor, whose tasks map it into memory and share its
pages.  A word outside the lexicon is merged pair by pair, lowest rank first,
so every text gets the ids that the ``tokenizers`` library gives it.

The tokenizer must be a byte-level one without a normaliser.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
import os
import re
import sys
import tempfile
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from cityflow.llm.pieces import PieceMemory, gather, piece_bounds, places, safe_cuts
from cityflow.llm.words import piece_hashes, slices, text_buffer
from cityflow.session import cut_lineage, ship_package
from cityflow.sources.tables import table

LEXICON_WORDS = 1 << 16
BATCH_BYTES = 4 << 20
#: Longer words are merged one at a time.
SHORT = 64
NEVER = np.iinfo(np.int64).max

#: How byte-level tokenizers split a text into words.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class Codec(NamedTuple):
    """Arrays of one file.  ``pairs`` are ascending codes of two ids, with the
    rank of their merge and the id it makes.  ``edges`` are ascending codes of
    state and byte, with the next state and the number to add.  Token i is
    ``token_bytes[token_bounds[i]:token_bounds[i + 1]]``, and word w of the
    lexicon has the ids ``word_ids[word_bounds[w]:word_bounds[w + 1]]``."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    made: np.ndarray
    token_bytes: np.ndarray
    token_bounds: np.ndarray
    edges: np.ndarray
    targets: np.ndarray
    adds: np.ndarray
    final: np.ndarray
    word_ids: np.ndarray
    word_bounds: np.ndarray


def save_codec(codec: Codec, path: str) -> None:
    sizes = [len(part) for part in codec]
    np.save(path, np.concatenate([np.array(sizes, dtype=np.int64), *codec]).astype(np.int64))


@functools.lru_cache(maxsize=2)
def load_codec(path: str) -> Codec:
    """Map the file into memory; nothing is read before it is used."""
    data = np.load(path, mmap_mode="r")
    n = len(Codec._fields)
    ends = n + np.cumsum(data[:n])
    return Codec(*(np.asarray(data[end - size:end]) for size, end in zip(data[:n], ends)))


def _bounds(sizes) -> np.ndarray:
    out = np.zeros(len(sizes) + 1, dtype=np.int64)
    np.cumsum(sizes, out=out[1:])
    return out


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one visible character:
    visible Latin-1 characters as they are, the others from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(visible)]
    letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}
    assert set(letters) == set(pre_tokenizers.ByteLevel.alphabet())
    return letters


def read_merges(definition: str) -> Codec:
    """The merges and tokens of a tokenizer file, with an empty lexicon."""
    parts = json.loads(definition)
    if (parts["model"]["type"], (parts["pre_tokenizer"] or {}).get("type"), parts["normalizer"]) != ("BPE", "ByteLevel", None):
        raise ValueError("not a byte-level tokenizer without a normaliser")
    letters, ids = _byte_letters(), parts["model"]["vocab"]
    tokens = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
    tokens |= {t["id"]: t["content"].encode() for t in parts["added_tokens"]}
    merges = [m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"]]
    pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], dtype=np.int64)
    order = np.argsort(pairs)
    held = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    none = np.zeros(0, dtype=np.int64)
    return Codec(np.array([ids[c] for c in sorted(letters, key=letters.get)], dtype=np.int64), pairs[order], order,
                 np.array([ids[a + b] for a, b in merges], dtype=np.int64)[order],
                 np.frombuffer(b"".join(held), dtype=np.uint8).astype(np.int64), _bounds([len(t) for t in held]),
                 none, none, none, np.zeros(1, dtype=np.int64), none, np.zeros(1, dtype=np.int64))


def build_transducer(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Edges, targets, numbers and final marks for ascending distinct words.

    The last state is the start.  A state is closed when no later word can
    pass through it; states with equal continuations are then one.
    """
    states: dict[tuple, int] = {}
    open_states: list[tuple[list, bool]] = [([], False)]
    last = b""

    def close(depth: int) -> None:
        while len(open_states) > depth + 1:
            edges, final = open_states.pop()
            state = states.setdefault((tuple(edges), final), len(states))
            open_states[-1][0].append((last[len(open_states) - 1], state))

    for word in words:
        same = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(same)
        open_states += [([], False) for _ in word[same:]]
        open_states[-1] = (open_states[-1][0], True)
        last = word
    close(0)
    # The start counts as a state of its own even if another one equals it.
    closed = [*states, (tuple(open_states[0][0]), open_states[0][1])]
    below, rows = [], []
    for number, (edges, final) in enumerate(closed):
        total = int(final)
        for byte, target in edges:
            rows.append((number << 8 | byte, target, total))
            total += below[target]
        below.append(total)
    table_ = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)
    return table_[:, 0], table_[:, 1], table_[:, 2], np.array([final for _, final in closed], dtype=np.int64)


def find_words(codec: Codec, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The lexicon's number of each word, -1 if it isn't there.  All words
    take their next step together."""
    n = len(bounds) - 1
    number, state = np.zeros(n, dtype=np.int64), np.full(n, len(codec.final) - 1)
    alive, step = np.arange(n), 0
    while len(alive):
        ended = bounds[alive] + step == bounds[alive + 1]
        stop = alive[ended]
        number[stop[codec.final[state[stop]] == 0]] = -1
        alive = alive[~ended]
        code = state[alive] << 8 | data[bounds[alive] + step]
        at = np.searchsorted(codec.edges, code)
        known = np.append(codec.edges, -1)[at] == code
        number[alive[~known]] = -1
        alive, at = alive[known], at[known]
        state[alive] = codec.targets[at]
        number[alive] += codec.adds[at]
        step += 1
    return number


def merge_words(codec: Codec, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each word by merging, and where each word's ids begin."""
    sizes = np.diff(bounds)
    symbols, word = codec.byte_ids[data], np.repeat(np.arange(len(sizes)), sizes)
    short = sizes[word] <= SHORT
    done = [(np.full(len(ids), w), ids) for w in np.flatnonzero(sizes > SHORT)
            for ids in [merge_long(codec, symbols[bounds[w]:bounds[w + 1]])]]
    symbols, word = symbols[short], word[short]
    while len(symbols):
        code = np.append(symbols[:-1] << 32 | symbols[1:], -1)
        at = np.minimum(np.searchsorted(codec.pairs, code), len(codec.pairs) - 1)
        rank = np.where((codec.pairs[at] == code) & (word == np.append(word[1:], -1)), codec.ranks[at], NEVER)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
        over = best == NEVER
        done.append((word[over], symbols[over]))
        hit = np.flatnonzero((rank == best) & ~over)
        # Of overlapping equal pairs, every other one is merged.
        new_run = np.diff(hit, prepend=-2) != 1
        start = hit[new_run][np.cumsum(new_run) - 1]
        hit = hit[(hit - start) % 2 == 0]
        symbols[hit] = codec.made[at[hit]]
        stays = ~over
        stays[hit + 1] = False
        symbols, word = symbols[stays], word[stays]
    word, symbols = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, dtype=np.int64),) * 2
    return symbols[np.argsort(word, kind="stable")], _bounds(np.bincount(word, minlength=len(sizes)))


@functools.lru_cache(maxsize=1)
def _merge_table(pairs: bytes, ranks: bytes, made: bytes) -> dict[int, tuple[int, int]]:
    codes, *merges = (np.frombuffer(x, dtype=np.int64).tolist() for x in (pairs, ranks, made))
    return dict(zip(codes, zip(*merges)))


def merge_long(codec: Codec, symbols: np.ndarray) -> np.ndarray:
    """Ids of one word; the work grows with its length, not with the square."""
    merges = _merge_table(codec.pairs.tobytes(), codec.ranks.tobytes(), codec.made.tobytes())
    ids = symbols.tolist()
    n = len(ids)
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    waiting = [(merges[p][0], i, p) for i, p in enumerate(a << 32 | b for a, b in itertools.pairwise(ids)) if p in merges]
    heapq.heapify(waiting)
    while waiting:
        _, i, pair = heapq.heappop(waiting)
        j = right[i]
        if ids[i] < 0 or j == n or ids[i] << 32 | ids[j] != pair:
            continue
        ids[i], ids[j], right[i] = merges[pair][1], -1, right[j]
        if right[i] < n:
            left[right[i]] = i
        for a, b in ((left[i], i), (i, right[i])):
            if a >= 0 and b < n and (pair := ids[a] << 32 | ids[b]) in merges:
                heapq.heappush(waiting, (merges[pair][0], a, pair))
    return np.array([i for i in ids if i >= 0], dtype=np.int64)


class Splitter:
    """Cuts texts into the words that are merged on their own.

    ``regex`` and the tokenizer may follow different editions of Unicode, so a
    text with characters that Python doesn't know yet is cut by the tokenizer
    itself.
    """

    def __init__(self, definition: str):
        self.cut = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        self.unknown = re.compile(_unassigned())

    def words(self, text: str) -> list[str]:
        if text.isascii() or not self.unknown.search(text):
            return SPLIT.findall(text)
        return [text[a:b] for _, (a, b) in self.cut(text)]


def _unassigned() -> str:
    """A character class of all code points without a category."""
    new = np.array([unicodedata.category(chr(c)) == "Cn" for c in range(sys.maxunicode + 1)])
    edges = np.flatnonzero(np.diff(new, prepend=False, append=False)).reshape(-1, 2)
    return "[" + "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in edges.tolist()) + "]"


class Encoder:
    """Encodes texts with a codec.  Added tokens are pieces as a whole, and the
    lexicon holds their ids."""

    def __init__(self, definition: str, codec: Codec):
        self.codec, self.splitter = codec, Splitter(definition)
        added = sorted((t["content"].encode() for t in json.loads(definition)["added_tokens"]), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, added)) if added else b"(?!)")
        self.encode = PieceMemory(self.cut, self.encode_pieces).encode

    def cut(self, marks: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
        marks[safe_cuts(data)] = True
        for found in self.added.finditer(data.tobytes()):
            a, b = found.span()
            if np.searchsorted(offsets, a, side="right") == np.searchsorted(offsets, b):  # within one text
                marks[a:b] = False
                marks[[a, b]] = True

    def encode_pieces(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of pieces from the lexicon, or else by merging their words."""
        lexicon = self.codec.word_bounds
        number = find_words(self.codec, gather(data, begins, ends - begins), _bounds(ends - begins))
        known = number >= 0
        sizes = np.empty(len(begins), dtype=np.int64)
        sizes[known] = np.diff(lexicon)[number[known]]
        found = gather(self.codec.word_ids, lexicon[number[known]], sizes[known])
        pieces = [self.splitter.words(data[a:b].tobytes().decode()) for a, b in zip(begins[~known].tolist(), ends[~known].tolist())]
        words = [w.encode() for piece in pieces for w in piece]
        merged, bounds = merge_words(self.codec, np.frombuffer(b"".join(words), dtype=np.uint8), _bounds([len(w) for w in words]))
        sizes[~known] = np.diff(bounds[_bounds([len(piece) for piece in pieces])])
        return np.concatenate([found, merged]), places(sizes, known), sizes


def add_lexicon(definition: str, words: list[str]) -> Codec:
    """The tokenizer's codec with a lexicon of these words and its added tokens."""
    codec = read_merges(definition)
    own = {t["content"].encode(): [t["id"]] for t in json.loads(definition)["added_tokens"]}
    held = sorted({w.encode() for w in words} | set(own))
    edges, targets, adds, final = build_transducer(held)
    ids, begins, sizes = Encoder(definition, codec).encode_pieces(
        np.frombuffer(b"".join(held), dtype=np.uint8), *(_bounds([len(w) for w in held])[i:len(held) + i] for i in (0, 1)))
    lists = [own.get(w) or ids[a:a + n].tolist() for w, a, n in zip(held, begins, sizes)]
    return codec._replace(edges=edges, targets=targets, adds=adds, final=final,
                          word_ids=np.array([*itertools.chain.from_iterable(lists)], dtype=np.int64),
                          word_bounds=_bounds([len(i) for i in lists]))


@functools.lru_cache(maxsize=1)
def _encoder(definition: str, path: str | None) -> Encoder:
    return Encoder(definition, load_codec(path) if path else read_merges(definition))


def count_words(docs: DataFrame, definition: str, text_column: str = "text") -> DataFrame:
    """``word`` and the number of times ``n`` that it stands in the texts."""
    def run(batches):
        cut = _encoder(definition, None).cut
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                data, offsets = text_buffer(part.column("text"))
                if not len(data):
                    continue
                bounds = piece_bounds(data, offsets, cut)
                _, first, n = np.unique(piece_hashes(data, bounds), return_index=True, return_counts=True)
                words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                              [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])
                yield pa.RecordBatch.from_arrays([words.take(pa.array(first)).cast(pa.string()), pa.array(n, pa.int64())],
                                                 names=["word", "n"])

    ship_package(docs.sparkSession)
    return docs.select(F.col(text_column).alias("text")).mapInArrow(run, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> list[str]:
    """The most frequent words, ``most`` of them or a little fewer.

    Words of about the same frequency are all in or all out.  So each task
    knows by itself which ones to send.
    """
    level = F.floor(8 * F.log2("n"))
    counts = cut_lineage(counts.where("n > 1").withColumn("level", level))
    least, held = None, 0
    for row in sorted(counts.groupBy("level").count().collect(), reverse=True):
        held += row["count"]
        if held > most:
            break
        least = row.level
    return [] if least is None else [r.word for r in counts.where(F.col("level") >= least).select("word").collect()]


def compile_codec(docs: DataFrame, tokenizer_file: str, lexicon_words: int = LEXICON_WORDS, text_column: str = "text") -> str:
    """Compile the tokenizer and the most frequent words of the documents into
    one file for every executor.  Returns its name."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    words = frequent_words(count_words(docs, definition, text_column), lexicon_words)
    handle, path = tempfile.mkstemp(prefix="byte-pairs-", suffix=".npy")
    os.close(handle)
    save_codec(add_lexicon(definition, words), path)
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(docs: DataFrame, codec_name: str, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ``doc_id`` and its token ``ids``.

    Null and empty texts have no ids.  Repeated rows are encoded each, an
    empty table gives an empty result, and other columns are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def run(batches):
        encoder = _encoder(definition, SparkFiles.get(codec_name))
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                ids, sizes = encoder.encode(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(
                    pa.array(_bounds(sizes), pa.int32()), pa.array(ids.astype(np.int32)))], names=["doc_id", "ids"])

    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, codec_name: str) -> DataFrame:
    """Add to each row of ``ids`` the ``text`` they stand for; bytes that
    aren't UTF-8 become U+FFFD.  Null ids give null."""
    def run(batches):
        codec = load_codec(SparkFiles.get(codec_name))
        letters, sizes = codec.token_bytes.astype(np.uint8), np.diff(codec.token_bounds)
        for batch in batches:
            for part in slices(batch, "ids", BATCH_BYTES // 4):
                lists = part.column("ids")
                ids = lists.flatten().to_numpy()
                data, at = gather(letters, codec.token_bounds[ids], sizes[ids]).tobytes(), _bounds(sizes[ids])
                ends = at[_bounds(lists.value_lengths().fill_null(0).to_numpy())].tolist()
                texts = [data[a:b].decode(errors="replace") if ok else None
                         for a, b, ok in zip(ends, ends[1:], lists.is_valid().to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "text"])

    ship_package(encoded.sparkSession)
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


def round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the ``documents`` table and decode it again: the number of ids of
    each document, and digests of its ids and of the decoded text."""
    docs, tokenizer_file = table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    codec = compile_codec(docs, tokenizer_file)
    return decode(encode(docs, codec, tokenizer_file), codec).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"))
