"""Token ids of a corpus as grammar-compressed shards.

Documents are range-partitioned by id, so the shards in order hold all ids in
ascending document order.  A shard is a run of self-contained blocks, one
Parquet row each.  A block's ids are compressed by Re-Pair: frequent pairs of
neighbouring symbols are replaced by new symbols, again and again, until no
pair is frequent.  The block stores the pairs and the expanded length of each
new symbol, so a reader finds and expands any stretch without the rest.

Block columns:

- ``shard``, ``block``: place in the corpus;
- ``docs``, ``sizes``: document ids, and their numbers of token ids;
- ``pairs``: little-endian unsigned 32-bit integers, two for each new symbol;
  new symbol number i is written as ``first_new + i``;
- ``lengths``: little-endian unsigned 32-bit expanded length of each new symbol;
- ``symbols``: the compressed ids, little-endian unsigned 32-bit.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cityflow.llm.pieces import PieceMemory, gather, places, safe_cuts, white_end
from cityflow.llm.words import slices
from cityflow.session import checkpoint_dir, ship_package
from cityflow.sources.tables import table

BATCH_BYTES = 4 << 20
NEW_SYMBOLS = 15_000
LEAST_PAIRS = 24
PAIRS_PER_PASS = 4096
_JOINED = 256


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> "PieceEncoder":
    return PieceEncoder(definition)


class PieceEncoder:
    """The tokenizer, with a memory for the pieces of texts.  Texts for other
    tokenizers than byte-level ones stay whole."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        parts = json.loads(definition)
        self.cuts = (parts.get("pre_tokenizer") or {}).get("type") == "ByteLevel" and not parts.get("normalizer")
        self.vocabulary = self.tokenizer.get_vocab_size()
        #: Tokens that begin with a space, which byte-level vocabularies write as U+0120.
        self.spaced = np.zeros(self.vocabulary, dtype=bool)
        self.spaced[[i for t, i in self.tokenizer.get_vocab().items() if t.startswith("\u0120")]] = True
        self.encode = PieceMemory(self._cut, self._encode_new).encode

    def _cut(self, marks: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
        if self.cuts:
            marks[safe_cuts(data)] = True

    def _encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)]
        return (np.fromiter(itertools.chain.from_iterable(encoded), dtype=np.uint32),
                np.array([len(e) for e in encoded], dtype=np.int64))

    def _encode_new(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        plain = _are_plain(data, begins, ends) if self.cuts else np.zeros(len(begins), dtype=bool)
        lengths = (ends - begins)[plain]
        text = gather(data, begins[plain], lengths).tobytes()
        marks = [0, *np.cumsum(lengths)[_JOINED - 1::_JOINED].tolist(), len(text)]
        ids = self._encode([text[a:b] for a, b in zip(marks, marks[1:])])[0]
        more, more_sizes = self._encode([data[a:b].tobytes() for a, b in zip(begins[~plain].tolist(), ends[~plain].tolist())])
        sizes = np.empty(len(begins), dtype=np.int64)
        sizes[plain] = np.diff(np.append(np.flatnonzero(self.spaced[ids]), len(ids)))
        sizes[~plain] = more_sizes
        return np.concatenate([ids, more]), places(sizes, plain), sizes


def _are_plain(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Pieces of one space and then visible characters to the end.

    They are encoded many at a time: in the ids of the joined text each begins
    with its only token that begins with a space.
    """
    spaces = np.concatenate(([0], np.cumsum(data == 32)))
    return (data[begins] == 32) & (spaces[ends] - spaces[begins] == 1) & (ends - begins > 1) & ~white_end(data, ends - 1)


def _slot(codes: np.ndarray) -> np.ndarray:
    if codes.dtype == np.uint64:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)
    return (codes * np.uint32(0x9E3779B1)) >> np.uint32(12)


def compress_ids(ids: np.ndarray, first_new: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: the symbols, the pairs behind the new ones and their lengths.

    Each pass counts all neighbouring pairs, names the most frequent ones and
    replaces them from left to right, until no pair is frequent or there are
    ``NEW_SYMBOLS`` new symbols.
    """
    symbols = ids.astype(np.uint32)
    pairs, lengths = np.zeros((0, 2), dtype=np.uint32), np.zeros(0, dtype=np.uint32)
    room = NEW_SYMBOLS
    # Two symbols make one code.  Codes of 32 bits sort fastest, but hold small vocabularies only.
    kind, half = (np.uint32, 16) if first_new + room <= 1 << 16 else (np.uint64, 32)
    half, low = kind(half), kind((1 << half) - 1)
    while room and len(symbols) > LEAST_PAIRS:
        codes = symbols[:-1].astype(kind) << half | symbols[1:]
        ordered = np.sort(codes)
        edges = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True])))
        counts = np.diff(edges)
        often = np.flatnonzero(counts >= LEAST_PAIRS)
        often = often[np.argsort(-counts[often], kind="stable")[:min(room, PAIRS_PER_PASS)]]
        if not len(often):
            break
        chosen = np.sort(ordered[edges[often]])
        place = np.full(1 << 20, -1, dtype=np.int64)
        slot = _slot(chosen)
        place[slot] = np.arange(len(chosen))
        chosen = chosen[place[slot] == np.arange(len(chosen))]  # one pair a slot; others wait for the next pass
        place[_slot(chosen)] = np.arange(len(chosen))
        number = place[_slot(codes)]
        hit = np.flatnonzero(number >= 0)
        hit = hit[chosen[number[hit]] == codes[hit]]
        # In a run of overlapping hits, every other one is replaced.
        new_run = np.concatenate(([True], np.diff(hit) != 1))
        start = np.flatnonzero(new_run)[np.cumsum(new_run) - 1]
        hit = hit[(np.arange(len(hit)) - start) % 2 == 0]
        symbols = symbols.copy()
        symbols[hit] = first_new + len(pairs) + number[hit]
        stays = np.ones(len(symbols), dtype=bool)
        stays[hit + 1] = False
        symbols = symbols[stays]
        made = np.stack([chosen >> half, chosen & low], axis=1).astype(np.uint32)
        size = np.concatenate([np.ones(first_new, dtype=np.uint32), lengths])
        lengths = np.concatenate([lengths, size[made].sum(axis=1, dtype=np.uint32)])
        pairs = np.concatenate([pairs, made])
        room -= len(chosen)
    return symbols, pairs, lengths


def expand_ids(symbols: np.ndarray, pairs: np.ndarray, lengths: np.ndarray, first_new: int,
               start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` up to ``stop``; only symbols that reach into
    that stretch are expanded."""
    def sizes(s: np.ndarray) -> np.ndarray:
        if not len(lengths):
            return np.ones(len(s), dtype=np.int64)
        return np.where(s >= first_new, lengths[np.maximum(s.astype(np.int64) - first_new, 0)], 1).astype(np.int64)

    ends = np.cumsum(sizes(symbols))
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    lo, hi = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop)
    out = symbols[lo:hi + 1]
    skipped = int(ends[lo - 1]) if lo else 0
    while len(new := np.flatnonzero(out >= first_new)):
        wide = np.ones(len(out), dtype=np.int64)
        wide[new] = 2
        at = np.cumsum(wide) - wide
        longer = np.empty(len(out) + len(new), dtype=np.uint32)
        longer[at] = out
        halves = pairs[out[new].astype(np.int64) - first_new]
        longer[at[new]], longer[at[new] + 1] = halves[:, 0], halves[:, 1]
        out = longer
    return out[start - skipped:stop - skipped]


def _encode(definition: str, end_id: int):
    def run(batches):
        encoder, block = _encoder(definition), 0
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                ids, sizes = encoder.encode(part.column("text"))
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                symbols, pairs, lengths = compress_ids(ids, encoder.vocabulary)
                bounds = pa.array([0, len(part)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("shard").slice(0, 1), pa.array([block], pa.int64()),
                     pa.ListArray.from_arrays(bounds, part.column("doc")),
                     pa.ListArray.from_arrays(bounds, pa.array(sizes + 1, pa.int64())),
                     pa.array([encoder.vocabulary], pa.int64()),
                     *(pa.array([x.astype("<u4").tobytes()], pa.binary()) for x in (pairs, lengths, symbols))],
                    names=["shard", "block", "docs", "sizes", "first_new", "pairs", "lengths", "symbols"])
                block += 1
    return run


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id",
                       text_column: str = "text") -> None:
    """Encode every text, append ``end_id`` to it and write the shards.

    Null and empty texts are the end id alone.  Repeated rows are all written;
    rows with a null id come first.  An empty table writes no blocks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    rows = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    order = [F.col("doc").asc_nulls_first(), F.xxhash64("text")]
    shards = rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(
        *order).withColumn("shard", F.spark_partition_id().cast("long"))
    shards.mapInArrow(_encode(definition, end_id), f"shard long, block long, docs array<{kind}>, sizes array<long>, "
                      "first_new long, pairs binary, lengths binary, symbols binary").write.parquet(path)


def _decode(batches):
    for batch in batches:
        for row in range(len(batch)):
            part = batch.slice(row, 1)
            pairs, lengths, symbols = (np.frombuffer(part.column(c)[0].as_py(), dtype="<u4") for c in ("pairs", "lengths", "symbols"))
            ids = expand_ids(symbols, pairs.reshape(-1, 2), lengths, part.column("first_new")[0].as_py()).astype("<u4")
            docs, sizes = part.column("docs").flatten(), part.column("sizes").flatten().to_numpy()
            ends = np.cumsum(sizes)
            data = pa.Array.from_buffers(pa.large_binary(), len(docs), [None, pa.py_buffer(4 * np.concatenate(([0], ends)).astype(np.int64)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [docs, pa.array(np.full(len(docs), part.column("base")[0].as_py()) + ends - sizes), pa.array(sizes),
                 pa.array([zlib.crc32(x.as_buffer()) for x in data], pa.int64()), data.cast(pa.binary())],
                names=["doc", "start", "n_tokens", "crc32", "ids"])


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ``ids`` (little-endian unsigned 32-bit), their number
    and checksum, and ``start``, the number of ids of all documents before."""
    ship_package(spark)
    blocks = spark.read.parquet(path)
    held = blocks.select("shard", "block", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard: no more rows than the write had partitions.
    above = held.groupBy("shard").agg(F.sum("n").alias("n")).select("shard", F.coalesce(F.sum("n").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("above"))
    base = held.withColumn("before", F.coalesce(F.sum("n").over(within), F.lit(0))).join(above, "shard").select(
        "shard", "block", (F.col("above") + F.col("before")).alias("base"))
    kind = blocks.schema["docs"].dataType.elementType.simpleString()
    return blocks.join(base, ["shard", "block"]).mapInArrow(
        _decode, f"doc {kind}, start long, n_tokens long, crc32 long, ids binary")


def encode_documents(docs: DataFrame) -> DataFrame:
    """Write the documents' token ids as shards in the shared checkpoint
    folder, and read each document back from them."""
    spark = docs.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-shards-{uuid.uuid4().hex}"
    write_token_shards(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return read_token_shards(spark, path).select(
        F.col("doc").alias("doc_id"), "start", "n_tokens", F.col("crc32").alias("ids_crc32"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the ``documents`` table: place, number and checksum."""
    return encode_documents(table(spark, folder, "documents"))
