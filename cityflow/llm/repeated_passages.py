"""Remove passages that repeat, inside a document or across documents.

A window is a fixed number of consecutive words.  Its minimiser is the least
hash among its short word groups, so equal windows have equal minimisers
wherever they stand.  Consecutive windows of one text that share a minimiser
travel together as one packed string to the minimiser's bucket.  There words
become exact numbers, and sorting brings equal windows together.

The volume sent is about three times the words of the corpus, compressed per
bucket.  Copies within one batch are sent once, so a passage in a third of all
documents reaches its bucket once per batch of text and not once per
document.

A first pass over the texts finds frequent word groups.  They rank behind all
others, so a window has a frequent minimiser only if it holds nothing else.
Windows that leave a common passage for different text then go to different
buckets.  The same pass counts the words, which set the number of buckets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm.words import (Words, joined_words, mix, packed_words, sequence_hashes, slices, span_union,
                                split_words, word_hashes, words_of)
from cityflow.session import cut_lineage, ship_package
from cityflow.sources.tables import table

MINIMISER_WORDS = 4
BATCH_BYTES = 16 << 20
#: Word groups are counted by the low bits of their hash, in this many cells.
CELLS = 1 << 20
#: A cell with this share of all word groups is frequent.
FREQUENT = 1 / (1 << 16)
#: Fewer groups of one cell in a partition are not reported.
NOTABLE = 8
#: Words of the corpus per task that counts windows, and buckets per such task.
TASK_WORDS, TASK_BUCKETS = 1 << 21, 4


def _count_groups(size: int):
    """How often the word groups of each cell occur in a partition.

    Cells below half the frequent share of their partition are left out, which
    bounds the rows: a frequent cell keeps over half its share in the sum.  So
    are cells with fewer than ``NOTABLE`` groups, which fill no bucket.  Cell -1
    has the number of words.
    """
    def run(batches):
        counts, n_groups, n_words = np.zeros(CELLS, dtype=np.int64), 0, 0
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                words = split_words(part.column("text"))
                hashes = sequence_hashes(word_hashes(words), size)
                counts += np.bincount((hashes & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)
                n_groups, n_words = n_groups + len(hashes), n_words + len(words.starts)
        cells = np.flatnonzero(counts >= max(NOTABLE, n_groups * FREQUENT / 2))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(cells, -1)), pa.array(np.append(counts[cells], n_words))], names=["cell", "n"])
    return run


def frequent_groups(texts: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """The cells of frequent groups of ``size`` words, at most two for each
    frequent share, and the number of words in all ``texts``."""
    counts = cut_lineage(texts.select("text").mapInArrow(_count_groups(size), "cell long, n long").groupBy("cell").agg(
        F.sum("n").alias("n")))
    total = counts.where("cell < 0").first()
    n_words = total["n"] if total else 0
    cells = counts.where((F.col("cell") >= 0) & (F.col("n") > n_words * FREQUENT / 2)).select("cell").toArrow()
    return cells.column("cell").to_numpy(), n_words


def shared_minimiser_runs(words: Words, window: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of windows and minimiser of every run of
    consecutive windows that share it.  ``frequent`` marks the cells whose word
    groups rank last."""
    m = min(MINIMISER_WORDS, window)
    least, width = sequence_hashes(word_hashes(words), m), 1
    last = frequent[(least & np.uint64(CELLS - 1)).astype(np.int64)]
    least = least >> np.uint64(1) | last.astype(np.uint64) << np.uint64(63)
    span = window - m + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    text_end = np.repeat(words.first[1:], np.diff(words.first))[:len(least)]
    at = np.flatnonzero(np.arange(len(text_end)) + window <= text_end)
    if not len(at):
        return at, at, least[:0]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (np.diff(at) != 1) | (least[at[1:]] != least[at[:-1]])
    begins = np.flatnonzero(new)
    return at[begins], np.diff(np.append(begins, len(at))), least[at[begins]]


def _pack(window: int, buckets: int, frequent_cells: np.ndarray, id_type: pa.DataType):
    """Rows for the buckets: packed strings with the place each came from.

    Strings found several times in the batch are repeats already.  Their
    places go out at once as finished spans, dealt by document over extra buckets
    that pass them on, and one copy still travels to meet other batches.
    """
    schema = _bucket_schema(id_type)

    def run(batches):
        frequent = np.zeros(CELLS, dtype=bool)
        frequent[frequent_cells] = True
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                words = split_words(part.column("text"))
                if len(words.starts) < window:
                    continue
                begins, windows, minimisers = shared_minimiser_runs(words, window, frequent)
                if not len(begins):
                    continue
                data, at = packed_words(words, np.ones(len(words.starts), dtype=bool))
                stops = begins + windows + window - 1
                packed = data.tobytes()
                seen: dict[bytes, int] = {}
                same = np.array([seen.setdefault(packed[a:b], i) for i, (a, b) in enumerate(
                    zip(at[begins].tolist(), (at[stops] - 1).tolist()))])
                copies = np.bincount(same, minlength=len(same))
                row, deal = np.searchsorted(words.first, begins, side="right") - 1, part.column("deal").to_numpy()
                place = begins - words.first[row]
                bucket = (mix(minimisers) % np.uint64(buckets)).astype(np.int64)
                sent = np.flatnonzero(copies)
                sent = sent[np.argsort(bucket[sent], kind="stable")]
                texts = list(seen)
                order = {i: t for i, t in zip(seen.values(), texts)}
                cuts = np.flatnonzero(np.diff(bucket[sent])) + 1
                out = []
                for own in np.split(sent, cuts):
                    blob = b"\n".join(order[i] for i in own.tolist())
                    out.append((int(bucket[own[0]]), own, copies[own] > 1, len(blob), pa.compress(blob, "zstd", asbytes=True)))
                done = np.flatnonzero(copies[same] > 1)
                for own in np.split(done, np.flatnonzero(np.diff(row[done])) + 1) if len(done) else ():
                    out.append((buckets + int(deal[row[own[0]]]) % buckets, own, None, 0, None))
                yield _rows(out, part, row, place, windows + window - 1, schema)
    return run


def _bucket_schema(id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("bucket", pa.int64()), ("docs", pa.list_(id_type)), ("digests", pa.list_(pa.int64())),
                      ("places", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                      ("settled", pa.list_(pa.bool_())), ("n_bytes", pa.int64()), ("packed", pa.binary())])


def _rows(out, part, row, place, sizes, schema) -> pa.RecordBatch:
    every = np.concatenate([o[1] for o in out])
    offsets = pa.array(np.concatenate(([0], np.cumsum([len(o[1]) for o in out]))), pa.int32())
    lists = [part.column("doc").take(pa.array(row[every])), part.column("digest").take(pa.array(row[every])),
             pa.array(place[every]), pa.array(sizes[every]),
             pa.array(np.concatenate([np.ones(len(o[1]), dtype=bool) if o[2] is None else o[2] for o in out]))]
    return pa.RecordBatch.from_arrays(
        [pa.array([o[0] for o in out], pa.int64()), *(pa.ListArray.from_arrays(offsets, x) for x in lists),
         pa.array([o[3] for o in out], pa.int64()), pa.array([o[4] for o in out], pa.binary())], schema=schema)


def repeated_windows(ids: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """Which of the windows starting at ``at`` have the same numbers as another.

    A rolling hash orders the windows; neighbours with one hash are then
    compared number by number, and if any differ, the windows of all such
    hashes are sorted by their numbers instead.
    """
    base, inverse = 0xD1342543DE82EF95, pow(0xD1342543DE82EF95, -1, 2**64)
    powers = np.full(len(ids) + 1, base, dtype=np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    total = np.zeros(len(ids) + 1, dtype=np.uint64)
    np.cumsum(mix(ids.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=total[1:])
    powers = np.full(len(ids) + 1, inverse, dtype=np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    keys = (total[at + window] - total[at]) * powers[at]
    order = np.argsort(keys)
    equal = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    a, b = at[order[equal]], at[order[equal + 1]]
    true = np.ones(len(equal), dtype=bool)
    for j in range(window):
        true &= ids[a + j] == ids[b + j]
    out = np.zeros(len(at), dtype=bool)
    if true.all():
        out[order[equal]] = out[order[equal + 1]] = True
        return out
    suspects = np.unique(np.concatenate([order[equal], order[equal + 1]]))
    _, group, count = np.unique(np.stack([ids[at[suspects] + j] for j in range(window)], axis=1), axis=0,
                                return_inverse=True, return_counts=True)
    out[suspects] = count[group.ravel()] > 1
    return out


def _count(window: int, id_type: pa.DataType):
    """The spans of one bucket's repeated windows."""
    schema = pa.schema([("doc", id_type), ("digest", pa.int64()), ("begin", pa.int64()), ("end", pa.int64())])

    def run(group: pa.Table) -> pa.Table:
        flat = [group.column(c).combine_chunks() for c in ("docs", "digests", "places", "sizes", "settled")]
        docs, digests, places, sizes, settled = (
            (x.chunk(0) if isinstance(x, pa.ChunkedArray) else x).flatten() for x in flat)
        places, sizes = places.to_numpy(), sizes.to_numpy()
        blobs = [pa.decompress(p, n, "zstd", asbytes=True) for p, n in
                 zip(group.column("packed").to_pylist(), group.column("n_bytes").to_pylist()) if p is not None]
        if not blobs:
            take, begin, end = np.arange(len(places)), places, places + sizes
        else:
            data = np.frombuffer(b"\n".join(blobs) + b"\n", dtype=np.uint8).copy()
            ends = np.flatnonzero(data == 10) + 1
            data[ends - 1] = 32
            words = words_of(data, np.concatenate(([0], ends)))
            bounds = np.append(words.starts, len(data)).astype(np.int64)
            ids = pa.Array.from_buffers(pa.large_binary(), len(words.starts), [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(data)]
                                        ).dictionary_encode().indices.to_numpy()
            text_end = np.repeat(words.first[1:], np.diff(words.first))
            at = np.flatnonzero(np.arange(len(ids)) + window <= text_end)
            at = at[repeated_windows(ids, at, window)]
            row = np.searchsorted(words.first, at, side="right") - 1
            fresh = ~settled.to_numpy(zero_copy_only=False)[row]
            at, row = at[fresh], row[fresh]
            new = np.ones(len(at), dtype=bool)
            new[1:] = (np.diff(at) != 1) | (np.diff(row) != 0)
            begins = np.flatnonzero(new)
            take = row[begins]
            begin = places[take] + at[begins] - words.first[take]
            end = begin + np.diff(np.append(begins, len(at))) + window - 1
        chosen = pa.array(take, pa.int64())
        return pa.Table.from_arrays([docs.take(chosen), digests.take(chosen), pa.array(begin, pa.int64()),
                                     pa.array(end, pa.int64())], schema=schema)
    return run


def _cut(batches):
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"))
            spans = part.column("spans")
            row = np.repeat(np.arange(len(part)), np.diff(spans.offsets.to_numpy()))
            flat = spans.flatten()
            gone = span_union(words.first[row] + flat.field("begin").to_numpy(), words.first[row] + flat.field("end").to_numpy(),
                              len(words.starts))
            lost = np.concatenate(([0], np.cumsum(gone)))[words.first]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc"), pa.array(np.diff(words.first), pa.int64()), pa.array(np.diff(lost), pa.int64()),
                 joined_words(words, ~gone)], names=["doc", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window: int = 35, buckets: int | None = None) -> DataFrame:
    """Drop each word that lies in a window of ``window`` words whose word
    sequence also starts elsewhere, in the same text or another.

    Every copy goes, the first included, and windows are judged on the input
    as it is.  Returns ``doc``, ``n_words``, ``n_removed`` and ``kept_text``,
    the remaining words joined by one space.  Null, empty and short texts
    have no windows and lose nothing; repeated rows are all returned and count
    as copies of one another.  ``buckets`` defaults to a number that grows with
    the words of the corpus, and a task holds one bucket at a time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_column).alias("doc"), F.xxhash64(text_column).alias("digest"),
                       F.coalesce(text_column, F.lit("")).alias("text"))
    id_name = rows.schema["doc"].dataType.simpleString()
    id_type = pa.string() if id_name == "string" else pa.int64() if id_name == "bigint" else pa.int32()
    frequent, n_words = frequent_groups(rows, min(MINIMISER_WORDS, window))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_words // TASK_WORDS)
    buckets = buckets or TASK_BUCKETS * tasks
    packed = rows.withColumn("deal", F.xxhash64("doc")).mapInArrow(
        _pack(window, buckets, frequent, id_type),
        f"bucket long, docs array<{id_name}>, digests array<long>, places array<long>, sizes array<long>, "
        "settled array<boolean>, n_bytes long, packed binary")
    spans = packed.repartition(tasks, "bucket").groupBy("bucket").applyInArrow(
        _count(window, id_type), f"doc {id_name}, digest long, begin long, end long")
    spans = spans.groupBy(F.col("doc").alias("span_doc"), F.col("digest").alias("span_digest")).agg(
        F.collect_set(F.struct("begin", "end")).alias("spans"))
    marked = rows.join(spans, (F.col("digest") == F.col("span_digest")) & F.col("doc").eqNullSafe(F.col("span_doc")), "left")
    none = F.array().cast("array<struct<begin:bigint,end:bigint>>")
    return marked.select("doc", "text", F.coalesce("spans", none).alias("spans")).mapInArrow(
        _cut, f"doc {id_name}, n_words long, n_removed long, kept_text string")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table without its repeated 35-word passages."""
    return remove_repeated_passages(table(spark, folder, "documents")).select(
        F.col("doc").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
