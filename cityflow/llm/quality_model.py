"""Quality classifier over random-indexing word vectors.

Words hash into a fixed number of slots.  Every slot has a sparse random index
vector; a word's vector is its own index vector plus those of the words around
it in the training texts, so words used alike get vectors alike.  The outline
of a word (case, digits, punctuation) is indexed the same way and covers words
that training never saw.  A text is the mean of its vectors, and a two-layer
network turns it into a probability, calibrated by a temperature.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm.words import IS_SPACE, Words, slices, split_words, word_hashes, words_of
from cityflow.session import cut_lineage, ship_package
from cityflow.sources.tables import table

SLOTS = 1 << 14
DIMENSIONS = 32
NEIGHBOURS = 2
HIDDEN = 32
BATCH_BYTES = 2 << 20

_random = np.random.default_rng(77)
#: Four entries of +1 or -1 for each slot.
INDEX_VECTORS = np.zeros((SLOTS, DIMENSIONS), dtype=np.float32)
np.put_along_axis(INDEX_VECTORS, _random.random((SLOTS, DIMENSIONS)).argsort(axis=1)[:, :4],
                  _random.choice(np.array([-1, 1], dtype=np.float32), (SLOTS, 4)), axis=1)

#: Character classes of the outline: letters and digits by kind, other bytes as they are.
OUTLINE = np.arange(256, dtype=np.uint8)
OUTLINE[48:58], OUTLINE[65:91], OUTLINE[97:123], OUTLINE[128:] = ord("9"), ord("A"), ord("a"), ord("a")


class Model(NamedTuple):
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float


def outlines(words: Words) -> Words:
    """Each word as its character classes, runs of one class shortened."""
    data = np.where(IS_SPACE[words.data], np.uint8(32), OUTLINE[words.data])
    stays = np.ones(len(data), dtype=bool)
    stays[1:] = data[1:] != data[:-1]
    stays[words.starts] = True
    bounds = np.concatenate(([0], np.cumsum(stays)))[words.offsets]
    return words_of(data[stays], bounds)


def slots_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of the words and of their outlines, and where each text begins."""
    words = split_words(column)
    slot = lambda w: (word_hashes(w, fold_case=True) % np.uint64(SLOTS)).astype(np.int64)
    shape = (word_hashes(outlines(words)) % np.uint64(SLOTS)).astype(np.int64)
    return slot(words), shape, words.first


def features(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector, mean outline vector and log length of each text."""
    words, shapes, first = slots_of(column)
    out = np.zeros((len(first) - 1, 2 * DIMENSIONS + 1), dtype=np.float32)
    size = np.diff(first)
    full = np.flatnonzero(size)
    if len(full):
        out[full, :DIMENSIONS] = np.add.reduceat(vectors[words], first[full], axis=0) / size[full, None]
        out[full, DIMENSIONS:-1] = np.add.reduceat(INDEX_VECTORS[shapes], first[full], axis=0) / size[full, None]
    out[:, -1] = np.log1p(size)
    return out


def _contexts(batches):
    """Sums of the index vectors around each slot's words, over this task."""
    total = np.zeros((SLOTS, DIMENSIONS), dtype=np.float32)
    for batch in batches:
        for part in slices(batch, "text", BATCH_BYTES):
            words, _, first = slots_of(part.column("text"))
            text = np.repeat(np.arange(len(part)), np.diff(first))
            for gap in range(1, NEIGHBOURS + 1):
                a, b = words[:-gap], words[gap:]
                same = text[:-gap] == text[gap:]
                for x, y in ((a[same], b[same]), (b[same], a[same])):
                    for d in range(DIMENSIONS):
                        total[:, d] += np.bincount(x, INDEX_VECTORS[y, d], SLOTS)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])


def train(x: np.ndarray, y: np.ndarray, vectors: np.ndarray, epochs: int = 60, seed: int = 5) -> Model:
    """Fit the network with Adam on four fifths of the rows and the
    temperature on the rest."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(x))
    held, used = order[:len(x) // 5], order[len(x) // 5:]
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-4
    z = (x - mean) / scale
    weights = [random.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
               random.normal(0, np.sqrt(1 / HIDDEN), HIDDEN), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(used), max(1, len(used) // 64)):
            w1, b1, w2, b2 = weights
            hidden = np.maximum(z[rows] @ w1 + b1, 0)
            error = (_sigmoid(hidden @ w2 + b2) - y[rows]) / max(1, len(rows))
            back = np.outer(error, w2) * (hidden > 0)
            slopes = [z[rows].T @ back + 1e-3 * w1, back.sum(axis=0), hidden.T @ error + 1e-3 * w2, error.sum(keepdims=True)]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                weights[i] = weights[i] - 0.003 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    w1, b1, w2, b2 = weights
    logits = np.maximum(z[held] @ w1 + b1, 0) @ w2 + b2

    def loss(t: float) -> float:
        p = np.clip(_sigmoid(logits / t), 1e-7, 1 - 1e-7)
        return float(-np.mean(y[held] * np.log(p) + (1 - y[held]) * np.log(1 - p)))

    temperature = min(np.geomspace(0.25, 8, 60), key=loss) if len(held) else 1.0
    return Model(vectors, mean, scale, w1, b1, w2, float(b2[0]), float(temperature))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def probabilities(model: Model, x: np.ndarray) -> np.ndarray:
    hidden = np.maximum((x - model.mean) / model.scale @ model.w1 + model.b1, 0)
    return _sigmoid((hidden @ model.w2 + model.b2) / model.temperature).astype(np.float64)


def fit(labelled: DataFrame, text_column: str = "text", label_column: str = "label", most_rows: int = 20_000) -> Model:
    """Train on at most ``most_rows`` labelled texts, chosen by a hash of the
    text.

    The sample's word contexts are summed in eight tasks, so the driver gets
    eight tables of 2 MB and one feature row per text.  Null labels are left
    out.  Without any labelled text the model gives every text one half.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.coalesce(text_column, F.lit("")).alias("text"), F.col(label_column).cast("double").alias("label"))
    sample = cut_lineage(rows.where("label is not null").orderBy(F.xxhash64("text"), "text", "label").limit(most_rows).repartition(8))
    sums = sample.select("text").mapInArrow(_contexts, "total binary").collect()
    total = np.sum([np.frombuffer(r.total, dtype=np.float32).reshape(SLOTS, DIMENSIONS) for r in sums], axis=0) if sums else 0 * INDEX_VECTORS
    length = np.linalg.norm(total, axis=1, keepdims=True)
    vectors = (INDEX_VECTORS + 2 * total / np.maximum(length, 1)).astype(np.float32)

    def measure(batches):
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                x = features(part.column("text"), vectors)
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary()), part.column("label")], names=["x", "label"])

    found = sorted((bytes(r.x), r.label) for r in sample.mapInArrow(measure, "x binary, label double").collect())
    x = np.array([np.frombuffer(r[0], dtype=np.float32) for r in found]).reshape(-1, 2 * DIMENSIONS + 1).astype(np.float64)
    if not len(x):
        width = 2 * DIMENSIONS + 1
        return Model(vectors, np.zeros(width), np.ones(width), np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), 0.0, 1.0)
    return train(x, np.array([r[1] for r in found]), vectors)


def score(docs: DataFrame, model: Model, text_column: str = "text", name: str = "quality_score") -> DataFrame:
    """Add the column ``name``, the probability of label 1, to every row.

    Null and empty texts are scored by their length alone, repeated rows each,
    and an empty table stays empty.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            for part in slices(batch, text_column, BATCH_BYTES):
                yield part.append_column(name, pa.array(probabilities(model, features(part.column(text_column), model.vectors))))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{kinds}, {name} double")


def is_held_out(id_column: str) -> Column:
    """A fifth of all ids, by checksum, which training never sees."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> Model:
    """Train on labelled documents outside the held-out fifth.

    Labels are drawn by a hash of the id before their texts are fetched, so the
    join sends at most ``most_rows`` ids to every task.
    """
    drawn = labels.select(F.col("doc_id").alias("labelled"), F.col("quality").alias("label")).where(
        F.col("label").isNotNull() & F.col("labelled").isNotNull() & ~is_held_out("labelled"))
    drawn = drawn.orderBy(F.xxhash64("labelled"), "labelled", "label").limit(most_rows)
    texts = docs.select("doc_id", F.col("text").alias("text"))
    return fit(texts.join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled")).select("text", "label"), most_rows=most_rows)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every text of the ``documents`` table."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit_on_labels(docs, table(spark, folder, "labels"))
    return score(docs, model).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))
