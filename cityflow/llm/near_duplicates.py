"""Near-duplicate documents by min-max hashing.

Each text becomes its set of word shingles.  Every permutation of the shingle
hashes gives two signature values, its minimum and its maximum, so half the
hash evaluations of plain MinHash fill the same bands.  Texts that agree on a
whole band are candidates; a candidate pair becomes a link only when the full
shingle sets reach the similarity.

Work never grows with the square of a group of copies:

- texts with equal shingle sets are one class from the start;
- in a band bucket each class is first compared with one leader only;
- only buckets that still hold several components are compared further, in
  blocks, and there only classes outside the leader's component meet the rest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm.components import connected_components
from cityflow.llm.words import mix, shingle_sets, slices, split_words
from cityflow.session import cut_lineage, ship_package
from cityflow.sources.tables import table

BANDS = 24
PERMUTATIONS_PER_BAND = 3
BLOCK = 1000

_FACTORS = np.random.default_rng(7).integers(1, 2**63, BANDS * PERMUTATIONS_PER_BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_RUN = 1 << 17


def band_keys(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One key per text and band from the band's minima and maxima; texts
    without shingles get zeros."""
    out = np.zeros((len(first) - 1, BANDS), dtype=np.uint64)
    full = np.flatnonzero(np.diff(first))
    lo = 0
    while lo < len(full):
        hi = max(lo + 1, int(np.searchsorted(first[full + 1], first[full[lo]] + _RUN, side="right")))
        rows = full[lo:hi]
        run, at = values[first[rows[0]]:first[rows[-1] + 1]], first[rows] - first[rows[0]]
        for p, factor in enumerate(_FACTORS):
            permuted = run * factor
            band = p // PERMUTATIONS_PER_BAND
            for extreme in (np.minimum, np.maximum):
                out[rows, band] = mix(out[rows, band] * np.uint64(3) + extreme.reduceat(permuted, at))
        lo = hi
    return out


def _signatures(text: str, k: int):
    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                values, first = shingle_sets(split_words(part.column(text)), k)
                sizes = np.diff(first)
                mixed, full = [mix(values), mix(values + np.uint64(1))], np.flatnonzero(sizes)
                identity = np.zeros((len(part), 2), dtype=np.uint64)
                if len(full):
                    for side, m in enumerate(mixed):
                        identity[full, side] = np.add.reduceat(m, first[full])
                keys = band_keys(values, first)
                node = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(16), len(part), [None, pa.py_buffer(np.ascontiguousarray(identity).tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), part.column("digest"), pa.array(sizes, pa.int64()), node.cast(pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS), pa.int32()),
                                              pa.array(keys.view(np.int64).ravel()))],
                    names=["doc", "digest", "n_shingles", "node", "bands"])
    return run


def _linked_pairs(k: int, percent: int):
    """Keep the pairs whose full shingle sets reach the similarity."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text_a"):
                va, fa = shingle_sets(split_words(part.column("text_a")), k)
                vb, fb = shingle_sets(split_words(part.column("text_b")), k)
                keep = []
                for i in range(len(part)):
                    x, y = va[fa[i]:fa[i + 1]], vb[fb[i]:fb[i + 1]]
                    both = np.intersect1d(x, y, assume_unique=True).size
                    keep.append(100 * both >= percent * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _block_links(k: int, percent: int):
    """Links of one block of outsiders to one block of the bucket: enough of
    them to join every pair of components that some link joins."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        values, first = shingle_sets(split_words(pa.array(group["text"], pa.large_string())), k)
        sizes = np.diff(first)
        order = np.argsort(values, kind="stable")
        owner = np.repeat(np.arange(len(group)), sizes)[order]
        sorted_values = values[order]
        labels = {}
        label = np.array([labels.setdefault(x, len(labels)) for x in group["label"]])
        parent = list(range(len(labels)))

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        nodes, links = group["node"].tolist(), []
        for i in np.flatnonzero(group["outsider"].to_numpy()):
            own = values[first[i]:first[i + 1]]
            lo, hi = np.searchsorted(sorted_values, own), np.searchsorted(sorted_values, own, side="right")
            n = hi - lo
            at = np.repeat(lo - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
            both = np.bincount(owner[at], minlength=len(group))
            near = np.flatnonzero(100 * both >= percent * (sizes[i] + sizes - both))
            for j in near[np.unique(label[near], return_index=True)[1]]:
                x, y = root(label[i]), root(label[j])
                if x != y:
                    parent[x] = y
                    links.append((nodes[i], nodes[j]))
        return pd.DataFrame(links, columns=["a", "b"])
    return run


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3, percent: int = 85) -> DataFrame:
    """The near-duplicate group of every row.

    Two texts are linked when ``100 * |A and B| >= percent * |A or B|`` for
    their sets of lower-cased (A-Z) ``shingle_words``-word shingles.  A text
    with fewer words is one shingle; a text without words, or null, is linked
    with nothing.  At a similarity of 0.85 a link escapes all bands with a
    probability of about 1 in 80,000 (0.8: 1 in 1,500 per pair).

    Returns ``doc`` (the id), ``digest`` (hash of the text), ``n_shingles``,
    ``component_id`` (the least id of the group) and ``kept`` (this row has
    that id).  Repeated rows are all returned.  Rows with a null id take part
    in groups but never name one; a group of only such rows has a null
    ``component_id`` and is kept.  An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"),
                       F.xxhash64(text_column).alias("digest"))
    id_type = rows.schema["doc"].dataType.simpleString()
    signed = cut_lineage(rows.mapInArrow(
        _signatures("text", shingle_words),
        f"doc {id_type}, digest long, n_shingles long, node binary, bands array<long>"))

    classes = signed.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc").alias("least"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"),
        F.min(F.struct("doc", "digest")).alias("sample"))
    banded = classes.select("node", "size", F.posexplode("bands").alias("band", "key"))
    shared = banded.groupBy("band", "key").agg(
        F.min(F.struct("node", "size")).alias("leader"), F.count("*").alias("members")).where("members > 1")
    members = cut_lineage(banded.join(shared, ["band", "key"]).select(
        "band", "key", "members", "node", "size", F.col("leader.node").alias("leader"),
        F.col("leader.size").alias("leader_size")))

    texts = cut_lineage(_texts(rows, classes, members))
    stars = members.where(F.col("node") != F.col("leader")).where(
        F.least("size", "leader_size") * 100 >= F.greatest("size", "leader_size") * percent
    ).select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    links = cut_lineage(_with_texts(stars, texts).mapInArrow(
        _linked_pairs(shingle_words, percent), "a binary, b binary"))
    labels = connected_components(links, "a", "b")
    more = cut_lineage(_remaining_links(members, labels, texts, shingle_words, percent))
    if not more.isEmpty():
        labels = connected_components(links.unionByName(more), "a", "b")

    groups = classes.join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), "least")
    named = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    found = groups.join(named, "component").select("node", "component_id")
    lone = F.col("n_shingles") == 0
    result = signed.join(found, "node", "left").select(
        "doc", "digest", "n_shingles", F.when(lone, F.col("doc")).otherwise(F.col("component_id")).alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col("doc") == F.col("component_id"), F.col("component_id").isNull()))


def _texts(rows: DataFrame, classes: DataFrame, members: DataFrame) -> DataFrame:
    """One text for each class that shares a bucket."""
    wanted = classes.select("node", "sample").join(members.select("node").distinct(), "node", "left_semi")
    wanted = wanted.select("node", F.col("sample.doc").alias("sample_doc"), F.col("sample.digest").alias("sample_digest"))
    return rows.join(wanted, (rows["digest"] == wanted["sample_digest"]) & rows["doc"].eqNullSafe(wanted["sample_doc"])
                     ).select("node", "text")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    a = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(b, "b").join(a, "a").select("a", "b", "text_a", "text_b")


def _remaining_links(members: DataFrame, labels: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """Links inside buckets that still hold several components after every
    class has met its leader.

    Classes outside the leader's component are cut into blocks, and each block
    meets every block of the bucket.  Buckets with the same members are
    compared once.
    """
    component = labels.select("node", F.col("component").alias("label"))
    of_leader = labels.select(F.col("node").alias("leader"), F.col("component").alias("leader_label"))
    placed = members.where("members > 2").join(component, "node", "left").join(of_leader, "leader", "left").select(
        "band", "key", "node", F.coalesce("label", "node").alias("label"),
        (F.coalesce("label", "node") != F.coalesce("leader_label", "leader")).alias("outsider"))
    buckets = placed.groupBy("band", "key").agg(
        F.count("*").alias("members"), F.sum(F.col("outsider").cast("long")).alias("outsiders"),
        F.bit_xor(F.xxhash64("node")).alias("content")).where("outsiders > 0")
    once = buckets.groupBy("content", "members").agg(
        F.min(F.struct("band", "key")).alias("bucket"), F.first("outsiders").alias("outsiders"))
    once = once.select("bucket.band", "bucket.key", F.ceil(F.col("members") / BLOCK).alias("blocks"),
                       F.ceil(F.col("outsiders") / BLOCK).alias("outsider_blocks"))
    dealt = placed.join(once, ["band", "key"]).withColumn("part", F.pmod(F.xxhash64("node"), F.col("blocks"))).withColumn(
        "outsider_part", F.pmod(F.xxhash64("node"), F.col("outsider_blocks")))
    seen = dealt.select("band", "key", "node", "label", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("outsider_blocks") - 1)).alias("outsider_part"), F.lit(False).alias("outsider"))
    asking = dealt.where("outsider").select("band", "key", "node", "label", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("part"), "outsider_part", F.lit(True).alias("outsider"))
    tasks = seen.unionByName(asking).groupBy("band", "key", "part", "outsider_part", "node", "label").agg(
        F.max("outsider").alias("outsider"))
    return tasks.join(texts, "node").groupBy("band", "key", "part", "outsider_part").applyInPandas(
        _block_links(k, percent), "a binary, b binary")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """One document of each group, with all its columns: the one whose id
    names the group.  Of rows that share id and text one stays."""
    kept = cut_lineage(near_duplicates(docs, id_column, text_column, **options).where("kept").select(
        F.col("doc").alias("kept_doc"), F.col("digest").alias("kept_digest")).distinct())
    same = (F.xxhash64(docs[text_column]) == kept["kept_digest"]) & docs[id_column].eqNullSafe(kept["kept_doc"])
    return docs.join(kept, same, "left_semi").dropDuplicates([id_column, text_column])


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: three-word shingles,
    similarity 0.85."""
    return near_duplicates(table(spark, folder, "documents")).select(
        F.col("doc").alias("doc_id"), "n_shingles", "component_id", "kept")
