"""A hash tree over a table's rows, and its versions after changes.

Each source is a tree of its own: its rows in order are leaves, every three
consecutive nodes have a parent, and the sources' roots are the leaves of the
tree above them.  Trees are cut into aligned blocks of at most ``3 ** LEVELS``
nodes.  One task builds one block, and the block roots are the nodes of the
next round, so no task or group holds a whole tree.

A tree is never changed in place.  A changed leaf makes a new version that
holds copies of the leaf's ancestors only and shares every other node.  The
copies are first made within the leaf's block and then go on through the
blocks above it.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.operators.ordering import rank_rows
from cityflow.session import cut_lineage, ship_package
from cityflow.sources.tables import table

WIDTH = 3
LEVELS = 7
LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(columns: list[str | Column]) -> Column:
    """Digest of a row: each value with its length in bytes, ``-`` for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def build_levels(nodes: list[str], most: int | None) -> list[list[str]]:
    """All levels above the nodes: ``most`` of them, or up to a single node."""
    levels = [nodes]
    while len(levels) <= most if most is not None else len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest(*last[i:i + WIDTH]) for i in range(0, len(last), WIDTH)])
    return levels


def siblings(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """For each level up to the root, the digests that stand left and right of
    the node on the way, joined."""
    left, right = [], []
    for level in levels[:-1]:
        first = at - at % WIDTH
        left.append("".join(level[first:at]))
        right.append("".join(level[at + 1:first + WIDTH]))
        at //= WIDTH
    return left, right


def new_version(node: str, left: list[str], right: list[str]) -> list[str]:
    """Copies of a changed node's ancestors, the new root last.  All other
    nodes of the version are those of the tree it comes from."""
    copies = [node]
    for a, b in zip(left, right):
        copies.append(digest(a, copies[-1], b))
    return copies


def _block_levels(rows: pa.Table, levels: int) -> list[list[str]]:
    """A block of a larger tree has ``levels`` levels above its nodes, a block
    that is a whole tree as many as it needs."""
    return build_levels(rows["node"].to_pylist(), levels if rows["n"][0].as_py() > WIDTH ** levels else None)


def _with_block(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / WIDTH ** levels))


def grow(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Rounds of nodes, the given ones first and the trees' roots last.

    ``nodes`` has the number of its ``tree``, the place ``at`` in it from 0, the
    tree's number ``n`` of nodes and the digest ``node``.
    """
    def run(part: pa.Table) -> pa.Table:
        rows = part.sort_by("at")
        return pa.table([rows["tree"][:1], rows["block"][:1], pa.array([-(-rows["n"][0].as_py() // WIDTH ** levels)], pa.int64()),
                         pa.array(_block_levels(rows, levels)[-1])], names=["tree", "at", "n", "node"])

    rounds = [nodes]
    while len(rounds) == 1 or rounds[-1].where("n > 1").limit(1).count():
        rounds.append(cut_lineage(_with_block(rounds[-1], levels).groupBy("tree", "block").applyInArrow(
            run, "tree long, at long, n long, node string")))
    return rounds


def add_paths(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Add the siblings on each node's way to the root, ``left`` and ``right`` of
    it by level, and ``new_root``, the root of the version in which the node is
    ``changed`` (null: there is none).

    ``above`` has ``left`` and ``right`` of the block roots.
    """
    kept = nodes.columns
    upper = above.select("tree", F.col("at").alias("block"), F.col("left").alias("upper_left"), F.col("right").alias("upper_right"))
    rows = _with_block(nodes, levels).join(upper, ["tree", "block"])

    def run(part: pa.Table) -> pa.Table:
        rows = part.sort_by("at")
        tree = _block_levels(rows, levels)
        upper_left, upper_right = rows["upper_left"][0].as_py(), rows["upper_right"][0].as_py()
        lefts, rights, roots = [], [], []
        for at, changed in enumerate(rows["changed"].to_pylist()):
            left, right = siblings(tree, at)
            lefts.append(left + upper_left)
            rights.append(right + upper_right)
            roots.append(None)
            if changed is not None:
                block_root = new_version(changed, left, right)[-1]
                roots[-1] = new_version(block_root, upper_left, upper_right)[-1]
        texts = pa.list_(pa.string())
        return pa.table([*(rows[c] for c in kept), pa.array(lefts, texts), pa.array(rights, texts), pa.array(roots, pa.string())],
                        names=[*kept, "left", "right", "new_root"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema]
    return rows.groupBy("tree", "block").applyInArrow(
        run, ", ".join([*fields, "left array<string>", "right array<string>", "new_root string"]))


def _descend(rounds: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Paths of the first round's nodes, given those of the trees' roots."""
    for nodes in reversed(rounds[1:-1]):
        above = cut_lineage(add_paths(nodes.withColumn("changed", F.lit(None).cast("string")), above, levels))
    return add_paths(rounds[0], above, levels)


def manifest(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Build the tree over ``leaves`` and a version for each changed one.

    ``leaves`` has ``doc_id``, ``source``, the digest ``leaf`` and ``changed``,
    the digest after a change or null.  Leaves stand in the order of their id
    within a source (null first; repeated ids by digest), and sources in the
    order of their UTF-8 bytes (null first).  Adds ``subroot``, ``root``, the
    path (``left``, ``right``) and ``new_root``.  An empty table gives an empty
    result.
    """
    ship_package(leaves.sparkSession)
    order = [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf"), F.col("changed")]
    ranked = cut_lineage(rank_rows(cut_lineage(leaves), *order, name="place"))
    sources = ranked.groupBy("source").agg(F.min("place").alias("tree"), F.count("*").alias("n"))
    nodes = ranked.join(sources.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own"))).select(
        "doc_id", "tree", (F.col("place") - F.col("tree")).alias("at"), "n", F.col("leaf").alias("node"), "changed")
    rounds = grow(nodes, levels)
    tops = rank_rows(rounds[-1].select("tree", "node"), "tree", name="place")
    tops = cut_lineage(tops.select(F.lit(0).cast("long").alias("tree"), (F.col("place") - 1).alias("at"), "node",
                                   F.col("tree").alias("source_tree")).crossJoin(sources.agg(F.count("*").alias("n"))))
    top_rounds = grow(tops.select("tree", "at", "n", "node"), levels)
    none = F.array().cast("array<string>")
    root = top_rounds[-1].select("tree", "at", none.alias("left"), none.alias("right"))
    top_paths = cut_lineage(_descend([tops.withColumn("changed", F.lit(None).cast("string")), *top_rounds[1:]], root, levels))
    above = top_paths.select(F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("at"), "left", "right")
    ends = top_paths.select(F.col("source_tree").alias("tree"), F.col("node").alias("subroot")).crossJoin(
        top_rounds[-1].select(F.col("node").alias("root")))
    return _descend(rounds, above, levels).join(ends, "tree").select(
        "doc_id", F.col("node").alias("leaf"), "subroot", "root", "left", "right", "changed", "new_root")


def verified_documents(spark: SparkSession, folder: str, levels: int = LEVELS) -> DataFrame:
    """Every row of the ``documents`` table with its proof in the hash tree.

    Where the checksum of a document's id is even, the line ends of its text
    are taken out, and the root of that version is compared with the original.
    """
    docs = table(spark, folder, "documents")
    text = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", ""))
    changed = F.when(text.isNotNull(), leaf_digest([*LEAF_COLUMNS[:-1], text]))
    leaves = docs.select("doc_id", "source", leaf_digest(LEAF_COLUMNS).alias("leaf"), changed.alias("changed"))
    folded = F.coalesce("new_root", "root")
    return manifest(leaves, levels).select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(F.array_join(F.zip_with("left", "right", lambda a, b: F.concat(a, b)), ""), 256).alias("proof_sha256"),
        folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))
