import zlib
from hashlib import sha256

import pytest

from cityflow.llm.hash_tree import LEAF_COLUMNS, verified_documents


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def fold(nodes, at):
    """Root of a tree, and the siblings of one node on the way."""
    way = []
    while len(nodes) > 1:
        first = at - at % 3
        way.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 3])))
        nodes, at = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], at // 3
    return nodes[0], way


def plain(rows):
    """Every column of the result by one plain walk per document."""
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        by_source.setdefault(row[1], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    subroots = [fold([leaf(r) for r in by_source[s]], 0)[0] for s in order]
    for i, source in enumerate(order):
        for j, row in enumerate(by_source[source]):
            subroot, way = fold([leaf(r) for r in by_source[source]], j)
            root, upper = fold(subroots, i)
            node = leaf(row)
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[4] is not None:
                node = leaf([*row[:4], row[4].replace("\n", "")])
            for a, b in way + upper:
                node = h(a, node, b)
            yield (row[0], leaf(row), subroot, root, h(*(a + b for a, b in way + upper)), node, node == root)


@pytest.mark.parametrize("levels", [1, 7])
def test_every_block_size_gives_the_plain_tree(spark, scratch, levels):
    rows = [(i, "hot", "en", i, f"line {i}\nend") for i in range(41)]
    rows += [(100 + i, f"s{i}", None, None, None if i % 3 else "ü\n") for i in range(11)]
    rows += [(7, None, "de", 1, ""), (7, None, "de", 1, ""), (None, None, None, None, "a\n"), (8, "S", "", 2, "\n")]
    spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, node string"
                          ).repartition(4).write.parquet(f"{scratch}/documents.parquet")
    got = verified_documents(spark, scratch, levels).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, plain(rows)))
    assert 0 < sum(r.verified for r in got) < len(got)


def test_documents_table(spark, data_root):
    for folder in ("sf0.001", "odd"):
        rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select(*LEAF_COLUMNS).collect()]
        assert sorted(map(repr, map(tuple, verified_documents(spark, f"{data_root}/{folder}").collect()))) == sorted(map(repr, plain(rows)))


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert verified_documents(spark, scratch).collect() == []
