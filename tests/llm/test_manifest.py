"""The Merkle manifest against one built row by row."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from citybeat.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def grown(leaves):
    """Root, and each leaf's (before, after) digests from the bottom up."""
    paths, nodes, below = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    paths[leaf].append(("".join(nodes[i] for i in run if i < k), "".join(nodes[i] for i in run if i > k)))
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", 1)
    monkeypatch.setattr(manifest, "BLOCK", 3)


def test_row_digest(spark):
    rows = spark.createDataFrame([(7, "é", None), (None, "", "a:b")], "a long, b string, c string")
    got = [r[0] for r in rows.select(manifest.row_digest("a", "b", "c")).collect()]
    assert got == [digest("1:72:é-"), digest("-0:3:a:b")]


def test_missing_nodes_are_the_fewest():
    # Leaves 0 and 1 of ten: their neighbour, the two nodes beside their parent, and the last top node.
    assert manifest.missing_nodes(np.array([1, 0]), 10) == [(0, 2), (1, 1), (1, 2), (2, 1)]
    assert manifest.missing_nodes(np.arange(10), 10) == manifest.missing_nodes(np.array([0]), 1) == []


def test_manifest_of_odd_rows(docs, documents, small_blocks):
    rows = docs.select("doc_id", "source", manifest.row_digest("doc_id", "text").alias("leaf"))
    rows = rows.withColumn("received_leaf", F.when(F.col("doc_id") % 2 == 0, F.lit("f" * 64)).otherwise(F.col("leaf")))
    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    sources = {}
    for doc_id, text, _, source, *_ in documents:
        sources.setdefault(source, []).append((-1 if doc_id is None else doc_id, digest(field(doc_id) + field(text))))
    names = sorted(sources, key=lambda s: (s is not None, s))
    trees = [grown([leaf for _, leaf in sorted(sources[s])]) for s in names]
    root, upper = grown([subroot for subroot, _ in trees])
    expected = []
    for name, (subroot, paths), above in zip(names, trees, upper):
        for (doc_id, leaf), path in zip(sorted(sources[name]), paths):
            proof = digest("".join(a + b for a, b in path + above))
            expected.append((doc_id, leaf, subroot, root, proof, doc_id % 2 == 1 or doc_id == -1))
    got = manifest.check_received(rows).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, *r[1:5], r.verified) for r in got) == sorted(expected)
    assert all((r.folded_root == root) == r.verified for r in got)


def test_proofs_of_some_rows_only(spark, small_blocks):
    r = random.Random(2)
    leaves = [digest(str(r.random())) for _ in range(40)]
    rows = spark.createDataFrame([("t", 40, i, leaf) for i, leaf in enumerate(leaves)],
                                 "tree string, size long, place long, digest string")
    root, paths = grown(leaves)
    got = manifest.with_paths(rows.where("place % 7 = 3"), manifest.tree_nodes(rows)).collect()
    assert {row.place: [tuple(step) for step in row.path] for row in got} == {i: paths[i] for i in range(3, 40, 7)}


def test_no_rows(no_docs):
    rows = no_docs.select("doc_id", "source", F.lit("").alias("leaf"), F.lit("").alias("received_leaf"))
    assert manifest.check_received(rows).count() == 0
