"""A Merkle manifest of a dataset: one digest that vouches for every row.

Rows are the leaves of one tree per group, the groups' roots the leaves of a
tree above them, and three neighbours at a time make a node of the next level.
The proof of a row is the digests beside its way to the root; whoever holds the
root can check a received row with it.

Proofs are made for a block of rows at once.  A block works out which nodes
beside its rows' ways it cannot derive from the rows themselves, fetches only
those, derives all nodes in between, and writes out each row's own proof.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citybeat.llm.tables import stored

FANOUT = 3
BLOCK_LEVELS = 9
BLOCK = FANOUT ** BLOCK_LEVELS


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row's values in order: each its length in UTF-8 bytes, a colon and itself, or ``-`` if null."""
    columns = [F.col(c) if isinstance(c, str) else c for c in columns]
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def level_sizes(n: int) -> list[int]:
    """Nodes on each level over ``n`` leaves, down to the one root."""
    sizes = [n]
    while sizes[-1] > 1:
        sizes.append(-(-sizes[-1] // FANOUT))
    return sizes


def missing_nodes(places: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Level and place of the fewest nodes that, with the leaves at ``places``, give all their proofs."""
    missing, known = [], np.unique(places)
    for level, size in enumerate(level_sizes(n)[:-1]):
        parents = np.unique(known // FANOUT)
        children = (parents[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        missing += [(level, int(c)) for c in np.setdiff1d(children[children < size], known)]
        known = parents
    return missing


def _parent(children: list[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """Adds each row's ``place`` in its tree, counted from 0 in the given order, and the tree's ``size``.

    Rows are dealt out by ranges of the order, so a tree of any size is numbered by many tasks.
    """
    rows = stored(rows.repartitionByRange(tree, *order).withColumn("part", F.spark_partition_id()), "numbered-rows")
    in_tree = Window.partitionBy(tree)
    starts = (rows.groupBy(tree, "part").agg(F.count(F.lit(1)).alias("held"))
              .select(tree, "part", F.sum("held").over(in_tree).alias("size"),
                      (F.sum("held").over(in_tree.orderBy("part")) - F.col("held")).alias("start")))
    in_part = F.row_number().over(Window.partitionBy(tree, "part").orderBy(*order))
    return (rows.withColumn("in_part", in_part).join(starts, [tree, "part"])
            .withColumn("place", F.col("start") + F.col("in_part") - 1).drop("part", "start", "in_part"))


NODES = "tree string, size bigint, level int, place bigint, digest string"


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes of all trees, leaves included, from ``tree, size, place, digest``.

    Each pass adds nine levels; the nodes on top of one pass are the bottom of the next.
    """
    def grow(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size, base, first = (table[c][0].as_py() for c in ("size", "level", "place"))
        nodes, out = table["digest"].to_pylist(), []
        sizes = level_sizes(size)
        for level in range(base, min(base + BLOCK_LEVELS, len(sizes) - 1) + 1):
            if level > base:
                nodes = [_parent(nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
                first //= FANOUT
            if level > base or base == 0:
                out += [(level, first + i, digest) for i, digest in enumerate(nodes)]
        levels, places, digests = zip(*out) if out else ((), (), ())
        return pa.table({"tree": pa.array([table["tree"][0].as_py()] * len(out), pa.string()),
                         "size": pa.array([size] * len(out), pa.int64()), "level": pa.array(levels, pa.int32()),
                         "place": pa.array(places, pa.int64()), "digest": pa.array(digests, pa.string())})
    largest = leaves.agg(F.max("size")).first()[0] or 0
    bottom, grown, level = leaves.select("tree", "size", F.lit(0).alias("level"), "place", "digest"), None, 0
    while True:
        block = F.floor(F.col("place") / BLOCK).alias("block")
        one = stored(bottom.groupBy("tree", block).applyInArrow(grow, NODES), "tree-nodes")
        grown = one if grown is None else grown.unionByName(one)
        level += BLOCK_LEVELS
        if len(level_sizes(largest)) <= level + 1:
            return grown
        bottom = one.where(F.col("level") == level)


STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def with_paths(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Adds ``path``: for each level from the leaf up, the digests before and after it among its neighbours.

    ``leaves`` may be any part of the rows that ``nodes`` were made from.
    """
    leaves = leaves.withColumn("block", F.floor(F.col("place") / BLOCK))

    def ask(table: pa.Table) -> pa.Table:
        asked = missing_nodes(table["place"].to_numpy(), table["size"][0].as_py())
        levels, places = zip(*asked) if asked else ((), ())
        return pa.table({"tree": pa.array([table["tree"][0].as_py()] * len(asked), pa.string()),
                         "block": pa.array([table["block"][0].as_py()] * len(asked), pa.int64()),
                         "level": pa.array(levels, pa.int32()), "place": pa.array(places, pa.int64())})

    def expand(rows: pa.Table, fetched: pa.Table) -> pa.Table:
        places = rows["place"].to_pylist()
        sizes = level_sizes(rows["size"][0].as_py())
        known = [{} for _ in sizes]
        for level, place, digest in zip(*(fetched[c].to_pylist() for c in ("level", "place", "digest"))):
            known[level][place] = digest
        own = dict(zip(places, rows["digest"].to_pylist()))
        on_way = []
        for level, size in enumerate(sizes[:-1]):
            known[level].update(own)
            on_way.append(list(own))
            runs = {p: range(p * FANOUT, min((p + 1) * FANOUT, size)) for p in {i // FANOUT for i in own}}
            own = {p: _parent([known[level][i] for i in run]) for p, run in runs.items()}
        above = {0: []}
        for level in reversed(range(len(on_way))):
            have, paths = known[level], {}
            for i in on_way[level]:
                first = i - i % FANOUT
                step = ("".join(have[k] for k in range(first, i)),
                        "".join(have[k] for k in range(i + 1, min(first + FANOUT, sizes[level]))))
                paths[i] = [step, *above[i // FANOUT]]
            above = paths
        return rows.drop_columns("block").append_column("path", pa.array([above[i] for i in places], STEPS))
    asked = (leaves.select("tree", "size", "block", "place").groupBy("tree", "block")
             .applyInArrow(ask, "tree string, block bigint, level int, place bigint"))
    fetched = asked.join(nodes.select("tree", "level", "place", "digest"), ["tree", "level", "place"])
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema if f.name != "block")
    return (leaves.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block"))
            .applyInArrow(expand, f"{columns}, path array<struct<before:string,after:string>>"))


def prove(rows: DataFrame) -> DataFrame:
    """Proofs of all rows, from ``doc_id, source, leaf`` and any columns to carry along.

    A source's rows are ordered by ``doc_id`` (null first, repeated ones by
    digest); sources by name, null first.  Adds ``subroot`` (root of the
    source), ``root`` and ``path``.  Repeated rows are leaves of their own.  An
    empty table has no rows and no root.
    """
    # The tree's name is the source's, marked so that null differs from an empty name and sorts first.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = stored(numbered(rows.withColumn("tree", tree).withColumnRenamed("leaf", "digest"), "tree", "doc_id", "digest"),
                    "leaves")
    nodes = tree_nodes(leaves)
    is_root = F.col("place") == 0
    top_level = F.max("level").over(Window.partitionBy("tree"))
    subroots = (nodes.where(is_root).withColumn("top", top_level).where("level = top")
                .select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"))
    subroots = stored(numbered(subroots, "tree", "group"), "subroots")
    top_nodes = tree_nodes(subroots)
    groups = with_paths(subroots, top_nodes).select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), folded(F.col("digest"), F.col("path")).alias("root"),
        F.col("path").alias("upper"))
    return (with_paths(leaves, nodes).join(groups, "tree")
            .withColumn("path", F.concat("path", "upper"))
            .drop("tree", "size", "place", "upper").withColumnRenamed("digest", "leaf"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests on its path lead to."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def check_received(rows: DataFrame) -> DataFrame:
    """Whether each row of a received copy is the one in the manifest.

    ``rows`` holds ``doc_id, source, leaf`` of the original and
    ``received_leaf`` of the copy.  Returns ``doc_id, leaf, subroot, root,
    proof_sha256, folded_root, verified``: the digest of the proof, the root
    that the copy leads to, and whether it is the true one.
    """
    proved = prove(rows.select("doc_id", "source", "leaf", "received_leaf"))
    steps = F.transform("path", lambda step: F.concat(step["before"], step["after"]))
    return (proved.withColumn("folded_root", folded(F.col("received_leaf"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(steps, ""), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
