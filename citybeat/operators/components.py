"""Connected components of an edge list, by alternating large and small stars.

Every round hangs nodes from smaller ones they are linked with, directly or
through one neighbour: first each node's larger neighbours go to its smallest
neighbour (large star), then its smaller ones do (small star).  Links are only
ever replaced by links within the same component, and their number does not
grow.  When nothing changes, every component is a star around its smallest
node.  That takes a number of rounds that grows with the logarithm of the
component's size, whatever the order of the ids.

Links are checkpointed each round to the session's checkpoint folder, so the
lineage stays short and a lost executor recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citybeat.session import shared_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node of the edges; component = smallest node id.

    Repeated edges and edges from a node to itself are allowed; edges with a
    null end are left out.
    """
    shared_dir(edges.sparkSession)   # make sure a checkpoint folder is registered
    edges = (edges.select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("to"))
             .where(F.col(src).isNotNull() & F.col(dst).isNotNull()).distinct().checkpoint())
    links, before = edges.where("node != to"), None
    while (state := _fingerprint(links)) != before:
        before = state
        links = _small_star(_large_star(links)).checkpoint()
    roots = edges.select(F.explode(F.array("node", "to")).alias("node")).distinct()
    return (roots.join(links, "node", "left")
            .select("node", F.coalesce("to", "node").alias("component")))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest of the node and its neighbours."""
    both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    smallest = both.groupBy("node").agg(F.least("node", F.min("to")).alias("smallest"))
    return (both.join(smallest, "node").where("to > node")
            .select(F.col("to").alias("node"), F.col("smallest").alias("to")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("to").alias("smallest"))
    moved = (links.join(smallest, "node").where("to != smallest")
             .select(F.col("to").alias("node"), F.col("smallest").alias("to")))
    return moved.union(smallest.select("node", F.col("smallest").alias("to"))).distinct()
