"""Lloyd's k-means with fixed initial centres and an exact stopping rule.

Centres are model state of bounded size (one per initial centre), carried
between steps as literals, as in MLlib's k-means.  Each step is one pass
over the persisted points: every point is assigned under the previous and
the current centres in the same pass, so the number of points that change
centre comes out of the same aggregation that moves the centres.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _centre_array(centres: dict[int, tuple[float, float]]) -> Column:
    return F.array(*[F.struct(F.lit(float(x)).alias("x"), F.lit(float(y)).alias("y"), F.lit(int(cid)).alias("id"))
                     for cid, (x, y) in sorted(centres.items())])


def _assign(x: Column, y: Column, centres: dict[int, tuple[float, float]]) -> Column:
    """Id of the nearest centre by squared Euclidean distance; ties to the smaller id."""
    dists = F.transform(_centre_array(centres), lambda c: F.struct(
        (F.pow(x - c["x"], 2) + F.pow(y - c["y"], 2)).alias("d"), c["id"].alias("id")))
    return F.array_min(dists)["id"]


def lloyd(points: DataFrame, x: str, y: str, initial: dict[int, tuple[float, float]],
          max_steps: int = 100) -> list[tuple[int, float, float, int]]:
    """Runs k-means; returns ``(centre_id, x, y, n_points)`` per centre."""
    # Points at the same place always move together.
    pts = (points.groupBy(F.col(x).alias("x"), F.col(y).alias("y")).agg(F.count(F.lit(1)).alias("n"))
           .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        prev, cur = None, dict(initial)
        counts: dict[int, int] = {}
        for _ in range(max_steps):
            new_id = _assign(F.col("x"), F.col("y"), cur)
            changed = F.lit(1) if prev is None else (new_id != _assign(F.col("x"), F.col("y"), prev)).cast("int")
            stats = (pts.select(new_id.alias("cid"), "x", "y", "n", changed.alias("moved"))
                     .groupBy("cid").agg(F.sum(F.col("x") * F.col("n")).alias("sx"),
                                         F.sum(F.col("y") * F.col("n")).alias("sy"), F.sum("n").alias("n"), F.sum("moved").alias("moved"))
                     .collect())
            moved = sum(r["moved"] for r in stats)
            counts = {r["cid"]: r["n"] for r in stats}
            nxt = dict(cur)
            for r in stats:
                nxt[r["cid"]] = (r["sx"] / r["n"], r["sy"] / r["n"])
            if prev is not None and moved == 0:
                break
            prev, cur = cur, nxt
        return [(cid, cur[cid][0], cur[cid][1], counts.get(cid, 0)) for cid in sorted(cur)]
    finally:
        pts.unpersist()
