"""Pairs of events close in space and time, by an equi-join on space-time cells.

Positions become points on the sphere in 3-D (metres from the Earth's
centre).  Two events within great-circle distance ``d`` are within chord
distance ``d`` too, so they lie in the same or adjacent cubes of a 3-D grid
with edge ``2d``; days are cut into buckets of ``2t`` for a time limit of
``t`` days.  One side of the join keeps its own cell; the other side is
copied to the adjacent cell on the near side of each axis and to the
adjacent time bucket on the near side: exactly 2 x 2 x 2 x 2 = 16 keys per
event, independent of the data.  Every qualifying ordered pair then meets
under exactly one key, and the exact distance and day gap are checked after
the join.  This works anywhere on the globe, including the poles and the
antimeridian, and never compares events that are far apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citybeat.functions.geo import EARTH_RADIUS_M, great_circle_m

_SLACK = 1.0001   # widens cells slightly so rounding never drops a pair at the limit


def _axis_cells(coord: Column, edge: float, reach: float) -> tuple[Column, Column]:
    """(own cell, array of own and near-side neighbour cell) along one axis."""
    cell = F.floor(coord / edge)
    offset = coord - cell * edge
    near = F.when(offset < reach, cell - 1).otherwise(cell + 1)
    return cell, F.array(cell, near)


def near_pairs(events: DataFrame, id_col: str, lat: str, lon: str, day: str,
               max_m: float, max_days: int) -> DataFrame:
    """Pairs of distinct ids (a < b) with some events within ``max_m`` metres and ``max_days`` days.

    ``events`` holds valid positions and a DATE column ``day``.  Returns
    ``id_a, id_b, distance_m, days_apart`` with the smallest distance and the
    smallest day gap over the event pairs that qualify.
    """
    reach = max_m * _SLACK
    edge = 2.0 * reach
    width = 2 * max_days
    phi, lam = F.radians(F.col(lat)), F.radians(F.col(lon))
    xyz = {"x": F.lit(EARTH_RADIUS_M) * F.cos(phi) * F.cos(lam),
           "y": F.lit(EARTH_RADIUS_M) * F.cos(phi) * F.sin(lam),
           "z": F.lit(EARTH_RADIUS_M) * F.sin(phi)}
    ev = events.select(F.col(id_col).alias("id"), F.col(lat).alias("lat"), F.col(lon).alias("lon"),
                       F.unix_date(F.col(day)).alias("d"))
    own, spread = {}, {}
    for axis, c in xyz.items():
        own[axis], spread[axis] = _axis_cells(c, edge, reach)
    tb = F.floor(F.col("d") / width)
    t_off = F.col("d") - tb * width
    own["t"] = tb
    spread["t"] = F.array(tb, F.when(t_off < max_days, tb - 1).otherwise(tb + 1))

    left = ev.select("id", "lat", "lon", "d", *[own[k].alias(f"k{k}") for k in ("x", "y", "z", "t")])
    right = ev.select(F.col("id").alias("id_b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"),
                      F.col("d").alias("d_b"), *[spread[k].alias(f"s{k}") for k in ("x", "y", "z", "t")])
    for k in ("x", "y", "z", "t"):
        right = right.withColumn(f"k{k}", F.explode(f"s{k}")).drop(f"s{k}")
    joined = left.join(right, ["kx", "ky", "kz", "kt"]).where(F.col("id") < F.col("id_b"))
    dist = great_circle_m("lat", "lon", "lat_b", "lon_b")
    gap = F.abs(F.col("d") - F.col("d_b"))
    hits = joined.select(F.col("id").alias("id_a"), "id_b", dist.alias("dist"), gap.alias("gap")).where(
        (F.col("dist") <= max_m) & (F.col("gap") <= max_days))
    return hits.groupBy("id_a", "id_b").agg(F.min("dist").alias("distance_m"),
                                            F.min("gap").cast("int").alias("days_apart"))
