"""Exact k-nearest sites for site tables too large to ship with every task.

Positions become points in 3-D (metres from the Earth's centre).  At a
level with cube edge ``E`` each point probes its own cube and, per axis, the
neighbour on its nearer side: 8 cubes that contain every site within chord
distance ``E / 2``.  A point whose k-th best candidate lies within that
radius has its exact answer (any closer site would have been probed);
the rest move to the next level with the edge doubled.  Points in dense
areas finish at the first levels, and each level only handles the points
still open, so the work follows the data rather than points x sites.
Once ``E / 2`` exceeds the Earth's diameter every site is a candidate and
every point is resolved.

Open points are checkpointed between levels to the session's checkpoint
folder, which keeps lineage short and makes a level the unit of recovery.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citybeat.functions.geo import EARTH_RADIUS_M, great_circle_m, in_range, valid_position
from citybeat.session import shared_dir

START_EDGE_M = 2_000.0


def _xyz(lat: Column, lon: Column) -> list[Column]:
    phi, lam = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_M)
    return [r * F.cos(phi) * F.cos(lam), r * F.cos(phi) * F.sin(lam), r * F.sin(phi)]


def _chord_of(arc_m: Column) -> Column:
    return F.lit(2 * EARTH_RADIUS_M) * F.sin(arc_m / F.lit(2 * EARTH_RADIUS_M))


def _with(points: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on the keys, where NULL matches NULL."""
    found = found.withColumnsRenamed({k: f"_key_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    return points.join(found, same, "left").drop(*[f"_key_{k}" for k in keys])


def k_nearest_by_grid(points: DataFrame, keys: list[str], sites: DataFrame, k: int,
                      lat: str = "lat", lon: str = "lon", id_col: str = "station_id",
                      site_lat: str = "y", site_lon: str = "x", out: str = "nearest",
                      start_edge_m: float = START_EDGE_M, within_factor: float | None = None,
                      within_slack_m: float = 0.0) -> DataFrame:
    """Adds an array of the k nearest ``(distance_m, id, lat, lon)`` (closest first, ties to the smaller id).

    ``keys`` must identify a point row.  Invalid positions get NULL.  Sites
    with an invalid position are ignored.  With ``within_factor`` the array
    instead holds every site whose distance is at most ``within_factor``
    times the k-th smallest plus ``within_slack_m`` (a point is then resolved
    only once that whole radius has been probed).
    """
    shared_dir(points.sparkSession)
    st = sites.where(in_range(site_lat, site_lon)).select(
        F.col(id_col).alias("_sid"), F.col(site_lat).alias("_slat"), F.col(site_lon).alias("_slon"))
    st = st.select("*", *[c.alias(f"_s{a}") for c, a in zip(_xyz(F.col("_slat"), F.col("_slon")), "xyz")]).checkpoint()
    n_sites = st.count()
    want = min(k, n_sites)
    pts = points.select(*keys, F.col(lat).alias("_lat"), F.col(lon).alias("_lon")).where(
        valid_position("_lat", "_lon"))
    pending = pts.select("*", *[c.alias(f"_p{a}") for c, a in zip(_xyz(F.col("_lat"), F.col("_lon")), "xyz")])
    found = []
    edge = start_edge_m
    while want > 0:
        last = edge / 2 >= 2 * EARTH_RADIUS_M
        probe = pending
        for a in "xyz":
            cell = F.floor(F.col(f"_p{a}") / edge)
            off = F.col(f"_p{a}") - cell * edge
            probe = probe.withColumn(f"_c{a}", F.explode(F.array(cell, F.when(off < edge / 2, cell - 1)
                                                                 .otherwise(cell + 1))))
        site_cells = st.select("_sid", "_slat", "_slon",
                               *[F.floor(F.col(f"_s{a}") / edge).alias(f"_c{a}") for a in "xyz"])
        cand = probe.join(site_cells, ["_cx", "_cy", "_cz"]).select(
            *keys, F.struct(great_circle_m("_lat", "_lon", "_slat", "_slon").alias("distance_m"),
                            F.col("_sid").alias("id"), F.col("_slat").alias("lat"),
                            F.col("_slon").alias("lon")).alias("_c"))
        if not last:
            # Only sites inside the guaranteed radius can settle a point at this level.
            cand = cand.where(_chord_of(F.col("_c.distance_m")) <= edge / 2)
        ranked = F.sort_array(F.collect_list("_c"))
        if within_factor is None and want == 1:
            # A single nearest site is a plain minimum, which combines map-side.
            best = cand.groupBy(*keys).agg(F.array(F.min("_c")).alias("_best"))
            reach = F.element_at("_best", -1)["distance_m"]
            enough = F.size("_best") == want
        elif within_factor is None:
            best = cand.groupBy(*keys).agg(F.slice(ranked, 1, want).alias("_best"))
            reach = F.element_at("_best", -1)["distance_m"]
            enough = F.size("_best") == want
        else:
            best = (cand.groupBy(*keys).agg(ranked.alias("_all"))
                    .withColumn("_bound", F.element_at("_all", want)["distance_m"] * within_factor + within_slack_m)
                    .withColumn("_best", F.filter("_all", lambda c: c["distance_m"] <= F.col("_bound")))
                    .drop("_all"))
            reach = F.col("_bound")
            enough = F.size("_best") >= want
        done_here = enough & ((_chord_of(reach) <= edge / 2) | F.lit(last))
        level = (_with(pending, best, keys)
                 .withColumn("_done", F.coalesce(done_here, F.lit(False))).checkpoint())
        found.append(level.where("_done").select(*keys, "_best"))
        pending = level.where("NOT _done").drop("_best", "_done", "_bound")
        if last or pending.limit(1).count() == 0:
            break
        edge *= 2
    if not found:
        return points.withColumn(out, F.lit(None).cast(
            "array<struct<distance_m:double,id:int,lat:double,lon:double>>"))
    result = found[0]
    for f in found[1:]:
        result = result.unionByName(f)
    return _with(points, result.withColumnRenamed("_best", out), keys)


def nearest_by_grid(points: DataFrame, keys: list[str], sites: DataFrame, lat: str = "lat", lon: str = "lon",
                    id_out: str = "nearest_station_id", dist_out: str = "distance_m", **kw) -> DataFrame:
    """The nearest site and its great-circle distance, by the grid search."""
    out = k_nearest_by_grid(points, keys, sites, 1, lat=lat, lon=lon, out="_nn", **kw)
    return (out.withColumn(id_out, F.col("_nn")[0]["id"]).withColumn(dist_out, F.col("_nn")[0]["distance_m"])
            .drop("_nn"))


def grid_levels(start_edge_m: float = START_EDGE_M) -> int:
    """Number of levels before the last one covers the globe."""
    return int(math.ceil(math.log2(4 * EARTH_RADIUS_M / start_edge_m))) + 1


def sites_within_by_grid(points: DataFrame, keys: list[str], sites: DataFrame, radius_m: float,
                         lat: str = "lat", lon: str = "lon", id_col: str = "station_id",
                         site_lat: str = "y", site_lon: str = "x") -> DataFrame:
    """``keys..., id, distance_m`` for every (point, site) pair within ``radius_m``.

    A fixed-radius cell join: sites keep their cube of edge ``2 r`` and
    points probe their own cube and the near neighbour per axis (8 keys), so
    each qualifying pair meets exactly once and far pairs never meet.
    """
    edge = 2.0 * radius_m * 1.0001
    st = sites.where(in_range(site_lat, site_lon)).select(
        F.col(id_col).alias("id"), F.col(site_lat).alias("_slat"), F.col(site_lon).alias("_slon"))
    st = st.select("*", *[F.floor(c / edge).alias(f"_c{a}") for c, a in zip(_xyz(F.col("_slat"), F.col("_slon")), "xyz")])
    pts = points.select(*keys, F.col(lat).alias("_lat"), F.col(lon).alias("_lon")).where(
        valid_position("_lat", "_lon"))
    for c, a in zip(_xyz(F.col("_lat"), F.col("_lon")), "xyz"):
        cell = F.floor(c / edge)
        pts = pts.withColumn(f"_c{a}", F.explode(F.array(cell, F.when(c - cell * edge < edge / 2, cell - 1)
                                                         .otherwise(cell + 1))))
    pairs = pts.join(st, ["_cx", "_cy", "_cz"])
    dist = great_circle_m("_lat", "_lon", "_slat", "_slon")
    return pairs.select(*keys, "id", dist.alias("distance_m")).where(F.col("distance_m") <= radius_m)
