"""Nearest sites (police stations) for every point.

The site table is turned into one sorted array of ``(site_id, lat, lon)``
structs by an uncorrelated scalar subquery.  Spark evaluates the subquery
once and ships the array with the plan, so every point computes its
distances to all sites locally: no join, no shuffle of the point table and
no row per (point, site) pair.

The array has to fit comfortably in a task, so the number of sites is
checked first.  Every point computes a distance to every listed site, so
the list suits site tables of up to ``MAX_SITES`` rows; above that the
``add_*`` functions switch to the exact grid searches of
``citybeat.operators.nearest_grid``, whose work per point follows the
sites near it rather than all sites.  Police stations are a fixed dimension table
(one row per station), far below the bound.

Ties in distance go to the smaller site id: candidates are compared as
``(distance, site_id)`` structs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citybeat.functions.geo import great_circle_m, in_range, valid_position, vincenty_inverse

MAX_SITES = 2_000


@dataclass(frozen=True)
class SiteList:
    """The site array column (a scalar subquery) and its checked length."""
    col: Column
    size: int
# The ellipsoidal and spherical distances differ by less than 0.6% anywhere
# on Earth, so a site whose great-circle distance exceeds the smallest one
# by more than 2% can never be the geodesic nearest.
GEODESIC_PRUNE_FACTOR = 1.02
GEODESIC_PRUNE_SLACK_M = 1.0


def site_array(sites: DataFrame, id_col: str = "station_id", lat_col: str = "y", lon_col: str = "x",
               max_sites: int = MAX_SITES) -> SiteList:
    """All sites with a usable position as one array column, checked for size."""
    usable = sites.where(in_range(lat_col, lon_col))
    n = usable.count()
    if n > max_sites:
        raise ValueError(f"{n} sites exceed the per-task site list bound of {max_sites}; "
                         "split the site table by region before assigning nearest sites")
    col = usable.select(F.array_sort(F.collect_list(F.struct(
        F.col(id_col).alias("id"), F.col(lat_col).cast("double").alias("lat"),
        F.col(lon_col).cast("double").alias("lon"))))).scalar()
    return SiteList(col, n)


def _candidate(lat: Column, lon: Column, s: Column, with_position: bool) -> Column:
    fields = [great_circle_m(lat, lon, s["lat"], s["lon"]).alias("distance_m"), s["id"].alias("id")]
    if with_position:
        fields += [s["lat"].alias("lat"), s["lon"].alias("lon")]
    return F.struct(*fields)


def _ranked_candidates(lat: Column, lon: Column, sites: Column, size: int, with_position: bool = False) -> Column:
    """Array of ``(distance_m, id[, lat, lon])`` for every site, in site-id order."""
    return F.transform(sites, lambda s: _candidate(lat, lon, s, with_position))


def _attach(points: DataFrame, sites: SiteList) -> tuple[DataFrame, Column]:
    """Projects the site list into a column; lambdas may reference columns, not subqueries."""
    return points.withColumn("_sites", sites.col), F.col("_sites")


def with_nearest_site(points: DataFrame, sites: SiteList, lat: str = "lat", lon: str = "lon",
                      id_out: str = "nearest_station_id", dist_out: str = "distance_m") -> DataFrame:
    """Adds the nearest site id and its great-circle distance; NULL for invalid positions."""
    points, sites_col = _attach(points, sites)
    best = F.array_min(_ranked_candidates(F.col(lat), F.col(lon), sites_col, sites.size))
    ok = valid_position(lat, lon)
    return (points.withColumn("_best", F.when(ok, best)).drop("_sites")
            .withColumn(id_out, F.col("_best.id"))
            .withColumn(dist_out, F.col("_best.distance_m"))
            .drop("_best"))


def with_k_nearest_sites(points: DataFrame, sites: SiteList, k: int, lat: str = "lat", lon: str = "lon",
                         out: str = "nearest") -> DataFrame:
    """Adds an array of the k nearest ``(distance_m, id)``, closest first."""
    points, sites_col = _attach(points, sites)
    ranked = F.slice(F.sort_array(_ranked_candidates(F.col(lat), F.col(lon), sites_col, sites.size)), 1, k)
    return points.withColumn(out, F.when(valid_position(lat, lon), ranked)).drop("_sites")


def with_sites_within(points: DataFrame, sites: SiteList, radius_m: float, lat: str = "lat",
                      lon: str = "lon", out: str = "near_sites") -> DataFrame:
    """Adds the ``(distance_m, id)`` of every site within ``radius_m``."""
    points, sites_col = _attach(points, sites)
    within = F.filter(_ranked_candidates(F.col(lat), F.col(lon), sites_col, sites.size),
                      lambda c: c["distance_m"] <= radius_m)
    return points.withColumn(out, F.when(valid_position(lat, lon), within)).drop("_sites")


_NEAREST_TYPE = T.StructType([T.StructField("id", T.IntegerType()),
                              T.StructField("distance_m", T.DoubleType())])


@F.pandas_udf(_NEAREST_TYPE)
def _nearest_geodesic_udf(lat: pd.Series, lon: pd.Series, cand_id: pd.Series, cand_lat: pd.Series,
                          cand_lon: pd.Series) -> pd.DataFrame:
    n = len(lat)
    counts = np.fromiter((0 if c is None else len(c) for c in cand_id), dtype=np.int64, count=n)
    out_id = np.full(n, -1, dtype=np.int64)
    out_d = np.full(n, np.nan)
    total = int(counts.sum())
    if total:
        ids = np.concatenate([np.asarray(c, dtype=np.int64) for c in cand_id if c is not None and len(c)])
        slat = np.concatenate([np.asarray(c, dtype=np.float64) for c in cand_lat if c is not None and len(c)])
        slon = np.concatenate([np.asarray(c, dtype=np.float64) for c in cand_lon if c is not None and len(c)])
        plat = np.repeat(lat.to_numpy(dtype=np.float64, na_value=np.nan), counts)
        plon = np.repeat(lon.to_numpy(dtype=np.float64, na_value=np.nan), counts)
        dist, conv = vincenty_inverse(plat, plon, slat, slon)
        dist = np.where(conv, dist, np.inf)
        row = np.repeat(np.arange(n), counts)
        order = np.lexsort((ids, dist, row))          # by row, then distance, then id
        first = order[np.r_[True, row[order][1:] != row[order][:-1]]]
        finite = np.isfinite(dist[first])
        out_id[row[first][finite]] = ids[first][finite]
        out_d[row[first][finite]] = dist[first][finite]
    res = pd.DataFrame({"id": pd.array(np.where(out_id >= 0, out_id, 0), dtype="Int64"), "distance_m": out_d})
    res.loc[out_id < 0, ["id", "distance_m"]] = None
    return res


def with_nearest_site_geodesic(points: DataFrame, sites: SiteList, lat: str = "lat", lon: str = "lon",
                               id_out: str = "nearest_station_id", dist_out: str = "distance_m") -> DataFrame:
    """Adds the geodesic-nearest site and its WGS-84 distance in metres.

    Great-circle distances to all sites are computed JVM-side; only sites
    within ``GEODESIC_PRUNE_FACTOR`` of the smallest one (usually one or two)
    are passed to the vectorised Vincenty UDF, which picks the closest.
    Candidates and their bound are projected into columns first, so the
    pruning lambda compares against a value instead of recomputing it.
    """
    points, sites_col = _attach(points, sites)
    la, lo = F.col(lat), F.col(lon)
    cands = _ranked_candidates(la, lo, sites_col, sites.size, with_position=True)
    ok = valid_position(lat, lon)
    staged = (points.withColumn("_all", F.when(ok, cands)).drop("_sites")
              .withColumn("_bound", F.array_min("_all")["distance_m"] * GEODESIC_PRUNE_FACTOR
                          + GEODESIC_PRUNE_SLACK_M)
              .withColumn("_cands", F.filter("_all", lambda c: c["distance_m"] <= F.col("_bound")))
              .drop("_all", "_bound"))
    # Marked non-deterministic so Catalyst never copies the UDF into a pushed-down
    # predicate (for example the not-null filter it infers for a later join),
    # which would run Vincenty twice per row.
    nearest = _nearest_geodesic_udf.asNondeterministic()(la, lo, F.col("_cands.id"), F.col("_cands.lat"),
                                                          F.col("_cands.lon"))
    return (staged.withColumn("_best", F.when(ok, nearest))
            .withColumn(id_out, F.col("_best.id"))
            .withColumn(dist_out, F.col("_best.distance_m"))
            .drop("_cands", "_best"))


def _usable_count(sites: DataFrame, lat_col: str, lon_col: str) -> int:
    return sites.where(in_range(lat_col, lon_col)).count()


def add_nearest_site(points: DataFrame, sites: DataFrame, keys: list[str], lat: str = "lat", lon: str = "lon",
                     id_col: str = "station_id", site_lat: str = "y", site_lon: str = "x",
                     id_out: str = "nearest_station_id", dist_out: str = "distance_m",
                     max_sites: int = MAX_SITES) -> DataFrame:
    """Nearest site by great-circle distance, choosing the method by the size of the site table.

    ``keys`` identify a point row (used only by the grid search).
    """
    from citybeat.operators.nearest_grid import nearest_by_grid
    if _usable_count(sites, site_lat, site_lon) <= max_sites:
        return with_nearest_site(points, site_array(sites, id_col, site_lat, site_lon, max_sites), lat, lon,
                                 id_out, dist_out)
    return nearest_by_grid(points, keys, sites, lat=lat, lon=lon, id_col=id_col, site_lat=site_lat,
                           site_lon=site_lon, id_out=id_out, dist_out=dist_out)


def add_k_nearest_sites(points: DataFrame, sites: DataFrame, keys: list[str], k: int, lat: str = "lat",
                        lon: str = "lon", id_col: str = "station_id", site_lat: str = "y", site_lon: str = "x",
                        out: str = "nearest", max_sites: int = MAX_SITES) -> DataFrame:
    """The k nearest sites as ``(distance_m, id)``, choosing the method by the size of the site table."""
    from citybeat.operators.nearest_grid import k_nearest_by_grid
    if _usable_count(sites, site_lat, site_lon) <= max_sites:
        return with_k_nearest_sites(points, site_array(sites, id_col, site_lat, site_lon, max_sites), k, lat, lon,
                                    out)
    return k_nearest_by_grid(points, keys, sites, k, lat=lat, lon=lon, id_col=id_col, site_lat=site_lat,
                             site_lon=site_lon, out=out)


def add_sites_within(points: DataFrame, sites: DataFrame, keys: list[str], radius_m: float, lat: str = "lat",
                     lon: str = "lon", id_col: str = "station_id", site_lat: str = "y", site_lon: str = "x",
                     max_sites: int = MAX_SITES) -> DataFrame:
    """``keys..., id, distance_m`` for every site within ``radius_m`` of each valid point."""
    from citybeat.operators.nearest_grid import sites_within_by_grid
    if _usable_count(sites, site_lat, site_lon) <= max_sites:
        near = with_sites_within(points.select(*keys, lat, lon), site_array(sites, id_col, site_lat, site_lon,
                                                                             max_sites), radius_m, lat, lon)
        return (near.select(*keys, F.explode_outer("near_sites").alias("c")).where(F.col("c").isNotNull())
                .select(*keys, F.col("c.id").alias("id"), F.col("c.distance_m").alias("distance_m")))
    return sites_within_by_grid(points, keys, sites, radius_m, lat, lon, id_col, site_lat, site_lon)


def add_nearest_site_geodesic(points: DataFrame, sites: DataFrame, keys: list[str], lat: str = "lat",
                              lon: str = "lon", id_col: str = "station_id", site_lat: str = "y",
                              site_lon: str = "x", id_out: str = "nearest_station_id",
                              dist_out: str = "distance_m", max_sites: int = MAX_SITES) -> DataFrame:
    """Geodesic-nearest site, choosing the candidate search by the size of the site table."""
    from citybeat.operators.nearest_grid import k_nearest_by_grid
    if _usable_count(sites, site_lat, site_lon) <= max_sites:
        return with_nearest_site_geodesic(points, site_array(sites, id_col, site_lat, site_lon, max_sites),
                                          lat, lon, id_out, dist_out)
    cands = k_nearest_by_grid(points, keys, sites, 1, lat=lat, lon=lon, id_col=id_col, site_lat=site_lat,
                              site_lon=site_lon, out="_cands", within_factor=GEODESIC_PRUNE_FACTOR,
                              within_slack_m=GEODESIC_PRUNE_SLACK_M)
    nearest = _nearest_geodesic_udf.asNondeterministic()(
        F.col(lat), F.col(lon), F.col("_cands.id"), F.col("_cands.lat"), F.col("_cands.lon"))
    return (cands.withColumn("_best", F.when(valid_position(lat, lon), nearest))
            .withColumn(id_out, F.col("_best.id")).withColumn(dist_out, F.col("_best.distance_m"))
            .drop("_cands", "_best"))
