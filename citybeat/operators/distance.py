"""Distances between coordinate pairs of a table, and per-site distance summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citybeat.functions.geo import geodesic, great_circle_m, in_range, valid_position


def great_circle_distance(df: DataFrame, origin: tuple[str, str], dest: tuple[str, str],
                          out: str = "distance_m") -> DataFrame:
    """Adds the great-circle metres between two (lat, lon) column pairs; NULL unless both are valid."""
    ok = valid_position(*origin) & in_range(*dest)
    return df.withColumn(out, F.when(ok, great_circle_m(origin[0], origin[1], dest[0], dest[1])))


def geodesic_distance(df: DataFrame, origin: tuple[str, str], dest: tuple[str, str],
                      out: str = "distance_m") -> DataFrame:
    """Adds WGS-84 geodesic metres and ``<out>_status`` (ok, invalid or not_converged)."""
    ok = valid_position(*origin) & in_range(*dest)
    g = F.when(ok, geodesic(origin[0], origin[1], dest[0], dest[1])).otherwise(
        F.struct(F.lit(None).cast("double").alias("distance_m"), F.lit("invalid").alias("status")))
    return (df.withColumn("_g", g).withColumn(out, F.col("_g.distance_m"))
              .withColumn(f"{out}_status", F.col("_g.status")).drop("_g"))


def distance_summary(points: DataFrame, sites: DataFrame, on: list[str], site_id: str,
                     point_pos: tuple[str, str] = ("lat", "lon"), site_pos: tuple[str, str] = ("y", "x"),
                     method: str = "great_circle") -> DataFrame:
    """Per site: points assigned to it and the total, mean and largest whole-metre distance.

    Points join their site on ``on``; points without a site, or with a NULL
    distance, are left out.  Each distance is rounded to whole metres (halves
    away from zero) before summing, so totals do not depend on how the rows
    are partitioned.
    """
    joined = points.join(sites.select(*on, site_id, F.col(site_pos[0]).alias("_slat"),
                                      F.col(site_pos[1]).alias("_slon")), on)
    add = great_circle_distance if method == "great_circle" else geodesic_distance
    d = add(joined, point_pos, ("_slat", "_slon"), out="_d").where(F.col("_d").isNotNull())
    d = d.withColumn("_m", F.round("_d", 0).cast("bigint"))
    return (d.groupBy(site_id).agg(F.count(F.lit(1)).alias("n_points"), F.sum("_m").alias("total_m"),
                                   F.max("_m").alias("max_m"))
            .select(site_id, "n_points", "total_m", (F.col("total_m") / F.col("n_points")).alias("mean_m"), "max_m"))
