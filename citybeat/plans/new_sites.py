"""Where one further police station would be closest to most reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citybeat.functions.geo import EARTH_RADIUS_M, great_circle_m
from citybeat.operators.nearest import add_nearest_site
from citybeat.plans.common import SQL_VALID_POS, sql_haversine, valid_pos
from citybeat.session import new_output_dir
from citybeat.sources.tables import crime_reports, police_stations

CELLS_PER_DEGREE = 100
AROUND = 360 * CELLS_PER_DEGREE
FARTHEST_M = 50_000.0


def site_gains(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """``cell_lat, cell_lon, n_closer, saved_m`` for the centre of every cell that holds a report.

    A report gains from sites nearer than its nearest station, so that distance
    is its search radius: it is sent to the cells within it and to no others.
    Reports at one position count together, and what a site gains is summed
    before the shuffle.  Reports too far from every station are left out.
    """
    places = (valid_pos(reports).select("dr_no", "lat", "lon").distinct()
              .groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n")))
    near = add_nearest_site(places, stations, ["lat", "lon"]).where(F.col("distance_m") <= FARTHEST_M)
    path = new_output_dir(reports.sparkSession, "places")
    near.select("lat", "lon", "n", "distance_m").write.parquet(path)
    near = reports.sparkSession.read.parquet(path)

    cell = lambda degrees: F.floor(degrees * CELLS_PER_DEGREE)
    reach = F.col("distance_m") / EARTH_RADIUS_M * 1.0001
    up = F.degrees(reach)
    # How far a circle reaches east and west; around a pole, all the way.
    at_pole = F.abs("lat") + up >= 90
    wide = F.when(at_pole, 180.0).otherwise(F.degrees(F.asin(F.least(F.lit(1.0), F.sin(reach) / F.cos(F.radians("lat"))))))
    west, east = cell(F.col("lon") - wide) - 1, cell(F.col("lon") + wide) + 1
    met = (near.withColumn("west", west).withColumn("east", F.least(east, west + AROUND - 1))
           .withColumn("cell_lat", F.explode(F.sequence(cell(F.col("lat") - up) - 1, cell(F.col("lat") + up) + 1)))
           .withColumn("meridian", F.explode(F.sequence("west", "east"))))
    turned = lambda lon: F.pmod(lon + AROUND // 2, F.lit(AROUND))  # the same for both sides of the date line
    centre = lambda c: (c + 0.5) / CELLS_PER_DEGREE
    to_site = great_circle_m("lat", "lon", centre(F.col("cell_lat")), centre(F.col("meridian") - AROUND // 2))
    gains = (met.withColumn("meridian", turned(F.col("meridian"))).withColumn("gain", F.col("distance_m") - to_site)
             .where("gain > 0").groupBy("cell_lat", "meridian")
             .agg(F.sum("n").alias("n_closer"), F.sum(F.col("n") * F.col("gain")).alias("saved_m")))
    sites = near.select(cell(F.col("lat")).alias("cell_lat"), cell(F.col("lon")).alias("cell_lon")).distinct()
    return (sites.withColumn("meridian", turned(F.col("cell_lon"))).join(gains, ["cell_lat", "meridian"], "left")
            .select("cell_lat", "cell_lon", F.coalesce("n_closer", F.lit(0)).alias("n_closer"),
                    F.coalesce("saved_m", F.lit(0.0)).alias("saved_m")))


def new_station_sites(spark: SparkSession, root: str) -> DataFrame:
    """Gains of every possible site over the present stations."""
    return site_gains(crime_reports(spark, root), police_stations(spark, root))


NEW_STATION_SITES_SQL = f"""
WITH r AS (SELECT DISTINCT dr_no, lat, lon FROM crime_reports WHERE {SQL_VALID_POS}),
near AS (SELECT dr_no, lat, lon, min({sql_haversine('lat', 'lon', 'y', 'x')}) AS d FROM r CROSS JOIN police_stations
         GROUP BY ALL HAVING d <= {FARTHEST_M}),
sites AS (SELECT DISTINCT CAST(floor(lat * 100) AS BIGINT) AS a, CAST(floor(lon * 100) AS BIGINT) AS o FROM near),
gains AS (SELECT a, o, d - {sql_haversine('lat', 'lon', '(a + 0.5) / 100', '(o + 0.5) / 100')} AS g FROM sites CROSS JOIN near)
SELECT a AS cell_lat, o AS cell_lon, count(*) FILTER (WHERE g > 0) AS n_closer,
       coalesce(sum(g) FILTER (WHERE g > 0), 0) AS saved_m FROM gains GROUP BY a, o
"""
