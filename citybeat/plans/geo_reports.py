"""Distances between reports and police stations, and where reports cluster.

Stations are a small dimension table (one row per station).  Equi-joins on
``prec = area`` are left to Catalyst, which broadcasts the station side when
its estimated size is under the broadcast threshold and falls back to a
shuffle join otherwise.  Nearest-station questions use the station list
operator in ``citybeat.operators.nearest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citybeat.functions.dates import leading_date
from citybeat.functions.geo import geodesic, geodesic_m, great_circle_m, valid_position
from citybeat.operators.distance import distance_summary
from citybeat.operators.nearest import (add_k_nearest_sites, add_nearest_site, add_nearest_site_geodesic,
                                        add_sites_within)
from citybeat.plans.common import SQL_OCC_DATE, SQL_VALID_POS, count_reports, sql_haversine, top_n
from citybeat.plans.geodesic_sql import vincenty_sql
from citybeat.plans.zips import SQL_ZIP5, parsed_income, report_zips
from citybeat.session import new_output_dir
from citybeat.sources.tables import crime_reports, geo_zip_lookup, police_stations, zip_income

FAR_FROM_STATION_M = 50_000.0
RADII_M = (1000.0, 2000.0, 5000.0)


def _stations(spark: SparkSession, root: str) -> DataFrame:
    return police_stations(spark, root).select(
        "station_id", "division", F.col("prec"), F.col("y").alias("st_lat"), F.col("x").alias("st_lon"))


def _handled_units(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (dr_no, area, lat, lon) whose area has a station, with that station."""
    units = crime_reports(spark, root).select("dr_no", "area", "lat", "lon").distinct()
    return units.join(_stations(spark, root), units.area == F.col("prec"))


def great_circle_distance(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle metres from each report position to the station of its area."""
    df = _handled_units(spark, root)
    dist = F.when(valid_position("lat", "lon"), great_circle_m("lat", "lon", "st_lat", "st_lon"))
    return df.select("dr_no", "area", "lat", "lon", dist.alias("distance_m"))


GREAT_CIRCLE_DISTANCE_SQL = f"""
SELECT u.dr_no, u.area, u.lat, u.lon,
       CASE WHEN {SQL_VALID_POS.replace('lat', 'u.lat').replace('lon', 'u.lon')} THEN {sql_haversine('u.lat', 'u.lon', 's.y', 's.x')} END AS distance_m
FROM (SELECT DISTINCT dr_no, area, lat, lon FROM crime_reports) u JOIN police_stations s ON s.prec = u.area
"""


def geodesic_distance(spark: SparkSession, root: str) -> DataFrame:
    """WGS-84 geodesic metres from each report to its area's station, with a status."""
    df = _handled_units(spark, root)
    g = F.when(valid_position("lat", "lon"), geodesic("lat", "lon", "st_lat", "st_lon")).otherwise(
        F.struct(F.lit(None).cast("double").alias("distance_m"), F.lit("invalid").alias("status")))
    return (df.withColumn("g", g)
            .select("dr_no", "area", "lat", "lon", F.col("g.distance_m").alias("distance_m"),
                    F.col("g.status").alias("distance_status")))


def distance_summary_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Per station: handled report points and the total, mean and largest whole-metre distance."""
    units = (crime_reports(spark, root).select("dr_no", "area", "lat", "lon").distinct()
             .where(valid_position("lat", "lon")).withColumnRenamed("area", "prec"))
    return distance_summary(units, police_stations(spark, root), ["prec"], "station_id")


DISTANCE_SUMMARY_BY_STATION_SQL = f"""
WITH u AS (SELECT DISTINCT dr_no, area, lat, lon FROM crime_reports WHERE {SQL_VALID_POS}),
d AS (SELECT s.station_id, CAST(round({sql_haversine('u.lat', 'u.lon', 's.y', 's.x')}) AS BIGINT) AS m
      FROM u JOIN police_stations s ON s.prec = u.area)
SELECT station_id, count(*) AS n_points, CAST(sum(m) AS BIGINT) AS total_m, sum(m) / count(*) AS mean_m, max(m) AS max_m
FROM d GROUP BY station_id
"""


def nearest_station(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct report position with its nearest station (great circle)."""
    units = crime_reports(spark, root).select("dr_no", "lat", "lon").distinct()
    return add_nearest_site(units, police_stations(spark, root), ["dr_no", "lat", "lon"])


def _sql_nearest(units: str, cols: str) -> str:
    return f"""
WITH u AS ({units}),
c AS (SELECT {cols}, s.station_id, {sql_haversine('u.lat', 'u.lon', 's.y', 's.x')} AS d,
             row_number() OVER (PARTITION BY {cols} ORDER BY {sql_haversine('u.lat', 'u.lon', 's.y', 's.x')}, s.station_id) AS k
      FROM u, police_stations s WHERE {SQL_VALID_POS.replace('lat', 'u.lat').replace('lon', 'u.lon')})"""


NEAREST_STATION_SQL = _sql_nearest("SELECT DISTINCT dr_no, lat, lon FROM crime_reports", "u.dr_no, u.lat, u.lon") + """
SELECT u.dr_no, u.lat, u.lon, c.station_id AS nearest_station_id, c.d AS distance_m
FROM (SELECT DISTINCT dr_no, lat, lon FROM crime_reports) u
LEFT JOIN (SELECT * FROM c WHERE k = 1) c ON u.dr_no = c.dr_no AND u.lat = c.lat AND u.lon = c.lon
"""


def nearest_station_k3(spark: SparkSession, root: str) -> DataFrame:
    """The three nearest stations of each valid report position, closest first."""
    units = (crime_reports(spark, root).select("dr_no", "lat", "lon").distinct()
             .where(valid_position("lat", "lon")))
    ranked = add_k_nearest_sites(units, police_stations(spark, root), ["dr_no", "lat", "lon"], 3)
    # posexplode_outer plus a filter on its output: a plain posexplode makes
    # Catalyst infer a non-empty filter that re-evaluates the distance array.
    return (ranked.select("dr_no", "lat", "lon", F.posexplode_outer("nearest").alias("pos", "c"))
            .where(F.col("pos").isNotNull())
            .select("dr_no", "lat", "lon", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("c.id").alias("station_id"), F.col("c.distance_m").alias("distance_m")))


NEAREST_STATION_K3_SQL = _sql_nearest(
    f"SELECT DISTINCT dr_no, lat, lon FROM crime_reports WHERE {SQL_VALID_POS}", "u.dr_no, u.lat, u.lon") + """
SELECT dr_no, lat, lon, CAST(k AS INT) AS rank, station_id, d AS distance_m FROM c WHERE k <= 3
"""


def station_pair_distances(spark: SparkSession, root: str) -> DataFrame:
    """Sphere and ellipsoid distances between every pair of stations (a < b).

    The result is inherently one row per pair of the small station table.
    """
    s = police_stations(spark, root)
    a = s.select(F.col("station_id").alias("station_a"), F.col("y").alias("lat_a"), F.col("x").alias("lon_a"))
    b = s.select(F.col("station_id").alias("station_b"), F.col("y").alias("lat_b"), F.col("x").alias("lon_b"))
    pairs = a.join(b, F.col("station_a") < F.col("station_b"))
    return pairs.select("station_a", "station_b",
                        great_circle_m("lat_a", "lon_a", "lat_b", "lon_b").alias("great_circle_m"),
                        geodesic_m("lat_a", "lon_a", "lat_b", "lon_b").alias("geodesic_m"))


def handling_vs_nearest_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Per area, reports handled by a station other than the nearest one."""
    st = police_stations(spark, root)
    units = crime_reports(spark, root).select("dr_no", "area", "lat", "lon").distinct().where(
        valid_position("lat", "lon"))
    handled = units.join(st.select(F.col("prec").alias("area")).distinct(), "area", "left_semi")
    near = add_nearest_site(handled, st, ["dr_no", "area", "lat", "lon"])
    near = near.join(st.select(F.col("station_id").alias("nearest_station_id"), F.col("prec").alias("near_prec")),
                     "nearest_station_id", "left")
    return (near.groupBy("area").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count(F.when(~F.col("near_prec").eqNullSafe(F.col("area")), 1)).alias("n_mismatch"))
        .withColumn("mismatch_share", F.col("n_mismatch") / F.col("n_reports")))


HANDLING_VS_NEAREST_MISMATCH_SQL = _sql_nearest(
    f"SELECT DISTINCT dr_no, area, lat, lon FROM crime_reports WHERE {SQL_VALID_POS} AND area IN (SELECT prec FROM police_stations)",
    "u.dr_no, u.area, u.lat, u.lon") + """
SELECT c.area, count(*) AS n_reports, count(*) FILTER (WHERE s.prec IS DISTINCT FROM c.area) AS n_mismatch,
       count(*) FILTER (WHERE s.prec IS DISTINCT FROM c.area) / count(*) AS mismatch_share
FROM c JOIN police_stations s ON s.station_id = c.station_id WHERE k = 1 GROUP BY c.area
"""


def reports_within_radius_of_station(spark: SparkSession, root: str) -> DataFrame:
    """Per station, distinct reports within 1, 2 and 5 km, whoever handled them."""
    st = police_stations(spark, root)
    units = (crime_reports(spark, root).select("dr_no", "lat", "lon").where(valid_position("lat", "lon"))
             .distinct())
    hits = add_sites_within(units, st, ["dr_no", "lat", "lon"], max(RADII_M)).select(
        "dr_no", F.col("id").alias("station_id"), F.col("distance_m").alias("d"))
    # A report is within r of a station when its closest position is; one
    # minimum per (station, report) replaces a distinct count per radius.
    closest = hits.groupBy("station_id", "dr_no").agg(F.min("d").alias("d"))
    counts = closest.groupBy("station_id").agg(*[
        F.count(F.when(F.col("d") <= r, 1)).alias(f"n_within_{int(r // 1000)}km") for r in RADII_M])
    return (st.select("station_id").join(counts, "station_id", "left")
            .select("station_id", *[F.coalesce(F.col(f"n_within_{int(r // 1000)}km"), F.lit(0)).cast("bigint")
                                    .alias(f"n_within_{int(r // 1000)}km") for r in RADII_M]))


REPORTS_WITHIN_RADIUS_OF_STATION_SQL = f"""
WITH u AS (SELECT DISTINCT dr_no, lat, lon FROM crime_reports WHERE {SQL_VALID_POS}),
d AS (SELECT s.station_id, u.dr_no, {sql_haversine('u.lat', 'u.lon', 's.y', 's.x')} AS m FROM u, police_stations s)
SELECT s.station_id,
       count(DISTINCT CASE WHEN m <= 1000 THEN dr_no END) AS n_within_1km,
       count(DISTINCT CASE WHEN m <= 2000 THEN dr_no END) AS n_within_2km,
       count(DISTINCT CASE WHEN m <= 5000 THEN dr_no END) AS n_within_5km
FROM police_stations s LEFT JOIN d USING (station_id) GROUP BY s.station_id
"""


def area_centroid_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per area and year: mean report position and its distance from the area's station."""
    df = crime_reports(spark, root).select("dr_no", "area", "date_occ", "lat", "lon").distinct()
    df = (df.where(valid_position("lat", "lon"))
            .withColumn("year", F.year(leading_date("date_occ"))).where("year IS NOT NULL"))
    centres = df.groupBy("area", "year").agg(F.count(F.lit(1)).alias("n_reports"),
                                             F.avg("lat").alias("center_lat"), F.avg("lon").alias("center_lon"))
    st = _stations(spark, root).select(F.col("prec").alias("area"), "st_lat", "st_lon")
    return (centres.join(st, "area", "left")
            .select("area", "year", "n_reports", "center_lat", "center_lon",
                    great_circle_m("center_lat", "center_lon", "st_lat", "st_lon").alias("station_distance_m")))


AREA_CENTROID_BY_YEAR_SQL = f"""
WITH u AS (SELECT DISTINCT dr_no, area, date_occ, lat, lon FROM crime_reports WHERE {SQL_VALID_POS}),
c AS (SELECT area, CAST(year({SQL_OCC_DATE}) AS INT) AS year, count(*) AS n_reports, avg(lat) AS center_lat, avg(lon) AS center_lon
      FROM u WHERE {SQL_OCC_DATE} IS NOT NULL GROUP BY 1, 2)
SELECT c.area, c.year, c.n_reports, c.center_lat, c.center_lon,
       {sql_haversine('c.center_lat', 'c.center_lon', 's.y', 's.x')} AS station_distance_m
FROM c LEFT JOIN police_stations s ON s.prec = c.area
"""


def coordinate_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per area and year, position units by quality: zero, invalid, far or ok."""
    df = crime_reports(spark, root).select("dr_no", "area", "date_occ", "lat", "lon").distinct()
    df = df.withColumn("year", F.year(leading_date("date_occ"))).where("year IS NOT NULL")
    st = _stations(spark, root).select(F.col("prec").alias("area"), "st_lat", "st_lon")
    df = df.join(st, "area", "left")
    lat, lon = F.col("lat"), F.col("lon")
    in_range = (lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))
    quality = (F.when((lat == 0.0) & (lon == 0.0), "zero")
                .when(~in_range, "invalid")
                .when(F.coalesce(great_circle_m("lat", "lon", "st_lat", "st_lon") > FAR_FROM_STATION_M, F.lit(False)), "far")
                .otherwise("ok"))
    return df.groupBy("area", "year", quality.alias("quality")).agg(F.count(F.lit(1)).alias("n_units"))


COORDINATE_QUALITY_AUDIT_SQL = f"""
WITH u AS (SELECT DISTINCT dr_no, area, date_occ, lat, lon FROM crime_reports),
y AS (SELECT *, CAST(year({SQL_OCC_DATE}) AS INT) AS year FROM u)
SELECT y.area, y.year,
  CASE WHEN lat = 0 AND lon = 0 THEN 'zero'
       WHEN lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) OR NOT (lat BETWEEN -90 AND 90) OR NOT (lon BETWEEN -180 AND 180) THEN 'invalid'
       WHEN s.station_id IS NOT NULL AND {sql_haversine('lat', 'lon', 's.y', 's.x')} > 50000 THEN 'far'
       ELSE 'ok' END AS quality, count(*) AS n_units
FROM y LEFT JOIN police_stations s ON s.prec = y.area WHERE y.year IS NOT NULL GROUP BY 1, 2, 3
"""


def firearm_units(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (dr_no, date_occ, area, lat, lon) of firearm reports with a valid position and date."""
    df = (crime_reports(spark, root)
          .where(F.col("weapon_used_cd").between(100, 199))
          .select("dr_no", "date_occ", "area", "lat", "lon").distinct())
    return (df.where(valid_position("lat", "lon"))
              .withColumn("year", F.year(leading_date("date_occ"))).where("year IS NOT NULL"))


def _firearm_handled(spark: SparkSession, root: str) -> DataFrame:
    units = firearm_units(spark, root)
    st = _stations(spark, root)
    return (units.join(st, units.area == st.prec)
            .withColumn("distance_km", geodesic_m("lat", "lon", "st_lat", "st_lon") / 1000.0))


def _firearm_nearest(spark: SparkSession, root: str) -> DataFrame:
    units = firearm_units(spark, root)
    st = police_stations(spark, root)
    near = add_nearest_site_geodesic(units, st, ["dr_no", "date_occ", "area", "lat", "lon"])
    return (near.withColumn("distance_km", F.col("distance_m") / 1000.0)
            .join(st.select(F.col("station_id").alias("nearest_station_id"), "division"), "nearest_station_id"))


def _avg_by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.avg("distance_km").alias("average_distance_km"),
                               F.count(F.lit(1)).alias("n_reports"))


def firearm_station_distance_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per year: firearm reports and their mean geodesic km to the handling station."""
    return _avg_by(_firearm_handled(spark, root), "year").select(
        F.col("year").cast("int"), "average_distance_km", "n_reports")


def firearm_station_distance_by_division(spark: SparkSession, root: str) -> DataFrame:
    """Per division: firearm reports it handled and their mean geodesic km to its station."""
    return _avg_by(_firearm_handled(spark, root), "division")


def firearm_nearest_station_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per year: firearm reports and their mean geodesic km to the nearest station."""
    return _avg_by(_firearm_nearest(spark, root), "year").select(
        F.col("year").cast("int"), "average_distance_km", "n_reports")


def firearm_nearest_station_by_division(spark: SparkSession, root: str) -> DataFrame:
    """Per division: firearm reports for which its station is the nearest, and their mean km."""
    return _avg_by(_firearm_nearest(spark, root), "division")


def distance_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of firearm distance to the handling station, per division.

    ``percentile_approx`` keeps a mergeable quantile sketch per division, so
    the aggregation combines map-side like a sum; accuracy 10,000 bounds the
    rank error by 0.01% of the count, well within the 1% allowed.
    """
    df = _firearm_handled(spark, root)
    q = F.percentile_approx("distance_km", [0.5, 0.9], 10000)
    return (df.groupBy("division").agg(F.count(F.lit(1)).alias("n_reports"), q.alias("q"))
            .select("division", "n_reports", F.col("q")[0].alias("median_km"), F.col("q")[1].alias("p90_km")))


def report_geo_enrichment(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """ZIP, income, handling-station distance and nearest station for every report position.

    The enriched table is written as Parquet partitioned by area under
    ``out_dir`` (a new folder under the shared folder by default) and read back.
    """
    units = crime_reports(spark, root).select("dr_no", "area", "lat", "lon").distinct()
    income = parsed_income(zip_income(spark, root)).select(F.col("zip_code").alias("_zip_num"), "median_income")
    st = police_stations(spark, root)
    handling = st.select(F.col("prec").alias("area"), F.col("y").alias("st_lat"), F.col("x").alias("st_lon"))
    df = (report_zips(units, geo_zip_lookup(spark, root))
          .join(income, F.col("zip5").cast("int") == F.col("_zip_num"), "left")
          .join(handling, "area", "left"))
    df = df.withColumn("handling_m", F.when(valid_position("lat", "lon"),
                                            great_circle_m("lat", "lon", "st_lat", "st_lon")))
    df = add_nearest_site(df, st, ["dr_no", "area", "lat", "lon"], dist_out="nearest_m")
    cols = ["dr_no", "area", "lat", "lon", "zip5", "median_income", "handling_m", "nearest_station_id", "nearest_m"]
    target = out_dir or new_output_dir(spark, "report_geo_enrichment")
    df.select(*cols).hint("rebalance", "area").write.mode("errorifexists").partitionBy("area").parquet(target)
    return spark.read.parquet(target).select(*cols)


REPORT_GEO_ENRICHMENT_SQL = f"""
WITH u AS (SELECT DISTINCT dr_no, area, lat, lon FROM crime_reports),
l AS (SELECT lat, lon, min({SQL_ZIP5}) AS zip5 FROM geo_zip_lookup GROUP BY lat, lon),
n AS (SELECT u.dr_no, u.area, u.lat, u.lon, s.station_id, {sql_haversine('u.lat', 'u.lon', 's.y', 's.x')} AS d,
             row_number() OVER (PARTITION BY u.dr_no, u.area, u.lat, u.lon ORDER BY {sql_haversine('u.lat', 'u.lon', 's.y', 's.x')}, s.station_id) AS k
      FROM u, police_stations s WHERE {SQL_VALID_POS.replace('lat', 'u.lat').replace('lon', 'u.lon')})
SELECT u.dr_no, u.area, u.lat, u.lon, l.zip5,
       CAST(nullif(regexp_replace(i.median_income, '[^0-9]', '', 'g'), '') AS BIGINT) AS median_income,
       CASE WHEN {SQL_VALID_POS.replace('lat', 'u.lat').replace('lon', 'u.lon')} THEN {sql_haversine('u.lat', 'u.lon', 'h.y', 'h.x')} END AS handling_m,
       n.station_id AS nearest_station_id, n.d AS nearest_m
FROM u LEFT JOIN l ON u.lat = l.lat AND u.lon = l.lon
LEFT JOIN zip_income i ON i.zip_code = CAST(l.zip5 AS INT)
LEFT JOIN police_stations h ON h.prec = u.area
LEFT JOIN n ON n.k = 1 AND n.dr_no = u.dr_no AND n.area = u.area AND n.lat = u.lat AND n.lon = u.lon
"""


GRID_CELL_DEGREES = 0.01
GRID_TOP = 10


def grid_cell_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the ten 0.01-degree map cells with most distinct reports."""
    df = crime_reports(spark, root).select("dr_no", "date_occ", "lat", "lon").where(valid_position("lat", "lon"))
    df = (df.withColumn("year", F.year(leading_date("date_occ"))).where("year IS NOT NULL")
            .withColumn("cell_lat", F.floor(F.col("lat") * 100).cast("bigint"))
            .withColumn("cell_lon", F.floor(F.col("lon") * 100).cast("bigint")))
    counts = count_reports(df, ["year", "cell_lat", "cell_lon"])
    ranked = top_n(counts, ["year"], [F.col("n_reports").desc(), F.col("cell_lat"), F.col("cell_lon")], GRID_TOP)
    return ranked.select(F.col("year").cast("int"), F.col("rank").cast("int"), "cell_lat", "cell_lon", "n_reports")


GRID_CELL_HOTSPOTS_SQL = f"""
WITH c AS (SELECT CAST(year({SQL_OCC_DATE}) AS INT) AS year, CAST(floor(lat * 100) AS BIGINT) AS cell_lat,
                  CAST(floor(lon * 100) AS BIGINT) AS cell_lon, count(DISTINCT dr_no) AS n_reports
           FROM crime_reports WHERE {SQL_VALID_POS} AND {SQL_OCC_DATE} IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY n_reports DESC, cell_lat, cell_lon) AS rank FROM c)
SELECT year, CAST(rank AS INT) AS rank, cell_lat, cell_lon, n_reports FROM r WHERE rank <= 10
"""


_SQL_FIREARM_UNITS = f"""SELECT DISTINCT dr_no, date_occ, area, lat, lon, CAST(year({SQL_OCC_DATE}) AS INT) AS year
    FROM crime_reports WHERE weapon_used_cd BETWEEN 100 AND 199 AND {SQL_VALID_POS} AND {SQL_OCC_DATE} IS NOT NULL"""

GEODESIC_DISTANCE_SQL = f"""
WITH p AS (SELECT u.dr_no, u.area, u.lat, u.lon, s.y, s.x,
                  {{'d': u.dr_no, 'a': u.area, 'la': u.lat, 'lo': u.lon}} AS k,
                  {SQL_VALID_POS.replace('lat', 'u.lat').replace('lon', 'u.lon')} AS ok
           FROM (SELECT DISTINCT dr_no, area, lat, lon FROM crime_reports) u JOIN police_stations s ON s.prec = u.area),
g AS ({vincenty_sql("SELECT k, lat AS lat1, lon AS lon1, y AS lat2, x AS lon2 FROM p WHERE ok")})
SELECT p.dr_no, p.area, p.lat, p.lon, CASE WHEN p.ok THEN g.distance_m END AS distance_m,
       CASE WHEN p.ok THEN g.status ELSE 'invalid' END AS distance_status
FROM p LEFT JOIN g ON p.ok AND g.k = p.k
"""

_SQL_FIREARM_HANDLED = f"""
WITH u AS ({_SQL_FIREARM_UNITS}),
p AS (SELECT u.*, s.division, s.y, s.x, {{'d': u.dr_no, 'o': u.date_occ, 'a': u.area, 'la': u.lat, 'lo': u.lon}} AS k
      FROM u JOIN police_stations s ON s.prec = u.area),
g AS ({vincenty_sql("SELECT k, lat AS lat1, lon AS lon1, y AS lat2, x AS lon2 FROM p")}),
d AS (SELECT p.year, p.division, g.distance_m / 1000.0 AS km FROM p JOIN g ON g.k = p.k)"""

FIREARM_STATION_DISTANCE_BY_YEAR_SQL = _SQL_FIREARM_HANDLED + """
SELECT year, avg(km) AS average_distance_km, count(*) AS n_reports FROM d GROUP BY year
"""
FIREARM_STATION_DISTANCE_BY_DIVISION_SQL = _SQL_FIREARM_HANDLED + """
SELECT division, avg(km) AS average_distance_km, count(*) AS n_reports FROM d GROUP BY division
"""

_SQL_FIREARM_NEAREST = f"""
WITH u AS ({_SQL_FIREARM_UNITS}),
p AS (SELECT u.*, s.station_id, s.division, s.y, s.x,
             {{'d': u.dr_no, 'o': u.date_occ, 'a': u.area, 'la': u.lat, 'lo': u.lon, 's': s.station_id}} AS k
      FROM u, police_stations s),
g AS ({vincenty_sql("SELECT k, lat AS lat1, lon AS lon1, y AS lat2, x AS lon2 FROM p")}),
r AS (SELECT p.*, g.distance_m, row_number() OVER (PARTITION BY p.dr_no, p.date_occ, p.area, p.lat, p.lon
                                                    ORDER BY g.distance_m, p.station_id) AS rn
      FROM p JOIN g ON g.k = p.k WHERE g.status = 'ok'),
d AS (SELECT year, division, distance_m / 1000.0 AS km FROM r WHERE rn = 1)"""

FIREARM_NEAREST_STATION_BY_YEAR_SQL = _SQL_FIREARM_NEAREST + """
SELECT year, avg(km) AS average_distance_km, count(*) AS n_reports FROM d GROUP BY year
"""
FIREARM_NEAREST_STATION_BY_DIVISION_SQL = _SQL_FIREARM_NEAREST + """
SELECT division, avg(km) AS average_distance_km, count(*) AS n_reports FROM d GROUP BY division
"""


STATION_PAIR_DISTANCES_SQL = f"""
WITH p AS (SELECT a.station_id AS station_a, b.station_id AS station_b, a.y AS lat1, a.x AS lon1, b.y AS lat2, b.x AS lon2,
                  {{'a': a.station_id, 'b': b.station_id}} AS k
           FROM police_stations a JOIN police_stations b ON a.station_id < b.station_id),
g AS ({vincenty_sql("SELECT k, lat1, lon1, lat2, lon2 FROM p")})
SELECT p.station_a, p.station_b, {sql_haversine('p.lat1', 'p.lon1', 'p.lat2', 'p.lon2')} AS great_circle_m,
       g.distance_m AS geodesic_m
FROM p JOIN g ON g.k = p.k
"""
