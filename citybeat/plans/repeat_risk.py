"""Whether burglaries follow each other in space and time more often than by chance: a Knox test table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citybeat.operators.spacetime import near_pairs
from citybeat.plans.common import SQL_OCC_DATE, SQL_VALID_POS, sql_haversine
from citybeat.plans.near_repeat import burglary_events
from citybeat.session import shared_dir
from citybeat.sources.tables import crime_reports

METRES = [100, 200, 300, 400]   # and 0 for the same position
DAYS = [7, 14, 21, 28]


def _band(value: Column, limits: list[int]) -> Column:
    """The smallest limit that is at least the value; null beyond the last."""
    return F.coalesce(*[F.when(value <= limit, F.lit(limit)) for limit in limits])


def _close_pairs(counts: DataFrame, max_days: int) -> DataFrame:
    """``distance_band, days_band, pairs`` over counts ``n`` per ``lat, lon, day``."""
    pairs = near_pairs(counts.withColumn("id", F.struct("lat", "lon", "day", "n")), "id", "lat", "lon", "day", METRES[-1], max_days)
    same_place = (F.col("id_a.lat") == F.col("id_b.lat")) & (F.col("id_a.lon") == F.col("id_b.lon"))
    apart = pairs.select(F.when(same_place, 0).otherwise(_band(F.col("distance_m"), METRES)).alias("distance_band"),
                         _band(F.col("days_apart"), DAYS).alias("days_band"), (F.col("id_a.n") * F.col("id_b.n")).alias("pairs"))
    together = counts.select(F.lit(0), F.lit(DAYS[0]), F.expr("n * (n - 1) div 2"))
    return apart.union(together).groupBy("distance_band", "days_band").agg(F.sum("pairs").alias("pairs"))


def repeat_risk(reports: DataFrame) -> DataFrame:
    """``distance_band, days_band, n_observed, n_expected, ratio`` for each of the 20 combinations.

    Expected are the pairs that there would be if distance and delay had nothing
    to do with each other.  Burglaries are counted per position and day first:
    pairs in a days band then follow from counts per day, and those in a distance
    band from counts per position, so no list of all pairs is ever made.
    """
    shared_dir(reports.sparkSession)
    events = burglary_events(reports).groupBy("dr_no").agg(F.min(F.struct("day", "lat", "lon")).alias("first")).select("first.*")
    counts = events.groupBy("lat", "lon", "day").agg(F.count(F.lit(1)).alias("n")).checkpoint()

    places = counts.groupBy("lat", "lon").agg(F.sum("n").alias("n")).withColumn("day", F.lit("2000-01-01").cast("date"))
    by_distance = _close_pairs(places, 1).select("distance_band", F.col("pairs").alias("at_distance"))
    days = counts.groupBy("day").agg(F.sum("n").alias("n"))
    later = days.select(F.explode(F.sequence(F.lit(0), F.lit(DAYS[-1]))).alias("gap"), F.expr("date_sub(day, gap)").alias("day"),
                        F.col("n").alias("n_later"))
    in_days = F.when(F.col("gap") == 0, F.expr("n * (n - 1) div 2")).otherwise(F.col("n") * F.col("n_later"))
    by_days = (days.join(later, "day").groupBy(_band(F.col("gap"), DAYS).alias("days_band"))
               .agg(F.sum(in_days).alias("in_days")))
    total = counts.agg(F.sum("n").alias("n")).first()["n"] or 0
    all_pairs = total * (total - 1) // 2

    bands = reports.sparkSession.createDataFrame([(m, d) for m in [0, *METRES] for d in DAYS], "distance_band int, days_band int")
    found = (bands.join(_close_pairs(counts, DAYS[-1]), ["distance_band", "days_band"], "left")
             .join(by_distance, "distance_band", "left").join(by_days, "days_band", "left").na.fill(0))
    expected = F.col("at_distance").cast("double") * F.col("in_days") / float(max(all_pairs, 1))
    return (found.select("distance_band", "days_band", F.col("pairs").alias("n_observed"), expected.alias("n_expected"))
            .withColumn("ratio", F.when(F.col("n_expected") > 0, F.col("n_observed") / F.col("n_expected"))))


def near_repeat_risk(spark: SparkSession, root: str) -> DataFrame:
    """The table for all burglaries."""
    return repeat_risk(crime_reports(spark, root))


NEAR_REPEAT_RISK_SQL = f"""
WITH e AS (SELECT dr_no, min({{'d': {SQL_OCC_DATE}, 'lat': lat, 'lon': lon}}) AS e FROM crime_reports
           WHERE crm_cd IN (310, 320) AND {SQL_VALID_POS} AND {SQL_OCC_DATE} IS NOT NULL GROUP BY dr_no),
b AS (SELECT dr_no, e.d AS d, e.lat AS lat, e.lon AS lon FROM e),
p AS (SELECT CASE WHEN x.lat = y.lat AND x.lon = y.lon THEN 0
                  ELSE greatest(ceil({sql_haversine('x.lat', 'x.lon', 'y.lat', 'y.lon')} / 100), 1) * 100 END AS m,
             greatest(ceil(abs(x.d - y.d) / 7), 1) * 7 AS g
      FROM b x JOIN b y ON x.dr_no < y.dr_no),
bands AS (SELECT CAST(m AS INT) AS m, CAST(g AS INT) AS g FROM unnest([0, 100, 200, 300, 400]) t(m), unnest([7, 14, 21, 28]) u(g)),
n AS (SELECT bands.m, bands.g, (SELECT count(*) FROM p WHERE p.m = bands.m AND p.g = bands.g) AS both_bands,
             (SELECT count(*) FROM p WHERE p.m = bands.m) AS at_m, (SELECT count(*) FROM p WHERE p.g = bands.g) AS at_g FROM bands),
x AS (SELECT *, coalesce(at_m * at_g / nullif((SELECT count(*) FROM p), 0), 0) AS expected FROM n)
SELECT m AS distance_band, g AS days_band, both_bands AS n_observed, expected AS n_expected, both_bands / nullif(expected, 0) AS ratio FROM x
"""
