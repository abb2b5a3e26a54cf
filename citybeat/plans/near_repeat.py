"""Near-repeat burglaries: pairs close in space and time, and the chains they form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citybeat.functions.dates import leading_date
from citybeat.functions.geo import valid_position
from citybeat.operators.components import connected_components
from citybeat.operators.spacetime import near_pairs
from citybeat.plans.common import SQL_OCC_DATE, SQL_VALID_POS, sql_haversine
from citybeat.sources.tables import crime_reports

BURGLARY_CODES = [310, 320]      # burglary and attempted burglary
NEAR_REPEAT_METRES = 200.0
NEAR_REPEAT_DAYS = 14


def burglary_events(reports: DataFrame) -> DataFrame:
    """Distinct (dr_no, lat, lon, day) of burglaries with a parsed date and a valid position."""
    df = (reports.where(F.col("crm_cd").isin(BURGLARY_CODES))
          .select("dr_no", "lat", "lon", leading_date("date_occ").alias("day")))
    return df.where(F.col("day").isNotNull() & valid_position("lat", "lon")).distinct()


def near_repeat_pair_table(reports: DataFrame) -> DataFrame:
    pairs = near_pairs(burglary_events(reports), "dr_no", "lat", "lon", "day",
                       NEAR_REPEAT_METRES, NEAR_REPEAT_DAYS)
    return pairs.select(F.col("id_a").alias("dr_no_a"), F.col("id_b").alias("dr_no_b"), "distance_m", "days_apart")


def near_repeat_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Burglary pairs within 200 m and 14 days, with their smallest distance and day gap."""
    return near_repeat_pair_table(crime_reports(spark, root))


def near_repeat_chains(spark: SparkSession, root: str) -> DataFrame:
    """Connected chains of near-repeat burglaries: chain id (smallest dr_no) and size per member."""
    pairs = near_repeat_pair_table(crime_reports(spark, root))
    comps = connected_components(pairs, "dr_no_a", "dr_no_b")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("chain_size"))
    return comps.join(sizes, "component").select(F.col("node").alias("dr_no"), F.col("component").alias("chain_id"),
                                                 "chain_size")


NEAR_REPEAT_PAIRS_SQL = f"""
WITH b AS (SELECT DISTINCT dr_no, lat, lon, {SQL_OCC_DATE} AS d FROM crime_reports
           WHERE crm_cd IN (310, 320) AND {SQL_VALID_POS} AND {SQL_OCC_DATE} IS NOT NULL),
p AS (SELECT x.dr_no AS dr_no_a, y.dr_no AS dr_no_b, {sql_haversine('x.lat', 'x.lon', 'y.lat', 'y.lon')} AS m,
             abs(date_diff('day', x.d, y.d)) AS g
      FROM b x JOIN b y ON x.dr_no < y.dr_no AND abs(date_diff('day', x.d, y.d)) <= 14
                        AND abs(x.lat - y.lat) < 0.01)
SELECT dr_no_a, dr_no_b, min(m) AS distance_m, CAST(min(g) AS INT) AS days_apart FROM p WHERE m <= 200 GROUP BY 1, 2
"""


NEAR_REPEAT_CHAINS_SQL = f"""
WITH RECURSIVE pairs AS ({NEAR_REPEAT_PAIRS_SQL}),
e AS (SELECT dr_no_a AS a, dr_no_b AS b FROM pairs UNION SELECT dr_no_b, dr_no_a FROM pairs),
reach(node, comp) AS (SELECT a, a FROM e UNION SELECT e.b, reach.comp FROM reach JOIN e ON e.a = reach.node),
c AS (SELECT node, min(comp) AS chain_id FROM reach GROUP BY node)
SELECT node AS dr_no, chain_id, count(*) OVER (PARTITION BY chain_id) AS chain_size FROM c
"""
