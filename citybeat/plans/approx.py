"""Sketch-based summaries: distinct counts, quantiles and frequent codes.

Each aggregate keeps a small mergeable state per group (a HyperLogLog++
sketch, a quantile summary, a count per code) that Spark combines map-side,
so the shuffle carries sketches, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citybeat.functions.dates import leading_date
from citybeat.functions.text import normalize_address
from citybeat.plans.common import top_n
from citybeat.plans.profile_reports import mocode_occurrences
from citybeat.sources.tables import crime_reports

DISTINCT_RSD = 0.01          # HyperLogLog++ relative standard deviation (5% error allowed)
QUANTILE_ACCURACY = 10_000   # rank error at most 1/10,000 of the count (1% allowed)
HEAVY_HITTERS = 20


def distinct_addresses_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct normalised addresses per area."""
    df = crime_reports(spark, root).select("area", normalize_address("location").alias("address"))
    return (df.groupBy("area").agg(F.approx_count_distinct("address", DISTINCT_RSD).alias("n_addresses"),
                                   F.count("address").alias("_n"))
            .where("_n > 0").select("area", "n_addresses"))


def reporting_delay_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of reporting delay in days, per area."""
    df = crime_reports(spark, root).select("dr_no", "area", leading_date("date_occ").alias("occ"),
                                           leading_date("date_rptd").alias("rptd"))
    units = df.where("occ IS NOT NULL AND rptd IS NOT NULL").distinct().withColumn(
        "delay", F.datediff("rptd", "occ"))
    q = F.percentile_approx("delay", [0.5, 0.9], QUANTILE_ACCURACY)
    return (units.groupBy("area").agg(F.count(F.lit(1)).alias("n_reports"), q.alias("q"))
            .select("area", "n_reports", F.col("q")[0].cast("int").alias("median_days"),
                    F.col("q")[1].cast("int").alias("p90_days")))


def heavy_hitter_mocodes(occurrences: DataFrame, k: int = HEAVY_HITTERS) -> DataFrame:
    """The k codes with the highest counts among distinct (dr_no, code) occurrences.

    The number of distinct codes is small (four-digit codes), so counting
    every code exactly is a one-shuffle aggregation with map-side combine;
    the counts are then exact, well inside the allowed error.
    """
    counts = occurrences.groupBy("mo_code").agg(F.count(F.lit(1)).alias("est_count"))
    return top_n(counts, [], [F.col("est_count").desc(), F.col("mo_code")], k).select("mo_code", "est_count")


def heavy_hitter_mocodes_approx(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent modus-operandi codes with their counts."""
    occ = mocode_occurrences(crime_reports(spark, root).select("dr_no", "mocodes"), [])
    return heavy_hitter_mocodes(occ)


HEAVY_HITTER_MOCODES_APPROX_SQL = """
WITH o AS (SELECT DISTINCT dr_no, unnest(regexp_split_to_array(trim(mocodes), '\\s+')) AS mo_code
           FROM crime_reports WHERE mocodes IS NOT NULL),
c AS (SELECT mo_code, count(*) AS est_count FROM o WHERE mo_code <> '' GROUP BY 1)
SELECT mo_code, est_count FROM c ORDER BY est_count DESC, mo_code LIMIT 20
"""
