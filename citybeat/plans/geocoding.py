"""Positions for reports that lack one, from other reports at the same address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citybeat.functions.geo import valid_position
from citybeat.sources.tables import crime_reports


def _address_part(text: str) -> Column:
    """Upper-cased text with single blanks; empty for NULL."""
    return F.upper(F.regexp_replace(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"\s+", " "), "^ | $", ""))


def positions_by_address(reports: DataFrame) -> DataFrame:
    """``dr_no, street, cross, lat, lon, n_reports`` for every report address without a valid position.

    The position is the one that most reports have at the address; ties go to
    the smaller latitude, then longitude.  Without one, it is NULL.
    """
    placed = reports.select("dr_no", _address_part("location").alias("street"), _address_part("cross_street").alias("cross"),
                            "lat", "lon", F.coalesce(valid_position("lat", "lon"), F.lit(False)).alias("valid"))
    best = (placed.where("valid AND street != ''").groupBy("street", "cross", "lat", "lon")
            .agg(F.countDistinct("dr_no").alias("n"))
            .groupBy("street", "cross").agg(F.min(F.struct((-F.col("n")).alias("rank"), "lat", "lon", "n")).alias("best")))
    return (placed.where("NOT valid").select("dr_no", "street", "cross").distinct()
            .join(best, ["street", "cross"], "left")
            .select("dr_no", "street", "cross", "best.lat", "best.lon", F.coalesce("best.n", F.lit(0)).alias("n_reports")))


def geocode_missing_positions(spark: SparkSession, root: str) -> DataFrame:
    """A position for every archived report that lacks one."""
    return positions_by_address(crime_reports(spark, root))
