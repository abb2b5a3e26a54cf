"""What the weekly exports change in figures that were published from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citybeat.functions.dates import leading_date
from citybeat.plans.current import current_reports
from citybeat.sources.tables import crime_reports

ARREST_STATUSES = ["AA", "JA"]


def restated_months(archive: DataFrame, current: DataFrame) -> DataFrame:
    """Distinct reports and arrests per area and month on both sides, and the reports that came or went.

    Both sides are first reduced to one row per area, month and report, so that
    a busy area is spread over all tasks until the final count.
    """
    def side(reports: DataFrame, name: str) -> DataFrame:
        return reports.select("area", F.trunc(leading_date("date_occ"), "month").alias("month_start"), "dr_no",
                              F.lit(name).alias("side"),
                              F.coalesce(F.col("status").isin(ARREST_STATUSES), F.lit(False)).alias("arrest"))
    flag = lambda condition: F.coalesce(F.max(condition), F.lit(False))
    both = (side(archive, "archived").unionByName(side(current, "current")).where("month_start IS NOT NULL")
            .groupBy("area", "month_start", "dr_no")
            .agg(flag(F.col("side") == "archived").alias("before"), flag(F.col("side") == "current").alias("after"),
                 flag((F.col("side") == "archived") & F.col("arrest")).alias("arrest_before"),
                 flag((F.col("side") == "current") & F.col("arrest")).alias("arrest_after")))
    return both.groupBy("area", "month_start").agg(
        F.count_if("before").alias("archived_reports"), F.count_if("after").alias("current_reports"),
        F.count_if(F.col("after") & ~F.col("before")).alias("n_added"),
        F.count_if(F.col("before") & ~F.col("after")).alias("n_removed"),
        F.count_if("arrest_before").alias("archived_arrests"), F.count_if("arrest_after").alias("current_arrests"))


def monthly_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly report and arrest counts per area, as archived and as they stand after the exports."""
    return restated_months(crime_reports(spark, root), current_reports(spark, root))
