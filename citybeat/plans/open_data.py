"""Current reports for publication, without victim details that few reports share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citybeat.functions.dates import leading_date
from citybeat.plans.common import SQL_OCC_DATE
from citybeat.plans.current import current_reports
from citybeat.plans.exports_sql import REPORT_UPSERT_MERGE_SQL
from citybeat.plans.profile_reports import with_victim_group
from citybeat.session import new_output_dir
from citybeat.sources.files import parquet_sink

SMALLEST_GROUP = 5


def withhold_rare_details(reports: DataFrame) -> DataFrame:
    """``dr_no, area, crm_cd, year, age_band, sex, descent``, one row per input row.

    Victim details that fewer than five reports of an area and year share lose
    the descent; if what is left is still that rare among such reports, it goes
    too.  Withheld details are null; a missing descent is 'unknown'.  Groups are
    judged by their counts alone, so a large one never comes together in a task.
    """
    rows = with_victim_group(reports).select(
        "dr_no", "area", "crm_cd", F.year(leading_date("date_occ")).alias("year"), "age_band", "sex",
        F.coalesce("vict_descent", F.lit("unknown")).alias("descent"))
    keys = ["area", "year", "age_band", "sex", "descent"]
    common = F.col("n") >= SMALLEST_GROUP
    rest = F.sum(F.when(~common, F.col("n"))).over(Window.partitionBy(*keys[:-1]))
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).select(
        *[F.col(k).alias(f"_{k}") for k in keys], common.alias("common"), (common | (rest >= SMALLEST_GROUP)).alias("released"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.join(groups, same).select(
        "dr_no", "area", "crm_cd", "year", *[F.when(F.col("released"), F.col(c)).alias(c) for c in ("age_band", "sex")],
        F.when(F.col("common"), F.col("descent")).alias("descent"))


def open_data_release(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes the release of the archive with all weekly exports applied, as Parquet."""
    target = out_dir or new_output_dir(spark, "open-data")
    merged = new_output_dir(spark, "current-reports")
    wanted = ["dr_no", "area", "crm_cd", "date_occ", "vict_age", "vict_sex", "vict_descent"]
    current_reports(spark, root, wanted=wanted).drop("source").write.parquet(merged)
    parquet_sink(withhold_rare_details(spark.read.parquet(merged)), target)
    return spark.read.parquet(target)


OPEN_DATA_RELEASE_SQL = f"""
WITH r AS (SELECT dr_no, area, crm_cd, CAST(year({SQL_OCC_DATE}) AS INT) AS year,
                  CASE WHEN vict_age IS NULL OR vict_age <= 0 OR vict_age > 110 THEN 'unknown'
                       WHEN vict_age <= 17 THEN '1-17' WHEN vict_age <= 24 THEN '18-24' WHEN vict_age <= 34 THEN '25-34'
                       WHEN vict_age <= 44 THEN '35-44' WHEN vict_age <= 54 THEN '45-54' WHEN vict_age <= 64 THEN '55-64'
                       ELSE '65+' END AS age_band,
                  CASE WHEN vict_sex IN ('M', 'F') THEN vict_sex ELSE 'other' END AS sex,
                  coalesce(vict_descent, 'unknown') AS descent
           FROM ({REPORT_UPSERT_MERGE_SQL})),
full_groups AS (SELECT *, count(*) OVER (PARTITION BY area, year, age_band, sex, descent) >= {SMALLEST_GROUP} AS common FROM r),
wide_groups AS (SELECT *, common OR count(*) OVER (PARTITION BY area, year, age_band, sex, common) >= {SMALLEST_GROUP} AS released
                FROM full_groups)
SELECT dr_no, area, crm_cd, year, CASE WHEN released THEN age_band END AS age_band, CASE WHEN released THEN sex END AS sex,
       CASE WHEN common THEN descent END AS descent FROM wide_groups
"""
