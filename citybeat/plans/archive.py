"""The report archive: typed load, CSV round trip, partitioned Parquet and pruned scans."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citybeat.functions.dates import leading_date, occurred_at
from citybeat.session import new_output_dir
from citybeat.sources.files import csv_scan, csv_sink, parquet_scan, parquet_sink
from citybeat.plans.common import SQL_OCC_DATE, SQL_RPTD_DATE
from citybeat.sources.tables import REPORT_COLUMNS, REPORT_NAMES, REPORT_SCHEMA, crime_reports, table_path

log = logging.getLogger(__name__)

SCAN_YEARS = (2015, 2019)       # inclusive window of occurrence years for the analyst scan
SCAN_AREAS = (1, 2, 3)
SCAN_COLUMNS = ["dr_no", "date_occ", "area", "crm_cd", "weapon_used_cd", "lat", "lon"]


def typed_archive(reports: DataFrame) -> DataFrame:
    """Report rows with DATE report days and an ``occurred_at`` timestamp."""
    typed = (reports.withColumn("date_rptd", leading_date("date_rptd"))
                    .withColumn("date_occ", leading_date("date_occ")))
    return typed.withColumn("occurred_at", occurred_at("date_occ", "time_occ"))


def archive_typed_load(spark: SparkSession, root: str) -> DataFrame:
    """Loads the archive with proper types and logs its row count and column types."""
    df = typed_archive(crime_reports(spark, root))
    log.info("archive rows: %d", df.count())
    for field in df.schema.fields:
        log.info("archive column %s: %s", field.name, field.dataType.simpleString())
    return df


def archive_csv_round_trip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes the archive as CSV files and reads them back with the explicit schema.

    Text keeps its white space, line breaks and quotes (quoted, with doubled
    inner quotes); doubles are written in a form that parses back to the
    same value.  An empty text comes back NULL.
    """
    target = out_dir or new_output_dir(spark, "archive_csv")
    csv_sink(crime_reports(spark, root).select(*REPORT_NAMES), target)
    back = csv_scan(spark, target, schema=REPORT_SCHEMA, on_malformed="fail", multiline=True)
    return back.select(*[F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name)
                         if f.dataType.simpleString() == "string" else F.col(f.name)
                         for f in REPORT_SCHEMA.fields])


def write_archive_by_year(spark: SparkSession, root: str, target: str) -> None:
    """Writes the typed archive as Parquet partitioned by occurrence year (NULL year for unparsed)."""
    typed = typed_archive(crime_reports(spark, root)).withColumn("year", F.year("date_occ"))
    parquet_sink(typed.hint("rebalance", "year"), target, mode="errorifexists", partition_by=["year"])


def archive_partitioned_write(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes the typed archive partitioned by year, fails if the folder exists, counts each partition."""
    target = out_dir or new_output_dir(spark, "archive_by_year")
    write_archive_by_year(spark, root, target)
    back = spark.read.parquet(target)
    return back.groupBy(F.col("year").cast("int").alias("year")).agg(F.count(F.lit(1)).alias("n_rows"))


def typed_archive_scan(spark: SparkSession, root: str, years: tuple[int, int] = SCAN_YEARS,
                       areas: Sequence[int] = SCAN_AREAS) -> DataFrame:
    """The analyst columns of 2015-2019 in areas 1-3, read straight from the archive.

    Only those columns are read, and the areas are filtered in the Parquet reader.
    """
    reports = parquet_scan(spark, table_path(root, "crime_reports"), SCAN_COLUMNS, F.col("area").isin(list(areas)))
    return (reports.withColumn("date_occ", leading_date("date_occ"))
            .where(F.year("date_occ").between(*years)))


def _sql_typed_columns() -> str:
    cols = []
    for n in REPORT_NAMES:
        cols.append(SQL_OCC_DATE + " AS date_occ" if n == "date_occ" else
                    SQL_RPTD_DATE + " AS date_rptd" if n == "date_rptd" else n)
    return ", ".join(cols)


_SQL_OCCURRED = (f"CASE WHEN {SQL_OCC_DATE} IS NOT NULL AND time_occ IS NOT NULL AND time_occ >= 0 "
                 f"AND time_occ // 100 <= 23 AND time_occ % 100 <= 59 "
                 f"THEN CAST({SQL_OCC_DATE} AS TIMESTAMP) + to_minutes(CAST((time_occ // 100) * 60 + time_occ % 100 AS BIGINT)) END")

ARCHIVE_TYPED_LOAD_SQL = f"SELECT {_sql_typed_columns()}, {_SQL_OCCURRED} AS occurred_at FROM crime_reports"

ARCHIVE_CSV_ROUND_TRIP_SQL = "SELECT " + ", ".join(
    f"nullif({n}, '') AS {n}" if t.simpleString() == "string" else n for n, t in REPORT_COLUMNS) + " FROM crime_reports"

ARCHIVE_PARTITIONED_WRITE_SQL = f"""
SELECT CAST(year({SQL_OCC_DATE}) AS INT) AS year, count(*) AS n_rows FROM crime_reports GROUP BY 1
"""

TYPED_ARCHIVE_SCAN_SQL = f"""
SELECT dr_no, {SQL_OCC_DATE} AS date_occ, area, crm_cd, weapon_used_cd, lat, lon FROM crime_reports
WHERE year({SQL_OCC_DATE}) BETWEEN {SCAN_YEARS[0]} AND {SCAN_YEARS[1]} AND area IN ({", ".join(map(str, SCAN_AREAS))})
"""
