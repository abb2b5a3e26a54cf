"""Building blocks shared by the report jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citybeat.functions.dates import leading_date
from citybeat.functions.geo import valid_position


def with_occ_date(df: DataFrame, name: str = "occ_date") -> DataFrame:
    return df.withColumn(name, leading_date("date_occ"))


def with_rptd_date(df: DataFrame, name: str = "rptd_date") -> DataFrame:
    return df.withColumn(name, leading_date("date_rptd"))


def with_year(df: DataFrame) -> DataFrame:
    """Adds ``year`` of the leading date of date_occ and drops rows where it does not parse."""
    return (df.withColumn("year", F.year(leading_date("date_occ")))
              .where(F.col("year").isNotNull()))


def valid_pos(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    return df.where(valid_position(lat, lon))


def count_reports(df: DataFrame, keys: list[str], name: str = "n_reports") -> DataFrame:
    """Distinct dr_no per group; a report whose versions fall in several groups counts in each."""
    return df.groupBy(*keys).agg(F.countDistinct("dr_no").alias(name))


def top_n(df: DataFrame, partition: list[str], order: list[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each partition (ties broken by ``order``).

    With partition keys this is a window over aggregated rows, one group per
    key.  Without keys it is a global top-n: ``orderBy().limit(n)`` plans a
    distributed top-k (each task keeps its best n, then those are merged),
    so no single task ever sorts every group; only the final n rows are
    numbered.
    """
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


# DuckDB expressions that mirror the column helpers, for reference SQL.
SQL_OCC_DATE = ("CASE WHEN regexp_matches(date_occ, '^[0-9]{2}/[0-9]{2}/[0-9]{4}') "
                "THEN CAST(try_strptime(substr(date_occ, 1, 10), '%m/%d/%Y') AS DATE) END")
SQL_RPTD_DATE = SQL_OCC_DATE.replace("date_occ", "date_rptd")
SQL_VALID_POS = ("(lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) "
                 "AND NOT (lat = 0 AND lon = 0) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)")


def sql_haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """DuckDB haversine in metres on the 6,371,009 m sphere."""
    h = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    return f"(2 * 6371009.0 * asin(sqrt(least(1.0, {h}))))"
