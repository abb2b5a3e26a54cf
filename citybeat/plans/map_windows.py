"""The archive stored by map position, for quick reads of one map window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citybeat.functions.dates import leading_date
from citybeat.functions.geo import in_range
from citybeat.plans.common import SQL_OCC_DATE
from citybeat.session import new_output_dir
from citybeat.sources.files import parquet_scan
from citybeat.sources.tables import crime_reports

WINDOW_LAT = (44.90, 44.95)
WINDOW_LON = (-93.30, -93.25)
WINDOW_COLUMNS = ["dr_no", "date_occ", "time_occ", "crm_cd", "location", "lat", "lon"]
ROW_GROUP_BYTES = 16 << 20
CELLS = 1 << 16   # cells along each axis of the globe, some 300 m from south to north


def _spread(c: Column) -> Column:
    """The 16 bits of a number with a zero before each."""
    for shift, kept in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        c = c.bitwiseOR(F.shiftleft(c, shift)).bitwiseAND(F.lit(kept))
    return c


def map_order(lat: str = "lat", lon: str = "lon") -> Column:
    """Place of a position on a Z-shaped curve through all map cells; null without a valid position."""
    cell = lambda c, low, width: F.least(F.floor((F.col(c) - low) / width * CELLS), F.lit(CELLS - 1)).cast("bigint")
    return F.when(in_range(lat, lon), _spread(cell(lat, -90, 180)) * 2 + _spread(cell(lon, -180, 360)))


def write_by_position(reports: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Write every row, with reports that are close on the map close in the files.

    Files are ranges of the curve, and each of their row groups covers a small
    part of the map.  Rows of one busy position are spread over several files by
    report number.  Rows without a position lie apart from the others.
    """
    order = map_order()
    (reports.withColumn("_order", order).repartitionByRange("_order", F.xxhash64("dr_no"))
     .sortWithinPartitions("_order", "lat", "lon").drop("_order")
     .write.option("parquet.block.size", row_group_bytes).parquet(path))


def read_window(spark: SparkSession, path: str, lat: tuple[float, float], lon: tuple[float, float]) -> DataFrame:
    """Reports within the bounds, these included; row groups that lie outside are not read."""
    inside = F.col("lat").between(*lat) & F.col("lon").between(*lon)
    return parquet_scan(spark, path, WINDOW_COLUMNS, inside).withColumn("date_occ", leading_date("date_occ"))


def map_window_scan(spark: SparkSession, root: str, lat: tuple[float, float] = WINDOW_LAT,
                    lon: tuple[float, float] = WINDOW_LON) -> DataFrame:
    """Stores the archive by map position and fetches one window from it."""
    path = new_output_dir(spark, "archive-by-position")
    write_by_position(crime_reports(spark, root), path)
    return read_window(spark, path, lat, lon)


MAP_WINDOW_SCAN_SQL = f"""
SELECT dr_no, {SQL_OCC_DATE} AS date_occ, time_occ, crm_cd, location, lat, lon FROM crime_reports
WHERE lat BETWEEN {WINDOW_LAT[0]} AND {WINDOW_LAT[1]} AND lon BETWEEN {WINDOW_LON[0]} AND {WINDOW_LON[1]}
"""
