"""The nightly run: convert new exports, refresh the current table, write the standard reports."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from citybeat.plans import calendar_reports, current, exports, exports_sql, geo_reports, zips
from citybeat.session import new_output_dir
from citybeat.sources.exports import parse_export_records
from citybeat.sources.tables import export_records

log = logging.getLogger(__name__)

STANDARD_REPORTS = [
    ("top_three_months_per_year", calendar_reports.top_three_months_per_year),
    ("street_crimes_by_day_part", calendar_reports.street_crimes_by_day_part),
    ("victim_descent_rich_poor_zips", zips.victim_descent_rich_poor_zips),
    ("firearm_station_distance_by_year", geo_reports.firearm_station_distance_by_year),
]


def nightly_report_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Runs every step in order and returns ``(job, n_rows)`` per step.

    Steps: export conversion (typed table and quarantine), the current
    report table, then the four standard reports, each written to its own
    folder under ``out_dir``.  A failing step raises, which fails the run;
    nothing after it is attempted.  Row counts are those of the written
    outputs.  Export records are parsed once for the first two steps.
    """
    target = out_dir or new_output_dir(spark, "nightly")
    counts: list[tuple[str, int]] = []

    parsed = parse_export_records(export_records(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        converted = exports.export_csv_to_parquet(spark, root, f"{target}/export_csv_to_parquet", parsed)
        counts.append(("export_csv_to_parquet", converted.count()))
        merged = current.report_upsert_merge(spark, root, f"{target}/report_upsert_merge", parsed)
        counts.append(("report_upsert_merge", merged.count()))
    finally:
        parsed.unpersist()
    for name, job in STANDARD_REPORTS:
        path = f"{target}/{name}"
        job(spark, root).write.mode("errorifexists").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
        log.info("nightly step %s written to %s", name, path)
    return spark.createDataFrame(counts, "job string, n_rows bigint")


_STEP_SQL = [
    ("export_csv_to_parquet", exports_sql.EXPORT_CSV_TO_PARQUET_SQL),
    ("report_upsert_merge", exports_sql.REPORT_UPSERT_MERGE_SQL),
    ("top_three_months_per_year", calendar_reports.TOP_THREE_MONTHS_PER_YEAR_SQL),
    ("street_crimes_by_day_part", calendar_reports.STREET_CRIMES_BY_DAY_PART_SQL),
    ("victim_descent_rich_poor_zips", zips.VICTIM_DESCENT_RICH_POOR_ZIPS_SQL),
    ("firearm_station_distance_by_year", geo_reports.FIREARM_STATION_DISTANCE_BY_YEAR_SQL),
]
NIGHTLY_REPORT_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS job, count(*) AS n_rows FROM ({sql}) AS s{i}" for i, (name, sql) in enumerate(_STEP_SQL))
