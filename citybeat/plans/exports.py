"""Weekly export files: conversion to Parquet, quarantine and audits."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citybeat.session import new_output_dir
from citybeat.sources.exports import (file_week, header_matches, parse_export_records, valid_records,
                                      with_typed_dates)
from citybeat.sources.tables import REPORT_NAMES, crime_reports, export_records

log = logging.getLogger(__name__)


def write_converted(parsed: DataFrame, out_dir: str) -> DataFrame:
    """Writes the typed table, the quarantine and a per-file report of parsed export records.

    Layout under ``out_dir``: ``reports/`` (valid records with file_name,
    record_no and the 27 typed columns, dates as DATE), ``quarantine/``
    (malformed records with their reason) and ``file_report/``.  The three
    writes parse the text once if ``parsed`` is persisted.  Returns the
    per-file report ``file_name, n_records, n_loaded, n_rejected``.
    """
    loaded = with_typed_dates(parsed.where("is_valid")).select("file_name", "record_no", "arrived_at",
                                                               *REPORT_NAMES)
    loaded.write.mode("errorifexists").parquet(f"{out_dir}/reports")
    (parsed.where("NOT is_header AND NOT is_valid")
     .select("file_name", "record_no", "arrived_at", "record", "reason")
     .write.mode("errorifexists").parquet(f"{out_dir}/quarantine"))
    exact, loose = header_matches(F.col("record"))
    report = parsed.groupBy("file_name").agg(
        F.count(F.when(~F.col("is_header"), 1)).alias("n_records"),
        F.count(F.when(F.col("is_valid"), 1)).alias("n_loaded"),
        F.count(F.when(~F.col("is_header") & ~F.col("is_valid"), 1)).alias("n_rejected"),
        F.coalesce(F.max(F.when(F.col("is_header"), loose)), F.lit(False)).alias("header_ok"))
    report.write.mode("errorifexists").parquet(f"{out_dir}/file_report")
    written = parsed.sparkSession.read.parquet(f"{out_dir}/file_report")
    bad_headers = written.where("NOT header_ok").count()
    if bad_headers:
        log.warning("%d export files have a header that does not name the report columns", bad_headers)
    return written.select("file_name", "n_records", "n_loaded", "n_rejected")


def convert_exports(records: DataFrame, out_dir: str) -> DataFrame:
    """Validates export records, parsing them once, and writes them as ``write_converted`` says."""
    parsed = parse_export_records(records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_converted(parsed, out_dir)
    finally:
        parsed.unpersist()


def export_csv_to_parquet(spark: SparkSession, root: str, out_dir: str | None = None,
                          parsed: DataFrame | None = None) -> DataFrame:
    """Converts every export record into one typed Parquet table; returns counts per file.

    ``parsed`` are the parsed export records of ``root``, where the caller holds them already.
    """
    target = out_dir or new_output_dir(spark, "exports")
    return convert_exports(export_records(spark, root), target) if parsed is None else write_converted(parsed, target)


def export_reject_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every malformed export record with the first reason that applies."""
    return (parse_export_records(export_records(spark, root))
            .where("NOT is_header AND NOT is_valid")
            .select("file_name", "record_no", "record", "reason"))


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """All export data records read as CSV in permissive mode.

    Valid records get their typed columns; every other record keeps all
    columns NULL and its raw text in ``corrupt_record``.
    """
    parsed = parse_export_records(export_records(spark, root)).where("NOT is_header")
    return parsed.select("file_name", "record_no", *REPORT_NAMES,
                         F.when(~F.col("is_valid"), F.col("record")).alias("corrupt_record"))


def export_header_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each export file's header against the expected column list."""
    recs = export_records(spark, root)
    per_file = recs.groupBy("file_name").agg(
        F.max(F.when(F.col("record_no") == 1, F.col("record"))).alias("header"),
        F.count(F.when(F.col("record_no") > 1, 1)).alias("n_data_records"))
    exact, loose = header_matches(F.col("header"))
    return per_file.select("file_name", exact.alias("exact_match"), loose.alias("case_match"), "n_data_records")


def export_resend_audit(spark: SparkSession, root: str) -> DataFrame:
    """Reports whose valid export records include identical texts sent more than once."""
    valid = (parse_export_records(export_records(spark, root)).where("is_valid")
             .select("dr_no", "file_name", "arrived_at", F.sha2("record", 256).alias("text")))
    stats = valid.groupBy("dr_no").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("text").alias("n_distinct_texts"),
        F.countDistinct("file_name").alias("n_files"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"))
    # A text was sent twice exactly when there are fewer texts than records.
    return stats.where("n_distinct_texts < n_records")


def late_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Export files that landed after a file of a later week had already landed.

    No file is compared with every other.  Of two weeks, the later one has a 1
    at the highest bit in which their day numbers differ.  So each file is put
    once per bit among the files that agree with it in all higher bits, and
    there a file with a 0 counts the earlier arrivals with a 1.
    """
    files = (export_records(spark, root).groupBy("file_name")
             .agg(F.min("arrived_at").alias("arrived_at"))
             .withColumn("week_date", file_week("file_name")).where("week_date IS NOT NULL"))
    day = F.datediff("week_date", F.lit("1970-01-01").cast("date")) + F.lit(1 << 22)
    arrival = F.unix_micros(F.col("arrived_at").cast("timestamp"))
    earlier = (Window.partitionBy("bit", F.expr("shiftright(day, bit + 1)")).orderBy("arrival")
               .rangeBetween(Window.unboundedPreceding, -1))
    placed = (files.select("*", day.alias("day"), arrival.alias("arrival"),
                           F.explode(F.sequence(F.lit(0), F.lit(22))).alias("bit"))
              .withColumn("one", F.expr("shiftright(day, bit) & 1")))
    counted = placed.withColumn("overtaken", F.when(F.col("one") == 0, F.sum("one").over(earlier)))
    return (counted.groupBy("file_name", "week_date", "arrived_at")
            .agg(F.coalesce(F.sum("overtaken"), F.lit(0)).alias("n_overtaken")).where("n_overtaken > 0"))


def correction_impact_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: valid records, corrections of archived reports and their kind."""
    valid = valid_records(export_records(spark, root)).select("file_name", "dr_no", "lat", "lon", "status")
    archive = crime_reports(spark, root).groupBy("dr_no").agg(
        F.bool_and(F.coalesce((F.col("lat") == 0.0) & (F.col("lon") == 0.0), F.lit(False))).alias("all_zero"),
        F.collect_set("status").alias("statuses"))
    df = valid.join(archive, "dr_no", "left")
    is_corr = F.col("statuses").isNotNull()
    moved = (F.col("lat").isNotNull() & F.col("lon").isNotNull()
             & ~((F.col("lat") == 0.0) & (F.col("lon") == 0.0)))
    position_fix = is_corr & F.coalesce(F.col("all_zero"), F.lit(False)) & moved
    status_change = is_corr & ~position_fix & ~F.coalesce(F.array_contains("statuses", F.col("status")), F.lit(False))
    other = is_corr & ~position_fix & ~status_change
    return df.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.count(F.when(is_corr, 1)).alias("n_corrections"),
        F.count(F.when(position_fix, 1)).alias("n_position_fix"),
        F.count(F.when(status_change, 1)).alias("n_status_change"),
        F.count(F.when(other, 1)).alias("n_other"))
