"""Command-line entry for spark-submit.

    spark-submit citybeat/cli.py convert --csv NAME=PATH [--schema NAME=DDL] [--partition-by NAME=COLUMN,...]
                                         [--multiline] [--csv ...] --out OUT_ROOT
    spark-submit citybeat/cli.py convert-tables --csv CSV_ROOT --out TABLE_ROOT
    spark-submit citybeat/cli.py live --landing DIR --tables TABLE_ROOT --out DIR --checkpoint DIR [--follow]
    spark-submit citybeat/cli.py stream NAME --landing DIR --out DIR --checkpoint DIR [--follow]
    spark-submit citybeat/cli.py nightly --tables TABLE_ROOT --out OUT_DIR
    spark-submit citybeat/cli.py report NAME --tables TABLE_ROOT --out OUT_DIR

``convert`` turns CSV datasets with a header row into Parquet folders under
``OUT_ROOT`` and prints the row count of each.  Columns are text unless a
schema such as ``reports='dr_no BIGINT, area INT'`` gives their types;
``--multiline`` allows line breaks in quoted fields.  ``convert-tables``
converts the CSV folders of all six tables into a table root and prints what
every column holds.  ``live`` keeps the current reports, alerts, quarantine and
file log up to date as export files land; ``stream`` runs one of the smaller
streaming jobs.  Both work off what has landed and end, or go on with
``--follow``; started again with the same folders, they continue.  ``nightly``
runs the export conversion, the current-table refresh and the standard
reports.  ``report`` writes one report, by the name of its function in
``citybeat.plans``, as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys
from functools import partial

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from citybeat.plans import (approx, archive, backtest, calendar_reports, case_links, conversion, current, exports,
                            geo_reports, geocoding, hotspots, map_windows, misspellings, models, near_repeat, new_sites,
                            nightly, open_data, outlines, profile_reports, quality, repeat_risk, restatement, zips)
from citybeat.session import build_session
from citybeat.sources.files import csv_to_parquet
from citybeat.sources.tables import crime_reports
from citybeat.streaming import exports_stream, live

REPORT_MODULES = [calendar_reports, profile_reports, quality, zips, geo_reports, exports, archive, current,
                  approx, models, near_repeat, restatement, geocoding, hotspots, case_links, new_sites,
                  outlines, misspellings, map_windows, repeat_risk, backtest, open_data]

STREAMS = {
    "ingest": exports_stream.start_ingest,
    "weekly-counts": exports_stream.start_weekly_counts,
    "first-records": partial(exports_stream.start_first_records, firearm_only=False),
    "firearm-alerts": partial(exports_stream.start_first_records, firearm_only=True),
    "daily-counts": exports_stream.start_watermarked_daily_counts,
}


def find_report(name: str):
    for module in REPORT_MODULES:
        job = vars(module).get(name)
        # A report is a function of its module that takes a session and a table root.
        if inspect.isfunction(job) and job.__module__ == module.__name__ \
                and list(inspect.signature(job).parameters)[:2] == ["spark", "root"]:
            return job
    raise SystemExit(f"unknown report {name!r}")


def _by_name(items: list[str] | None) -> dict[str, str]:
    return {name: value for name, _, value in (item.partition("=") for item in items or [])}


def parse(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="citybeat")
    sub = parser.add_subparsers(dest="command", required=True)
    conv = sub.add_parser("convert", help="convert CSV datasets to Parquet")
    conv.add_argument("--csv", action="append", required=True, metavar="NAME=PATH")
    conv.add_argument("--schema", action="append", metavar="NAME=DDL")
    conv.add_argument("--partition-by", action="append", metavar="NAME=COLUMN,...")
    conv.add_argument("--multiline", action="store_true")
    conv.add_argument("--out", required=True)
    tables = sub.add_parser("convert-tables", help="convert the CSV folders of all tables to Parquet")
    tables.add_argument("--csv", required=True)
    tables.add_argument("--out", required=True)
    live_run = sub.add_parser("live", help="keep all live tables up to date as export files land")
    live_run.add_argument("--tables", required=True, help="holds the archive that the current table starts with")
    stream = sub.add_parser("stream", help="run one streaming job over landing export files")
    stream.add_argument("name", choices=sorted(STREAMS))
    for streaming in (live_run, stream):
        streaming.add_argument("--landing", required=True)
        streaming.add_argument("--out", required=True)
        streaming.add_argument("--checkpoint", required=True)
        streaming.add_argument("--files-per-batch", type=int, default=exports_stream.DEFAULT_FILES_PER_BATCH)
        streaming.add_argument("--follow", action="store_true", help="go on as further files land")
    night = sub.add_parser("nightly", help="conversion, current table and standard reports")
    night.add_argument("--tables", required=True)
    night.add_argument("--out", required=True)
    rep = sub.add_parser("report", help="write one report as Parquet")
    rep.add_argument("name")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.command == "convert":
        schemas, partitions = _by_name(args.schema), _by_name(args.partition_by)
        datasets = {name: {"paths": path, "options": {"multiline": args.multiline},
                           "schema": T.StructType.fromDDL(schemas[name]) if name in schemas else None,
                           "partition_by": partitions[name].split(",") if name in partitions else []}
                    for name, path in _by_name(args.csv).items()}
        csv_to_parquet(spark, datasets, args.out).show(truncate=False)
    elif args.command == "convert-tables":
        conversion.convert_tables(spark, args.csv, args.out).show(1000, truncate=False)
    elif args.command == "live":
        live.start_live_run(spark, args.landing, crime_reports(spark, args.tables), args.out, args.checkpoint,
                            args.files_per_batch, available_now=not args.follow).awaitTermination()
    elif args.command == "stream":
        STREAMS[args.name](spark, args.landing, args.out, args.checkpoint, files_per_batch=args.files_per_batch,
                           available_now=not args.follow).awaitTermination()
    elif args.command == "nightly":
        nightly.nightly_report_run(spark, args.tables, out_dir=args.out).show(truncate=False)
    else:
        find_report(args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)


def main() -> None:
    args = parse()
    spark = build_session()
    run(spark, args)
    spark.stop()


if __name__ == "__main__":
    main()
