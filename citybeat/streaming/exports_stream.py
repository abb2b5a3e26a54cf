"""Export files processed continuously as they land.

The landing folder receives one file per export file holding its records
``(file_name, record_no, arrived_at, record)``; files are picked up in the
order they land (file modification time), ``files_per_batch`` at a time.
Every job keeps its progress in a checkpoint folder, so a stopped job
restarted with the same folders continues where it stopped.

Sinks are idempotent per micro-batch: ``foreachBatch`` writes each batch to
a folder named after its batch id with overwrite, so a batch replayed after
a failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citybeat.plans.current import archive_candidates, by_report, export_candidates, merge_current
from citybeat.sources.exports import parse_export_records, with_typed_dates
from citybeat.sources.tables import EXPORT_RECORD_SCHEMA, REPORT_NAMES
from citybeat.streaming.merged_table import MergedTable

DEFAULT_FILES_PER_BATCH = 4
LATE_REPORT_DELAY = "14 days"
# State is kept on disk with bounded memory, and a batch saves what it changed.  Spark's default
# store holds all keys on the heap and copies them for every batch.
_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
}


def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """The landing folder as a stream of export records with the fixed record schema."""
    return (spark.readStream.schema(EXPORT_RECORD_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            # By default Spark skips files a week older than the newest one; late files must be read too.
            .option("maxFileAge", "36500d")
            .parquet(landing_dir))


def run_stream(writer, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="0 seconds")
    # A query takes over the session's settings when it starts; what the user has set stays.
    conf = SparkSession.active().conf
    unset = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset:
            conf.set(key, STATE_SETTINGS[key])
        return w.start()
    finally:
        for key in unset:
            conf.unset(key)


def write_batch(df: DataFrame, folder: str, epoch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch={epoch_id}")


def _read_epochs(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(folder).drop("batch")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


# ---------------------------------------------------------------- ingest

def start_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                 files_per_batch: int = DEFAULT_FILES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
    """Appends valid records to ``out_dir/reports`` and malformed ones to ``out_dir/quarantine``."""
    def sink(batch: DataFrame, epoch_id: int) -> None:
        parsed = parse_export_records(batch).cache()
        write_batch(with_typed_dates(parsed.where("is_valid")).select("file_name", "record_no", *REPORT_NAMES),
                     f"{out_dir}/reports", epoch_id)
        write_batch(parsed.where("NOT is_header AND NOT is_valid")
                     .select("file_name", "record_no", "arrived_at", "record", "reason"),
                     f"{out_dir}/quarantine", epoch_id)
        parsed.unpersist()
    return run_stream(landing_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(sink),
                checkpoint_dir, available_now)


def ingested_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed append-only table written by the ingest job."""
    return spark.read.parquet(f"{out_dir}/reports").drop("batch")


# ---------------------------------------------------------------- upsert

def _merge_candidates(candidates: DataFrame) -> DataFrame:
    return by_report(candidates).agg(F.max("k").alias("k"))


def _current(spark: SparkSession, out_dir: str) -> MergedTable:
    return MergedTable(spark, out_dir, _merge_candidates)


def seed_current(archive: DataFrame, out_dir: str) -> None:
    """Writes the archive as the start of the current table, unless there is one."""
    _current(archive.sparkSession, out_dir).seed(archive_candidates(archive))


def start_upsert(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                 files_per_batch: int = DEFAULT_FILES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
    """Merges each micro-batch into the current table, keyed by dr_no.

    A batch is reduced to its winning record per dr_no and added as a
    segment; the current table is the per-dr_no maximum of all segments under
    the precedence order.  That maximum does not depend on batch boundaries,
    and a batch takes effect once, so restarts can neither lose nor
    double-apply a record.
    """
    table = _current(spark, out_dir)

    def sink(batch: DataFrame, epoch_id: int) -> None:
        valid = parse_export_records(batch).where("is_valid")
        table.add(epoch_id, export_candidates(valid.select("file_name", "record_no", "arrived_at", *REPORT_NAMES)))
    return run_stream(landing_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(sink),
                      checkpoint_dir, available_now)


def current_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current report table as of the last batch."""
    return merge_current(_current(spark, out_dir).read())


def compact_current(spark: SparkSession, out_dir: str, target: str) -> None:
    """Writes the merged current table as plain Parquet (one row per dr_no)."""
    current_table(spark, out_dir).write.mode("errorifexists").parquet(target)


# ---------------------------------------------------------------- weekly counts

def start_weekly_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        files_per_batch: int = DEFAULT_FILES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
    """Running distinct-report counts per (area, report week), updated as files arrive.

    Deduplication of (area, week, dr_no) and the counts live in the
    checkpointed state store; every batch emits the counts it changed.
    """
    valid = with_typed_dates(parse_export_records(landing_stream(spark, landing_dir, files_per_batch))
                             .where("is_valid"))
    counts = (valid.select("area", F.date_trunc("week", "date_rptd").cast("date").alias("week_start"), "dr_no")
              .dropDuplicates(["area", "week_start", "dr_no"])
              .groupBy("area", "week_start").agg(F.count(F.lit(1)).alias("n_reports")))
    return run_stream(counts.writeStream.outputMode("update")
                .foreachBatch(lambda b, e: write_batch(b, f"{out_dir}/updates", e)), checkpoint_dir, available_now)


def weekly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final counts: the latest (largest, as counts only grow) value emitted per key."""
    ups = _read_epochs(spark, f"{out_dir}/updates", "area int, week_start date, n_reports bigint")
    return ups.groupBy("area", "week_start").agg(F.max("n_reports").alias("n_reports"))


# ---------------------------------------------------------------- first record per report

_FIRST_COLS = ["dr_no", "file_name", "record_no", "arrived_at", "status", "area", "weapon_used_cd", "date_occ"]
_FIRST_SCHEMA = ("dr_no long, file_name string, record_no int, arrived_at timestamp_ntz, status string, "
                 "area int, weapon_used_cd int, date_occ date")


def start_first_records(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        firearm_only: bool, files_per_batch: int = DEFAULT_FILES_PER_BATCH,
                        available_now: bool = True) -> StreamingQuery:
    """One row per report number, from its first (firearm) record, written to an append-only table.

    Seen report numbers live in the checkpointed state store, each with its
    first record: the smallest by batch time, then ``(arrived_at, file_name,
    record_no)``.  A report is new when its first and its latest batch time are
    the same.  A replayed batch has the time of its first run, so it writes the
    same rows again, and the work of a batch does not grow with the history.
    """
    valid = with_typed_dates(parse_export_records(landing_stream(spark, landing_dir, files_per_batch))
                             .where("is_valid"))
    if firearm_only:
        valid = valid.where(F.col("weapon_used_cd").between(100, 199))
    order = ["batch_time", "arrived_at", "file_name", "record_no"]
    firsts = (valid.withColumn("batch_time", F.current_timestamp()).groupBy("dr_no")
              .agg(F.min(F.struct(*order, *[c for c in _FIRST_COLS if c not in order and c != "dr_no"])).alias("r"),
                   F.max("batch_time").alias("latest"))
              .where("r.batch_time = latest")
              .select(*[F.col(f"r.{c}").alias(c) if c != "dr_no" else F.col("dr_no") for c in _FIRST_COLS]))
    return run_stream(firsts.writeStream.outputMode("update")
                .foreachBatch(lambda b, e: write_batch(b, f"{out_dir}/first", e)), checkpoint_dir, available_now)


def first_records(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_epochs(spark, f"{out_dir}/first", _FIRST_SCHEMA)


# ---------------------------------------------------------------- watermarked daily counts

def start_watermarked_daily_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                                   delay: str = LATE_REPORT_DELAY, files_per_batch: int = DEFAULT_FILES_PER_BATCH,
                                   available_now: bool = True) -> StreamingQuery:
    """Distinct reports per area and report day, updated as files arrive.

    Event time is the report day.  Records whose report day is more than
    ``delay`` behind the latest report day seen are dropped as too late,
    and both the dedup state and the open day counts are evicted once the
    watermark passes them, so state stays bounded.
    """
    valid = with_typed_dates(parse_export_records(landing_stream(spark, landing_dir, files_per_batch))
                             .where("is_valid"))
    ev = valid.select("area", "dr_no", F.col("date_rptd").cast("timestamp").alias("report_time"))
    # Every report time is a local midnight, so grouping by the event-time
    # column itself is grouping by report day; unlike a 1-day window (aligned
    # to UTC days) it maps back to the right day in any session time zone.
    counts = (ev.withWatermark("report_time", delay)
              .dropDuplicates(["area", "dr_no", "report_time"])
              .groupBy("area", "report_time")
              .agg(F.count(F.lit(1)).alias("n_reports"))
              .select("area", F.col("report_time").cast("date").alias("report_day"), "n_reports"))
    return run_stream(counts.writeStream.outputMode("update")
                .foreachBatch(lambda b, e: write_batch(b, f"{out_dir}/daily", e)), checkpoint_dir, available_now)


def watermarked_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest (largest, as counts only grow) value per key, of open days as well as closed ones."""
    ups = _read_epochs(spark, f"{out_dir}/daily", "area int, report_day date, n_reports bigint")
    return ups.groupBy("area", "report_day").agg(F.max("n_reports").alias("n_reports"))
