"""Streaming jobs over a landing folder written by the test from the odd export records."""

import os
import tempfile
from datetime import timezone
from functools import partial

from pyspark.sql import functions as F
from citybeat.sources.exports import valid_records, with_typed_dates
from citybeat.sources.tables import  export_records
from citybeat.streaming import exports_stream as xs


def _land(spark, root, landing):
    """One Parquet file per export file, modification time = arrival time."""
    recs = export_records(spark, root).withColumn("k", F.regexp_replace("file_name", "[^A-Za-z0-9-]", "_"))
    staging = landing + "-staging"
    recs.repartition("k").write.partitionBy("k").parquet(staging)
    arrivals = {r.k: r.a for r in recs.groupBy("k").agg(F.min("arrived_at").alias("a")).collect()}
    os.makedirs(landing)
    for k, at in arrivals.items():
        folder = f"{staging}/k={k}"
        for i, part in enumerate(sorted(p for p in os.listdir(folder) if p.endswith(".parquet"))):
            target = f"{landing}/{k}-{i}.parquet"
            os.link(f"{folder}/{part}", target)
            ts = at.replace(tzinfo=timezone.utc).timestamp()
            os.utime(target, (ts, ts))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_dedup_keeps_first_record(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-test-")
    _land(spark, odd, f"{work}/landing")
    xs.start_first_records(spark, f"{work}/landing", f"{work}/out", f"{work}/chk", firearm_only=False,
                           files_per_batch=8).awaitTermination()
    got = xs.first_records(spark, f"{work}/out").select("dr_no", "file_name", "record_no")
    v = valid_records(export_records(spark, odd))
    want = (v.groupBy("dr_no").agg(F.min(F.struct("arrived_at", "file_name", "record_no")).alias("k"))
            .select("dr_no", "k.file_name", "k.record_no"))
    assert _rows(got) == _rows(want)


def test_watermarked_daily_counts_never_exceed_batch_counts(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-test-")
    _land(spark, odd, f"{work}/landing")
    xs.start_watermarked_daily_counts(spark, f"{work}/landing", f"{work}/out", f"{work}/chk",
                                      files_per_batch=8).awaitTermination()
    got = {(r.area, r.report_day): r.n_reports for r in xs.watermarked_daily_counts(spark, f"{work}/out").collect()}
    v = with_typed_dates(valid_records(export_records(spark, odd)))
    full = {(r.area, r.date_rptd): r.n for r in
            v.groupBy("area", "date_rptd").agg(F.countDistinct("dr_no").alias("n")).collect()}
    assert got
    assert len(set(got)) == len(got)
    assert all(0 < n <= full[k] for k, n in got.items())


def test_state_is_kept_on_disk(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-test-")
    _land(spark, odd, f"{work}/landing")
    jobs = [xs.start_weekly_counts, xs.start_watermarked_daily_counts, partial(xs.start_first_records, firearm_only=True)]
    for i, start in enumerate(jobs):
        query = start(spark, f"{work}/landing", f"{work}/out{i}", f"{work}/chk{i}", files_per_batch=100)
        query.awaitTermination()
        for state in query.lastProgress["stateOperators"]:
            assert any(name.startswith("rocksdb") for name in state["customMetrics"])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
