from decimal import Decimal

import pytest
from pyspark.sql import types as T

from citybeat.plans import archive as ar
from citybeat.sources import files
from citybeat.sources.files import csv_scan, csv_to_parquet, parquet_scan


def test_csv_round_trip_loses_nothing(spark, odd, tmp_path):
    back = ar.archive_csv_round_trip(spark, odd, out_dir=str(tmp_path / "csv"))
    src = spark.read.parquet(f"{odd}/crime_reports.parquet")
    assert back.dtypes == src.dtypes
    norm = [tuple(None if v == "" else v for v in r) for r in src.collect()]
    got = [tuple(r) for r in back.collect()]
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(got, key=key) == sorted(norm, key=key)


def test_partitioned_write_counts(spark, odd, tmp_path):
    out = str(tmp_path / "by_year")
    counts = ar.archive_partitioned_write(spark, odd, out_dir=out).collect()
    total = spark.read.parquet(f"{odd}/crime_reports.parquet").count()
    assert sum(r.n_rows for r in counts) == total
    with pytest.raises(Exception):
        ar.archive_partitioned_write(spark, odd, out_dir=out)


def test_typed_scan_prunes(spark, odd):
    df = ar.typed_archive_scan(spark, odd)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "In(area, [1,2,3])" in plan.split("PushedFilters")[1]
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert {c.split(":")[0] for c in read.split(",")} == set(ar.SCAN_COLUMNS)
    assert df.columns == ar.SCAN_COLUMNS
    rows = df.collect()
    assert rows and all(r.area in (1, 2, 3) and 2015 <= r.date_occ.year <= 2019 for r in rows)


def test_typed_load_occurred_at(spark, odd):
    df = ar.archive_typed_load(spark, odd)
    assert dict(df.dtypes)["occurred_at"] == "timestamp_ntz"
    for r in df.where("occurred_at IS NOT NULL").limit(200).collect():
        assert r.occurred_at.date() == r.date_occ
        assert r.occurred_at.hour == r.time_occ // 100 and r.occurred_at.minute == r.time_occ % 100


# Hand-written CSV, made up for the test: quoting, doubled quotes, a line break,
# non-ASCII text, an empty amount, a bad amount and a short row.
HAND_CSV = (
    'id,name,amount,seen_at\n'
    '1,plain,1.50,2024-01-01T00:00:07.179575\n'
    '2,"comma, inside",2.00,2024-01-02T00:00:00.000000\n'
    '3,"say ""hi""",3.25,2024-01-03T00:00:00.000000\n'
    '4,"two\nlines",4.00,2024-01-04T00:00:00.000000\n'
    '5,Αθήνα,,2024-01-05T00:00:00.000000\n'
    '6,bad amount,abc,2024-01-06T00:00:00.000000\n'
    '7,too few\n'
)
HAND_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                            T.StructField("amount", T.DecimalType(10, 2)),
                            T.StructField("seen_at", T.TimestampNTZType())])
TS_OPTS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def test_csv_scan_keep_and_fail(spark, tmp_path):
    path = tmp_path / "hand.csv"
    path.write_text(HAND_CSV, encoding="utf-8")
    kept = csv_scan(spark, str(path), schema=HAND_SCHEMA, on_malformed="keep", multiline=True, **TS_OPTS)
    rows = {r.id: r for r in kept.cache().collect()}
    assert len(rows) == 7
    assert rows[2].name == "comma, inside" and rows[3].name == 'say "hi"' and rows[4].name == "two\nlines"
    assert rows[5].name == "Αθήνα" and rows[5].amount is None and rows[1].amount == Decimal("1.50")
    assert rows[1].seen_at.microsecond == 179575
    assert rows[6]._corrupt_record is not None and rows[7]._corrupt_record is not None
    assert all(rows[i]._corrupt_record is None for i in range(1, 6))
    with pytest.raises(Exception):
        csv_to_parquet(spark, {"hand": {"paths": str(path), "schema": HAND_SCHEMA,
                                        "options": {"multiline": True, **TS_OPTS}}}, str(tmp_path / "out"))


def test_csv_to_parquet_counts_and_scan(spark, tmp_path):
    good = tmp_path / "good"
    good.mkdir()
    (good / "a.csv").write_text("id,name\n1,x\n2,y\n", encoding="utf-8")
    (good / "b.csv").write_text("id,name\n3,z\n", encoding="utf-8")
    (good / "c.csv").write_text("id,name\n", encoding="utf-8")          # header only
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    out = str(tmp_path / "pq")
    report = csv_to_parquet(spark, {"people": {"paths": str(good), "schema": schema}}, out).collect()
    assert [(r.dataset, r.n_rows) for r in report] == [("people", 3)]
    back = parquet_scan(spark, f"{out}/people", columns=["name"], where="id >= 2")
    assert sorted(r.name for r in back.collect()) == ["y", "z"]
    with pytest.raises(Exception):
        csv_to_parquet(spark, {"people": {"paths": str(good), "schema": schema}}, out)


def test_reordered_header_is_refused(spark, tmp_path):
    bad = tmp_path / "reordered"
    bad.mkdir()
    (bad / "b.csv").write_text("name,id\nz,3\n", encoding="utf-8")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    with pytest.raises(Exception):
        csv_scan(spark, str(bad), schema=schema).collect()



from citybeat.plans import approx as ap
from citybeat.plans import near_repeat as nr
from tests.helpers import assert_same_rows

SQL_CASES = [
    (ar.archive_typed_load, ar.ARCHIVE_TYPED_LOAD_SQL),
    (ar.archive_csv_round_trip, ar.ARCHIVE_CSV_ROUND_TRIP_SQL),
    (ar.archive_partitioned_write, ar.ARCHIVE_PARTITIONED_WRITE_SQL),
    (ar.typed_archive_scan, ar.TYPED_ARCHIVE_SCAN_SQL),
    (ap.heavy_hitter_mocodes_approx, ap.HEAVY_HITTER_MOCODES_APPROX_SQL),
    (nr.near_repeat_pairs, nr.NEAR_REPEAT_PAIRS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


from citybeat.plans import exports_sql as xsql
from citybeat.plans import geo_reports as g
from citybeat.plans import models as m
from citybeat.plans import nightly as nt

MORE_SQL = [
    (g.station_pair_distances, g.STATION_PAIR_DISTANCES_SQL),
    (nr.near_repeat_chains, nr.NEAR_REPEAT_CHAINS_SQL),
    (m.mocode_frequent_itemsets, m.MOCODE_FREQUENT_ITEMSETS_SQL),
    (nt.nightly_report_run, nt.NIGHTLY_REPORT_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", MORE_SQL, ids=[c[0].__name__ for c in MORE_SQL])
def test_more_reference_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_stream_reference_sql_runs(odd):
    from tests.helpers import duck_rows
    for sql in (xsql.STREAM_INGEST_SQL, xsql.STREAM_WEEKLY_COUNTS_SQL, xsql.STREAM_FIREARM_ALERTS_SQL,
                xsql.STREAM_DEDUP_REPORTS_SQL):
        cols, rows = duck_rows(odd, sql)
        assert cols and rows


def test_large_tables_become_many_csv_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "FILE_ROWS", 10, raising=False)
    table = spark.range(25).selectExpr("id", "concat('line\n', id) AS text").coalesce(1)
    files.csv_sink(table, str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 3
    back = csv_scan(spark, str(tmp_path / "csv"), schema=table.schema, multiline=True)
    assert sorted(back.collect()) == table.collect()
