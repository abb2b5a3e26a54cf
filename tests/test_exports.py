"""Export-file jobs against an independent validator built on Python's csv module."""

import csv
import re
from datetime import datetime

from pyspark.sql import functions as F

from citybeat.plans import exports as ex
from citybeat.sources.exports import EXPECTED_HEADER, header_matches, parse_export_records, valid_records
from citybeat.sources.tables import EXPORT_RECORD_SCHEMA, REPORT_NAMES

INT_COLS = {"time_occ", "area", "rpt_dist_no", "crm_cd", "vict_age", "premis_cd", "weapon_used_cd",
            "crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4"}
NAMES = ["dr_no", "date_rptd", "date_occ", "time_occ", "area", "area_name", "rpt_dist_no", "crm_cd",
         "crm_cd_desc", "mocodes", "vict_age", "vict_sex", "vict_descent", "premis_cd", "premis_desc",
         "weapon_used_cd", "weapon_desc", "status", "status_desc", "crm_cd_1", "crm_cd_2", "crm_cd_3",
         "crm_cd_4", "location", "cross_street", "lat", "lon"]


def _date_ok(s):
    if not re.fullmatch(r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)", s):
        return False
    try:
        datetime.strptime(s, "%m/%d/%Y %I:%M:%S %p")
        return True
    except ValueError:
        return False


def classify(rec):
    """(reason or None, parsed dict or None) for one data record."""
    if rec.strip() == "":
        return "empty", None
    if rec.count('"') % 2 == 1:
        return "unbalanced_quote", None
    fields = next(csv.reader([rec]))
    if len(fields) != 27:
        return "field_count", None
    row = {}
    for n, v in zip(NAMES, fields):
        v = None if v == "" else v
        if v is not None and n == "dr_no" or (v is not None and n in INT_COLS):
            if not re.fullmatch(r"[+-]?\d+", v) or abs(int(v)) >= 2 ** 31 and n != "dr_no":
                return "bad_value", None
            v = int(v)
        elif v is not None and n in ("lat", "lon"):
            try:
                v = float(v)
            except ValueError:
                return "bad_value", None
        elif v is not None and n in ("date_rptd", "date_occ") and not _date_ok(v):
            return "bad_value", None
        row[n] = v
    if any(row[k] is None for k in ("dr_no", "date_rptd", "date_occ", "area", "crm_cd")):
        return "bad_value", None
    return None, row


def _records(spark, root):
    return spark.read.parquet(f"{root}/export_records.parquet").collect()


def test_reject_reasons_match_independent_validator(spark, odd):
    expected = {}
    for r in _records(spark, odd):
        if r.record_no > 1:
            reason, _ = classify(r.record)
            if reason:
                expected[(r.file_name, r.record_no)] = reason
    got = {(r.file_name, r.record_no): r.reason for r in ex.export_reject_quarantine(spark, odd).collect()}
    assert got == expected
    assert set(got.values()) <= {"empty", "unbalanced_quote", "field_count", "bad_value"}


def test_csv_scan_typed_values(spark, odd):
    expected = {}
    for r in _records(spark, odd):
        if r.record_no > 1:
            reason, row = classify(r.record)
            expected[(r.file_name, r.record_no)] = (row, r.record if reason else None)
    rows = ex.csv_scan(spark, odd).collect()
    assert len(rows) == len(expected)
    for r in rows:
        row, corrupt = expected[(r.file_name, r.record_no)]
        assert r.corrupt_record == corrupt
        if row is None:
            assert all(r[n] is None for n in NAMES)
        else:
            assert {n: r[n] for n in NAMES} == row


def test_conversion_counts_and_outputs(spark, odd, tmp_path):
    out = str(tmp_path / "conv")
    report = {r.file_name: r for r in ex.export_csv_to_parquet(spark, odd, out_dir=out).collect()}
    per_file = {}
    for r in _records(spark, odd):
        f = per_file.setdefault(r.file_name, [0, 0])
        if r.record_no > 1:
            f[0] += 1
            f[1] += classify(r.record)[0] is None
    assert set(report) == set(per_file)
    for name, (n, ok) in per_file.items():
        assert (report[name].n_records, report[name].n_loaded, report[name].n_rejected) == (n, ok, n - ok)
    loaded = spark.read.parquet(f"{out}/reports")
    assert loaded.count() == sum(v[1] for v in per_file.values())
    assert dict(loaded.dtypes)["date_occ"] == "date"
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.count() == sum(v[0] - v[1] for v in per_file.values())


def test_header_audit(spark, odd):
    expected_header = ",".join(NAMES)
    heads, counts = {}, {}
    for r in _records(spark, odd):
        counts[r.file_name] = counts.get(r.file_name, 0) + (r.record_no > 1)
        if r.record_no == 1:
            heads[r.file_name] = r.record
    for r in ex.export_header_audit(spark, odd).collect():
        h = heads.get(r.file_name)
        assert r.exact_match == (h == expected_header)
        loose = h is not None and [x.strip().upper() for x in h.split(",")] == [x.upper() for x in NAMES]
        assert r.case_match == loose
        assert r.n_data_records == counts[r.file_name]


def test_late_file_audit(spark, odd):
    files = {}
    for r in _records(spark, odd):
        files[r.file_name] = min(files.get(r.file_name, r.arrived_at), r.arrived_at)
    week = {f: f.split("/")[1] for f in files}
    expected = {}
    for f in files:
        n = sum(1 for g in files if week[g] > week[f] and files[g] < files[f])
        if n:
            expected[f] = n
    got = {r.file_name: r.n_overtaken for r in ex.late_file_audit(spark, odd).collect()}
    assert got == expected


def test_resend_audit(spark, odd):
    valid = [(r, classify(r.record)[1]) for r in _records(spark, odd) if r.record_no > 1]
    valid = [(r, row) for r, row in valid if row is not None]
    by_dr = {}
    for r, row in valid:
        by_dr.setdefault(row["dr_no"], []).append(r)
    expected = {}
    for dr, rs in by_dr.items():
        texts = [r.record for r in rs]
        if len(texts) != len(set(texts)):
            expected[dr] = (len(rs), len(set(texts)), len({r.file_name for r in rs}))
    got = {r.dr_no: (r.n_records, r.n_distinct_texts, r.n_files) for r in ex.export_resend_audit(spark, odd).collect()}
    assert got == expected


def test_correction_impact_summary(spark, odd):
    archive = {}
    for r in spark.read.parquet(f"{odd}/crime_reports.parquet").collect():
        a = archive.setdefault(r.dr_no, {"zero": True, "statuses": set()})
        a["zero"] = a["zero"] and r.lat == 0 and r.lon == 0
        if r.status is not None:
            a["statuses"].add(r.status)
    expected = {}
    for r in _records(spark, odd):
        if r.record_no < 2:
            continue
        reason, row = classify(r.record)
        if reason:
            continue
        e = expected.setdefault(r.file_name, [0, 0, 0, 0, 0])
        e[0] += 1
        a = archive.get(row["dr_no"])
        if a is None:
            continue
        e[1] += 1
        moved = row["lat"] is not None and row["lon"] is not None and not (row["lat"] == 0 and row["lon"] == 0)
        if a["zero"] and moved:
            e[2] += 1
        elif row["status"] not in a["statuses"]:
            e[3] += 1
        else:
            e[4] += 1
    got = {r.file_name: [r.n_valid, r.n_corrections, r.n_position_fix, r.n_status_change, r.n_other]
           for r in ex.correction_impact_summary(spark, odd).collect()}
    assert got == expected


import pytest
from citybeat.plans import exports_sql as xsql
from tests.helpers import assert_same_rows

SQL_CASES = [
    (ex.export_reject_quarantine, xsql.EXPORT_REJECT_QUARANTINE_SQL),
    (ex.csv_scan, xsql.CSV_SCAN_SQL),
    (ex.export_csv_to_parquet, xsql.EXPORT_CSV_TO_PARQUET_SQL),
    (ex.export_resend_audit, xsql.EXPORT_RESEND_AUDIT_SQL),
    (ex.correction_impact_summary, xsql.CORRECTION_IMPACT_SUMMARY_SQL),
    (ex.export_header_audit, xsql.EXPORT_HEADER_AUDIT_SQL),
    (ex.late_file_audit, xsql.LATE_FILE_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def _record(**changes):
    """A valid export record, made up for the test, with some raw fields replaced."""
    fields = {"dr_no": "200100001", "date_rptd": "01/02/2020 12:00:00 AM", "date_occ": "01/01/2020 12:00:00 AM", "time_occ": "5",
              "area": "1", "area_name": "Central", "crm_cd": "310", "lat": "34.05", "lon": "-118.25"} | changes
    return ",".join(fields.get(name, "") for name in REPORT_NAMES)


def test_field_splitting(spark):
    cases = {
        _record(area_name='"Cen"tral'): "bad_value",          # text after a closing quote
        _record(area_name='Cen "x" tral'): None,
        _record(area_name='"Cen,""t""\nral"'): None,
        _record(dr_no=""): "bad_value",                        # an empty first field is still a field
        _record(lon=""): None,                                 # so is an empty last one
        "," + _record(): "field_count",
        _record() + ",": "field_count",
        _record()[:-len(",-118.25")]: "field_count",
        _record(area_name='"Central'): "unbalanced_quote",
        " \t": "empty",
    }
    rows = [("exports/2020-01-06/extract-a.csv", i + 2, datetime(2020, 1, 6), text) for i, text in enumerate(cases)]
    parsed = parse_export_records(spark.createDataFrame(rows, EXPORT_RECORD_SCHEMA)).collect()
    assert {r.record: r.reason for r in parsed} == cases
    names = {r.area_name for r in parsed if r.is_valid}
    assert names == {'Cen "x" tral', 'Cen,"t"\nral', "Central"}


def test_header_with_white_space_matches(spark):
    header = "\t" + EXPECTED_HEADER.lower().replace(",", " , ") + "\r"
    exact, loose = header_matches(F.lit(header))
    assert tuple(spark.range(1).select(exact, loose).first()) == (False, True)


def test_late_files_count_overtaken_ones(spark, tmp_path):
    # (week, day of arrival): the first file lands after two later weeks, the third after one.
    files = [("2020-01-06", 30), ("2020-01-13", 14), ("2020-01-20", 29), ("2020-01-27", 28), ("2020-02-03", 30), ("2020-01-13", 14)]
    rows = [(f"exports/{week}/extract-{i}.csv", 1, datetime(2020, 1, day), "x") for i, (week, day) in enumerate(files)]
    spark.createDataFrame(rows, EXPORT_RECORD_SCHEMA).write.parquet(str(tmp_path / "export_records.parquet"))
    got = {(r.file_name, r.n_overtaken) for r in ex.late_file_audit(spark, str(tmp_path)).collect()}
    want = {(a[0], n) for a, (week, day) in zip(rows, files) if (n := sum(w > week and d < day for w, d in files))}
    assert got == want and len(want) == 2


def test_parsing_stays_small_enough_for_the_jvm_to_compile(spark, capsys):
    records = spark.createDataFrame([("a.csv", 2, datetime(2024, 1, 1), "1,2")], EXPORT_RECORD_SCHEMA)
    valid_records(records).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # longer methods are interpreted, not compiled


def test_counting_quotes_looks_up_no_characters(spark, capsys):
    # ``translate`` looks up every character of a record, which took a third of all parsing time.
    texts = [_record(area_name='""'), _record(area_name='""""'), _record(area_name='é "'), _record(area_name="é")]
    records = spark.createDataFrame([("a.csv", i + 2, datetime(2024, 1, 1), text) for i, text in enumerate(texts)], EXPORT_RECORD_SCHEMA)
    parsed = parse_export_records(records)
    got = [(r.reason, r.area_name) for r in parsed.orderBy("record_no").collect()]
    assert got == [(None, None), (None, '"'), ("unbalanced_quote", None), (None, "é")]
    parsed.explain("codegen")
    assert "StringTranslate" not in capsys.readouterr().out
