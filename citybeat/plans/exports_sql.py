"""Reference SQL (DuckDB) for export-record validation and the jobs built on it.

``PARSED_EXPORTS`` reproduces ``citybeat.sources.exports.parse_export_records``
in SQL: the same field pattern, unquoting, typed checks and reject reasons.
"""

from __future__ import annotations

from citybeat.sources.tables import REPORT_COLUMNS, REPORT_NAMES

_INTS = {n for n, t in REPORT_COLUMNS if t.simpleString() == "int"}
_FIELD = ',("(?:[^"]|"")*"|[^,]*)'
_INT = "^[+-]?[0-9]+$"
_DEC = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
_STAMP = "^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)$"


def _typed(name: str, i: int) -> tuple[str, str]:
    raw = f"txt[{i + 1}]"
    if name == "dr_no" or name in _INTS:
        sql_type = "BIGINT" if name == "dr_no" else "INTEGER"
        value = f"CASE WHEN regexp_matches({raw}, '{_INT}') THEN TRY_CAST({raw} AS {sql_type}) END"
        return value, f"({raw} IS NULL OR ({value}) IS NOT NULL)"
    if name in ("lat", "lon"):
        value = f"CASE WHEN regexp_matches({raw}, '{_DEC}') THEN TRY_CAST({raw} AS DOUBLE) END"
        return value, f"({raw} IS NULL OR ({value}) IS NOT NULL)"
    if name in ("date_rptd", "date_occ"):
        ok = (f"({raw} IS NULL OR (regexp_matches({raw}, '{_STAMP}') "
              f"AND try_strptime({raw}, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL))")
        return raw, ok
    return raw, "true"


def _parsed() -> str:
    typed = [_typed(n, i) for i, n in enumerate(REPORT_NAMES)]
    checks = " AND ".join(ok for _, ok in typed)
    required = " AND ".join(f"({typed[REPORT_NAMES.index(n)][0]}) IS NOT NULL"
                            for n in ("dr_no", "date_rptd", "date_occ", "area", "crm_cd"))
    unquote = ("lambda x: nullif(CASE WHEN length(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
               "THEN replace(substr(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END, '')")
    return f"""
t AS (SELECT file_name, record_no, arrived_at, record,
             list_transform(regexp_extract_all(',' || record, '{_FIELD}', 1), {unquote}) AS txt,
             array_to_string(regexp_extract_all(',' || record, '{_FIELD}', 1), ',') = record AS whole
      FROM export_records),
c AS (SELECT *, record_no = 1 AS is_header,
             CASE WHEN record_no = 1 THEN NULL
                  WHEN regexp_matches(record, '^\\s*$') THEN 'empty'
                  WHEN (length(record) - length(replace(record, '"', ''))) % 2 = 1 THEN 'unbalanced_quote'
                  WHEN len(txt) <> 27 THEN 'field_count'
                  WHEN NOT (whole AND {checks} AND {required}) THEN 'bad_value' END AS reason
      FROM t),
parsed AS (SELECT file_name, record_no, arrived_at, record, is_header, reason,
                  NOT is_header AND reason IS NULL AS is_valid,
                  {", ".join(f"CASE WHEN NOT is_header AND reason IS NULL THEN {v} END AS {n}" for (v, _), n in zip(typed, REPORT_NAMES))}
           FROM c),
valid AS (SELECT * FROM parsed WHERE is_valid)"""


PARSED_EXPORTS = _parsed()
_COLS = ", ".join(REPORT_NAMES)

EXPORT_REJECT_QUARANTINE_SQL = f"""WITH {PARSED_EXPORTS}
SELECT file_name, record_no, record, reason FROM parsed WHERE NOT is_header AND NOT is_valid
"""

CSV_SCAN_SQL = f"""WITH {PARSED_EXPORTS}
SELECT file_name, record_no, {_COLS}, CASE WHEN NOT is_valid THEN record END AS corrupt_record
FROM parsed WHERE NOT is_header
"""

EXPORT_CSV_TO_PARQUET_SQL = f"""WITH {PARSED_EXPORTS}
SELECT file_name, count(*) FILTER (WHERE NOT is_header) AS n_records, count(*) FILTER (WHERE is_valid) AS n_loaded,
       count(*) FILTER (WHERE NOT is_header AND NOT is_valid) AS n_rejected
FROM parsed GROUP BY file_name
"""

EXPORT_RESEND_AUDIT_SQL = f"""WITH {PARSED_EXPORTS},
resent AS (SELECT DISTINCT dr_no FROM valid GROUP BY dr_no, record HAVING count(*) >= 2)
SELECT dr_no, count(*) AS n_records, count(DISTINCT record) AS n_distinct_texts, count(DISTINCT file_name) AS n_files,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM valid WHERE dr_no IN (SELECT dr_no FROM resent) GROUP BY dr_no
"""

CORRECTION_IMPACT_SUMMARY_SQL = f"""WITH {PARSED_EXPORTS},
a AS (SELECT dr_no, bool_and(lat = 0 AND lon = 0) AS all_zero FROM crime_reports GROUP BY dr_no),
k AS (SELECT v.file_name, a.dr_no IS NOT NULL AS corr,
             a.dr_no IS NOT NULL AND coalesce(a.all_zero, false) AND v.lat IS NOT NULL AND v.lon IS NOT NULL
               AND NOT (v.lat = 0 AND v.lon = 0) AS fix,
             NOT EXISTS (SELECT 1 FROM crime_reports c WHERE c.dr_no = v.dr_no AND c.status = v.status) AS new_status
      FROM valid v LEFT JOIN a ON a.dr_no = v.dr_no)
SELECT file_name, count(*) AS n_valid, count(*) FILTER (WHERE corr) AS n_corrections,
       count(*) FILTER (WHERE fix) AS n_position_fix,
       count(*) FILTER (WHERE corr AND NOT fix AND new_status) AS n_status_change,
       count(*) FILTER (WHERE corr AND NOT fix AND NOT new_status) AS n_other
FROM k GROUP BY file_name
"""

_ARCHIVE_ORDER = ", ".join(["status DESC NULLS LAST"] + [f"{n} DESC NULLS LAST" for n in REPORT_NAMES])
_ARCHIVE_BEST = f"""archive_best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY {_ARCHIVE_ORDER}) AS rn
                 FROM (SELECT DISTINCT * FROM crime_reports)) WHERE rn = 1)"""


def _current(valid_filter: str) -> str:
    return f"""WITH {PARSED_EXPORTS}, {_ARCHIVE_BEST},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY arrived_at DESC, file_name DESC,
                                                       record_no DESC) AS rn
                          FROM valid WHERE {valid_filter}) WHERE rn = 1),
cur AS (SELECT {_COLS}, 'export' AS source FROM latest
        UNION ALL
        SELECT {_COLS}, 'archive' AS source FROM archive_best WHERE dr_no NOT IN (SELECT dr_no FROM latest))"""


REPORT_UPSERT_MERGE_SQL = _current("true") + "\nSELECT * FROM cur\n"
STATUS_AS_OF_SQL = _current("arrived_at <= TIMESTAMP '2023-01-01 00:00:00'") + "\nSELECT dr_no, status, source FROM cur\n"

STATUS_HISTORY_SCD_SQL = f"""WITH {PARSED_EXPORTS}, {_ARCHIVE_BEST},
ev AS (SELECT dr_no, 0 AS src, CAST(NULL AS TIMESTAMP) AS arrived_at, CAST(NULL AS VARCHAR) AS file_name,
              CAST(NULL AS INTEGER) AS record_no, status FROM archive_best
       UNION ALL SELECT dr_no, 1, arrived_at, file_name, record_no, status FROM valid),
o AS (SELECT *, row_number() OVER w AS n, lag(status) OVER w AS prev
      FROM ev WINDOW w AS (PARTITION BY dr_no ORDER BY src, arrived_at, file_name, record_no)),
s AS (SELECT * FROM o WHERE n = 1 OR status IS DISTINCT FROM prev)
SELECT dr_no, CAST(row_number() OVER w AS INTEGER) AS seq, status, arrived_at AS valid_from,
       lead(arrived_at) OVER w AS valid_to, lead(n) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY dr_no ORDER BY n)
"""

EXPORT_HEADER_AUDIT_SQL = f"""
WITH h AS (SELECT file_name, max(CASE WHEN record_no = 1 THEN record END) AS header,
                  count(*) FILTER (WHERE record_no > 1) AS n_data_records FROM export_records GROUP BY file_name)
SELECT file_name, coalesce(header = '{",".join(REPORT_NAMES)}', false) AS exact_match,
       coalesce(array_to_string(list_transform(string_split(header, ','), lambda x: upper(trim(x))), ',')
                = '{",".join(REPORT_NAMES).upper()}', false) AS case_match,
       n_data_records
FROM h
"""

LATE_FILE_AUDIT_SQL = """
WITH f AS (SELECT file_name, min(arrived_at) AS arrived_at,
                  CAST(regexp_extract(file_name, 'exports/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS week_date
           FROM export_records GROUP BY file_name)
SELECT a.file_name, a.week_date, a.arrived_at, count(*) AS n_overtaken
FROM f a JOIN f b ON b.week_date > a.week_date AND b.arrived_at < a.arrived_at
GROUP BY 1, 2, 3
"""


_DATE = "CAST(try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') AS DATE)"
_TYPED_COLS = ", ".join(_DATE.format(c=n) + f" AS {n}" if n in ("date_rptd", "date_occ") else n for n in REPORT_NAMES)

# Final results of the streaming jobs, which by design equal these batch results.
STREAM_INGEST_SQL = f"""WITH {PARSED_EXPORTS}
SELECT file_name, record_no, {_TYPED_COLS} FROM valid
"""

STREAM_WEEKLY_COUNTS_SQL = f"""WITH {PARSED_EXPORTS}
SELECT area, CAST(date_trunc('week', {_DATE.format(c='date_rptd')}) AS DATE) AS week_start,
       count(DISTINCT dr_no) AS n_reports
FROM valid GROUP BY 1, 2
"""


def _first_sql(where: str, cols: str) -> str:
    return f"""WITH {PARSED_EXPORTS},
f AS (SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY arrived_at, file_name, record_no) AS rn
      FROM valid WHERE {where})
SELECT {cols} FROM f WHERE rn = 1
"""


STREAM_FIREARM_ALERTS_SQL = _first_sql(
    "weapon_used_cd BETWEEN 100 AND 199",
    "dr_no, file_name, record_no, arrived_at, area, weapon_used_cd, " + _DATE.format(c="date_occ") + " AS date_occ")
STREAM_DEDUP_REPORTS_SQL = _first_sql("true", "dr_no, file_name, record_no, arrived_at, status")
