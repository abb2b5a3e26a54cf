import pytest

from citybeat.plans import profile_reports as pr
from citybeat.plans import quality as q
from tests.helpers import assert_same_rows

CASES = [
    (pr.victim_age_bands, pr.VICTIM_AGE_BANDS_SQL),
    (pr.victim_descent_by_area, pr.VICTIM_DESCENT_BY_AREA_SQL),
    (pr.premise_top_five_per_area, pr.PREMISE_TOP_FIVE_PER_AREA_SQL),
    (pr.mocode_top_per_crime, pr.MOCODE_TOP_PER_CRIME_SQL),
    (pr.secondary_crime_codes, pr.SECONDARY_CRIME_CODES_SQL),
    (pr.top_locations, pr.TOP_LOCATIONS_SQL),
    (pr.intersection_hotspots, pr.INTERSECTION_HOTSPOTS_SQL),
    (pr.area_crime_rollup, pr.AREA_CRIME_ROLLUP_SQL),
    (pr.repeat_location_incidents_7d, pr.REPEAT_LOCATION_INCIDENTS_7D_SQL),
    (q.column_null_profile, q.COLUMN_NULL_PROFILE_SQL),
    (q.date_validation_report, q.DATE_VALIDATION_REPORT_SQL),
    (q.archive_dedup, q.ARCHIVE_DEDUP_SQL),
    (q.duplicate_report_audit, q.DUPLICATE_REPORT_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_duplicate_report_audit_against_python(spark, odd):
    rows = q.duplicate_report_audit(spark, odd).collect()
    raw = spark.read.parquet(f"{odd}/crime_reports.parquet")
    cols = raw.columns
    groups = {}
    for r in raw.collect():
        groups.setdefault(r["dr_no"], []).append(tuple(r))
    expected = {}
    for k, rs in groups.items():
        if len(rs) < 2:
            continue
        diff = [c for i, c in enumerate(cols) if len({x[i] for x in rs}) > 1]
        expected[k] = (len(rs), len(set(rs)), diff)
    got = {r.dr_no: (r.n_rows, r.n_versions, list(r.differing_columns)) for r in rows}
    assert got == expected
