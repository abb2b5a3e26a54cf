import pytest

from citybeat.plans import geo_reports as g
from citybeat.plans import zips as z
from tests.helpers import assert_same_rows

CASES = [
    (g.great_circle_distance, g.GREAT_CIRCLE_DISTANCE_SQL),
    (g.distance_summary_by_station, g.DISTANCE_SUMMARY_BY_STATION_SQL),
    (g.nearest_station, g.NEAREST_STATION_SQL),
    (g.nearest_station_k3, g.NEAREST_STATION_K3_SQL),
    (g.handling_vs_nearest_mismatch, g.HANDLING_VS_NEAREST_MISMATCH_SQL),
    (g.reports_within_radius_of_station, g.REPORTS_WITHIN_RADIUS_OF_STATION_SQL),
    (g.area_centroid_by_year, g.AREA_CENTROID_BY_YEAR_SQL),
    (g.coordinate_quality_audit, g.COORDINATE_QUALITY_AUDIT_SQL),
    (g.report_geo_enrichment, g.REPORT_GEO_ENRICHMENT_SQL),
    (g.grid_cell_hotspots, g.GRID_CELL_HOTSPOTS_SQL),
    (g.geodesic_distance, g.GEODESIC_DISTANCE_SQL),
    (g.firearm_station_distance_by_year, g.FIREARM_STATION_DISTANCE_BY_YEAR_SQL),
    (g.firearm_station_distance_by_division, g.FIREARM_STATION_DISTANCE_BY_DIVISION_SQL),
    (g.firearm_nearest_station_by_year, g.FIREARM_NEAREST_STATION_BY_YEAR_SQL),
    (g.firearm_nearest_station_by_division, g.FIREARM_NEAREST_STATION_BY_DIVISION_SQL),
    (z.geo_lookup_normalize, z.GEO_LOOKUP_NORMALIZE_SQL),
    (z.zip_income_parse, z.ZIP_INCOME_PARSE_SQL),
    (z.report_zip_codes, z.REPORT_ZIP_CODES_SQL),
    (z.crimes_by_zip_with_income, z.CRIMES_BY_ZIP_WITH_INCOME_SQL),
    (z.income_crime_correlation, z.INCOME_CRIME_CORRELATION_SQL),
    (z.income_decile_crime_mix, z.INCOME_DECILE_CRIME_MIX_SQL),
    (z.zip_coverage_audit, z.ZIP_COVERAGE_AUDIT_SQL),
    (z.victim_descent_rich_poor_zips, z.VICTIM_DESCENT_RICH_POOR_ZIPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)
