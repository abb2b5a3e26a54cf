import pytest

from citybeat.plans import calendar_reports as cr
from tests.helpers import assert_same_rows

CASES = [
    (cr.top_three_months_per_year, cr.TOP_THREE_MONTHS_PER_YEAR_SQL),
    (cr.street_crimes_by_day_part, cr.STREET_CRIMES_BY_DAY_PART_SQL),
    (cr.area_year_pivot, cr.AREA_YEAR_PIVOT_SQL),
    (cr.crime_type_yoy_change, cr.CRIME_TYPE_YOY_CHANGE_SQL),
    (cr.rolling_12_month_counts_by_area, cr.ROLLING_12_MONTH_COUNTS_BY_AREA_SQL),
    (cr.area_rank_by_year, cr.AREA_RANK_BY_YEAR_SQL),
    (cr.hour_weekday_heatmap, cr.HOUR_WEEKDAY_HEATMAP_SQL),
    (cr.reporting_delay_by_crime, cr.REPORTING_DELAY_BY_CRIME_SQL),
    (cr.late_report_share_by_year, cr.LATE_REPORT_SHARE_BY_YEAR_SQL),
    (cr.arrest_rate_by_area_year, cr.ARREST_RATE_BY_AREA_YEAR_SQL),
    (cr.weapon_category_by_area_year, cr.WEAPON_CATEGORY_BY_AREA_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)
