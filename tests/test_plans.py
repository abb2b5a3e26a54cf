"""Physical-plan checks: pushdown, pruning, join strategy and shuffles."""

from citybeat.plans import calendar_reports, geo_reports
from citybeat.sources.files import parquet_scan


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_pushes_filters_and_prunes_columns(spark, odd):
    df = parquet_scan(spark, f"{odd}/crime_reports.parquet", columns=["dr_no", "area"], where="area = 3")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(area), EqualTo(area,3)]" in plan
    assert "ReadSchema: struct<dr_no:bigint,area:int>" in plan


def test_report_counts_read_only_needed_columns(spark, odd):
    plan = _plan(calendar_reports.top_three_months_per_year(spark, odd))
    assert "ReadSchema: struct<dr_no:bigint,date_occ:string>" in plan


def test_station_join_is_broadcast(spark, odd):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(geo_reports.great_circle_distance(spark, odd))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_nearest_station_does_not_shuffle_points_for_stations(spark, odd):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(geo_reports.nearest_station(spark, odd))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One exchange for the distinct positions; the station list arrives as a subquery value.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan.split("Subquery")[0]
