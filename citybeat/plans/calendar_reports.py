"""Report counts over calendar time: months, years, weekdays, delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citybeat.functions.dates import hhmm_hour, leading_date, valid_hhmm
from citybeat.plans.common import (SQL_OCC_DATE, SQL_RPTD_DATE, count_reports, top_n,
                                   with_year)
from citybeat.sources.tables import crime_reports

ARREST_STATUSES = ["AA", "JA"]   # status codes that mean an arrest (adult, juvenile)


def top_three_months_per_year(spark: SparkSession, root: str) -> DataFrame:
    """For each occurrence year, the three months with most distinct reports."""
    df = with_year(crime_reports(spark, root).select("dr_no", "date_occ"))
    months = count_reports(df.withColumn("month", F.month(leading_date("date_occ"))),
                           ["year", "month"], "crime_total")
    ranked = top_n(months, ["year"], [F.col("crime_total").desc(), F.col("month")], 3)
    return ranked.select("year", "month", "crime_total", F.col("rank").cast("int"))


TOP_THREE_MONTHS_PER_YEAR_SQL = f"""
WITH d AS (SELECT dr_no, {SQL_OCC_DATE} AS d FROM crime_reports),
m AS (SELECT year(d) AS year, month(d) AS month, count(DISTINCT dr_no) AS crime_total
      FROM d WHERE d IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY crime_total DESC, month) AS rank FROM m)
SELECT CAST(year AS INT) AS year, CAST(month AS INT) AS month, crime_total, CAST(rank AS INT) AS rank
FROM r WHERE rank <= 3
"""


def _day_part(hour):
    return (F.when((hour >= 5) & (hour <= 11), "morning")
             .when((hour >= 12) & (hour <= 16), "afternoon")
             .when((hour >= 17) & (hour <= 20), "evening")
             .otherwise("night"))


def street_crimes_by_day_part(spark: SparkSession, root: str) -> DataFrame:
    """Street crimes by part of the day, most frequent first."""
    df = (crime_reports(spark, root)
          .where(F.upper(F.trim(F.col("premis_desc"))) == "STREET")
          .where(valid_hhmm("time_occ"))
          .withColumn("day_part", _day_part(hhmm_hour("time_occ"))))
    return count_reports(df, ["day_part"]).orderBy(F.col("n_reports").desc(), "day_part")


STREET_CRIMES_BY_DAY_PART_SQL = """
WITH s AS (SELECT dr_no, time_occ // 100 AS h FROM crime_reports
           WHERE upper(trim(premis_desc)) = 'STREET' AND time_occ IS NOT NULL AND time_occ >= 0
             AND time_occ // 100 <= 23 AND time_occ % 100 <= 59)
SELECT CASE WHEN h BETWEEN 5 AND 11 THEN 'morning' WHEN h BETWEEN 12 AND 16 THEN 'afternoon'
            WHEN h BETWEEN 17 AND 20 THEN 'evening' ELSE 'night' END AS day_part,
       count(DISTINCT dr_no) AS n_reports
FROM s GROUP BY 1
"""


def area_year_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reports per area (rows) and occurrence year 2010-2024 (columns)."""
    years = list(range(2010, 2025))
    df = with_year(crime_reports(spark, root).select("dr_no", "area", "date_occ"))
    df = df.where(F.col("year").between(2010, 2024))
    counts = count_reports(df, ["area", "year"])
    wide = counts.groupBy("area").pivot("year", years).agg(F.first("n_reports"))
    return wide.select("area", *[F.coalesce(F.col(str(y)), F.lit(0)).cast("bigint").alias(f"y{y}")
                                 for y in years])


AREA_YEAR_PIVOT_SQL = f"""
WITH d AS (SELECT dr_no, area, year({SQL_OCC_DATE}) AS y FROM crime_reports),
c AS (SELECT area, y, count(DISTINCT dr_no) AS n FROM d WHERE y BETWEEN 2010 AND 2024 GROUP BY 1, 2)
SELECT area, {", ".join(f"CAST(coalesce(sum(n) FILTER (WHERE y = {y}), 0) AS BIGINT) AS y{y}" for y in range(2010, 2025))}
FROM c GROUP BY area
"""


def crime_type_yoy_change(spark: SparkSession, root: str) -> DataFrame:
    """Per crime code and year: reports, the previous year's reports and the change."""
    df = with_year(crime_reports(spark, root).select("dr_no", "crm_cd", "date_occ"))
    cur = count_reports(df, ["crm_cd", "year"])
    prev = cur.select(F.col("crm_cd").alias("p_crm_cd"), (F.col("year") + 1).alias("p_year"),
                      F.col("n_reports").alias("p_reports"))
    out = cur.join(prev, F.col("crm_cd").eqNullSafe(F.col("p_crm_cd")) & (F.col("year") == F.col("p_year")), "left")
    prev_n = F.coalesce(F.col("p_reports"), F.lit(0)).cast("bigint")
    return out.select("crm_cd", "year", "n_reports", prev_n.alias("prev_reports"),
                      (F.col("n_reports") - prev_n).alias("change"))


CRIME_TYPE_YOY_CHANGE_SQL = f"""
WITH d AS (SELECT dr_no, crm_cd, year({SQL_OCC_DATE}) AS year FROM crime_reports),
c AS (SELECT crm_cd, year, count(DISTINCT dr_no) AS n_reports FROM d WHERE year IS NOT NULL GROUP BY 1, 2)
SELECT a.crm_cd, CAST(a.year AS INT) AS year, a.n_reports, coalesce(b.n_reports, 0) AS prev_reports,
       a.n_reports - coalesce(b.n_reports, 0) AS change
FROM c a LEFT JOIN c b ON a.crm_cd IS NOT DISTINCT FROM b.crm_cd AND b.year = a.year - 1
"""


def rolling_12_month_counts_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts per area, gaps filled, with a trailing twelve-month total."""
    df = crime_reports(spark, root).select("dr_no", "area", "date_occ")
    df = df.withColumn("month_start", F.trunc(leading_date("date_occ"), "month")).where("month_start IS NOT NULL")
    monthly = count_reports(df, ["area", "month_start"])
    # One calendar row per month between each area's first and last month.
    span = monthly.groupBy("area").agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    calendar = span.select("area", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    filled = (calendar.join(monthly, ["area", "month_start"], "left")
              .withColumn("n_reports", F.coalesce("n_reports", F.lit(0)).cast("bigint")))
    w = Window.partitionBy("area").orderBy("month_start").rowsBetween(-11, 0)
    return filled.withColumn("trailing_12", F.sum("n_reports").over(w).cast("bigint")) \
                 .select("area", "month_start", "n_reports", "trailing_12")


ROLLING_12_MONTH_COUNTS_BY_AREA_SQL = f"""
WITH d AS (SELECT dr_no, area, CAST(date_trunc('month', {SQL_OCC_DATE}) AS DATE) AS m FROM crime_reports),
c AS (SELECT area, m, count(DISTINCT dr_no) AS n FROM d WHERE m IS NOT NULL GROUP BY 1, 2),
s AS (SELECT area, min(m) AS lo, max(m) AS hi FROM c GROUP BY 1),
cal AS (SELECT area, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM s),
f AS (SELECT cal.area, cal.m, coalesce(c.n, 0) AS n FROM cal LEFT JOIN c USING (area, m))
SELECT area, m AS month_start, CAST(n AS BIGINT) AS n_reports,
       CAST(sum(n) OVER (PARTITION BY area ORDER BY m ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS trailing_12
FROM f
"""


def area_rank_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of areas by yearly report count, with the previous year's rank."""
    df = with_year(crime_reports(spark, root).select("dr_no", "area", "date_occ"))
    counts = count_reports(df, ["year", "area"])
    ranked = counts.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("year").orderBy(F.col("n_reports").desc())).cast("int"))
    prev = ranked.select((F.col("year") + 1).alias("year"), "area", F.col("rank").alias("prev_rank"))
    return ranked.join(prev, ["year", "area"], "left").select("year", "area", "n_reports", "rank", "prev_rank")


AREA_RANK_BY_YEAR_SQL = f"""
WITH d AS (SELECT dr_no, area, year({SQL_OCC_DATE}) AS year FROM crime_reports),
c AS (SELECT year, area, count(DISTINCT dr_no) AS n_reports FROM d WHERE year IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY n_reports DESC) AS rank FROM c)
SELECT CAST(a.year AS INT) AS year, a.area, a.n_reports, CAST(a.rank AS INT) AS rank, CAST(b.rank AS INT) AS prev_rank
FROM r a LEFT JOIN r b ON b.area = a.area AND b.year = a.year - 1
"""


def hour_weekday_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reports by ISO weekday (1 = Monday) and hour of occurrence."""
    df = crime_reports(spark, root).select("dr_no", "date_occ", "time_occ")
    df = (df.withColumn("d", leading_date("date_occ"))
            .where(F.col("d").isNotNull() & valid_hhmm("time_occ"))
            .withColumn("weekday", ((F.dayofweek("d") + 5) % 7 + 1).cast("int"))
            .withColumn("hour", hhmm_hour("time_occ")))
    return count_reports(df, ["weekday", "hour"])


HOUR_WEEKDAY_HEATMAP_SQL = f"""
WITH d AS (SELECT dr_no, {SQL_OCC_DATE} AS d, time_occ FROM crime_reports)
SELECT CAST(isodow(d) AS INT) AS weekday, CAST(time_occ // 100 AS INT) AS hour, count(DISTINCT dr_no) AS n_reports
FROM d WHERE d IS NOT NULL AND time_occ IS NOT NULL AND time_occ >= 0 AND time_occ // 100 <= 23 AND time_occ % 100 <= 59
GROUP BY 1, 2
"""


def _delay_units(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    df = crime_reports(spark, root).select("dr_no", "date_occ", "date_rptd", *keys)
    df = (df.withColumn("occ", leading_date("date_occ"))
            .withColumn("rptd", leading_date("date_rptd"))
            .where(F.col("occ").isNotNull() & F.col("rptd").isNotNull()))
    return (df.select("dr_no", "occ", "rptd", *keys).distinct()
              .withColumn("delay_days", F.datediff("rptd", "occ")))


def reporting_delay_by_crime(spark: SparkSession, root: str) -> DataFrame:
    """Per crime code: mean, min and max reporting delay and the share over 30 days."""
    units = _delay_units(spark, root, ["crm_cd"])
    return units.groupBy("crm_cd").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.avg("delay_days").alias("mean_delay_days"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
        F.min("delay_days").cast("int").alias("min_delay_days"),
        (F.count(F.when(F.col("delay_days") > 30, 1)) / F.count(F.lit(1))).alias("share_over_30"))


REPORTING_DELAY_BY_CRIME_SQL = f"""
WITH u AS (SELECT DISTINCT dr_no, crm_cd, {SQL_OCC_DATE} AS o, {SQL_RPTD_DATE} AS r FROM crime_reports),
v AS (SELECT crm_cd, date_diff('day', o, r) AS d FROM u WHERE o IS NOT NULL AND r IS NOT NULL)
SELECT crm_cd, count(*) AS n_reports, avg(d) AS mean_delay_days, CAST(max(d) AS INT) AS max_delay_days,
       CAST(min(d) AS INT) AS min_delay_days, count(*) FILTER (WHERE d > 30) / count(*) AS share_over_30
FROM v GROUP BY crm_cd
"""


def late_report_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per occurrence year, the share of reports filed more than 365 days late."""
    units = _delay_units(spark, root, [])
    return (units.withColumn("year", F.year("occ"))
            .groupBy("year").agg(F.count(F.lit(1)).alias("n_reports"),
                                 F.count(F.when(F.col("delay_days") > 365, 1)).alias("n_late"))
            .withColumn("share_late", F.col("n_late") / F.col("n_reports")))


LATE_REPORT_SHARE_BY_YEAR_SQL = f"""
WITH u AS (SELECT DISTINCT dr_no, {SQL_OCC_DATE} AS o, {SQL_RPTD_DATE} AS r FROM crime_reports)
SELECT CAST(year(o) AS INT) AS year, count(*) AS n_reports, count(*) FILTER (WHERE date_diff('day', o, r) > 365) AS n_late,
       count(*) FILTER (WHERE date_diff('day', o, r) > 365) / count(*) AS share_late
FROM u WHERE o IS NOT NULL AND r IS NOT NULL GROUP BY 1
"""


def arrest_rate_by_area_year(spark: SparkSession, root: str) -> DataFrame:
    """Per area and year, the share of reports with an arrest status."""
    df = with_year(crime_reports(spark, root).select("dr_no", "area", "date_occ", "status"))
    per_report = (df.groupBy("area", "year", "dr_no")
                    .agg(F.max(F.col("status").isin(ARREST_STATUSES).cast("int")).alias("arrest")))
    return (per_report.groupBy("area", "year")
            .agg(F.count(F.lit(1)).alias("n_reports"), F.sum("arrest").cast("bigint").alias("n_arrests"))
            .withColumn("arrest_rate", F.col("n_arrests") / F.col("n_reports")))


ARREST_RATE_BY_AREA_YEAR_SQL = f"""
WITH d AS (SELECT dr_no, area, year({SQL_OCC_DATE}) AS year, status FROM crime_reports),
p AS (SELECT area, year, dr_no, max(CASE WHEN status IN ('AA', 'JA') THEN 1 ELSE 0 END) AS a
      FROM d WHERE year IS NOT NULL GROUP BY 1, 2, 3)
SELECT area, CAST(year AS INT) AS year, count(*) AS n_reports, CAST(sum(a) AS BIGINT) AS n_arrests,
       sum(a) / count(*) AS arrest_rate
FROM p GROUP BY 1, 2
"""


def weapon_category(code):
    c = F.col(code) if isinstance(code, str) else code
    return (F.when(c.isNull(), "none")
             .when(c.between(100, 199), "firearm")
             .when(c.between(200, 299), "blade")
             .when(c.between(300, 399), "blunt_or_vehicle")
             .when(c.between(400, 499), "bodily_force")
             .otherwise("other"))


def weapon_category_by_area_year(spark: SparkSession, root: str) -> DataFrame:
    """Per area and year, distinct reports by broad weapon category."""
    df = with_year(crime_reports(spark, root).select("dr_no", "area", "date_occ", "weapon_used_cd"))
    return count_reports(df.withColumn("category", weapon_category("weapon_used_cd")), ["area", "year", "category"])


WEAPON_CATEGORY_BY_AREA_YEAR_SQL = f"""
WITH d AS (SELECT dr_no, area, year({SQL_OCC_DATE}) AS year,
  CASE WHEN weapon_used_cd IS NULL THEN 'none' WHEN weapon_used_cd BETWEEN 100 AND 199 THEN 'firearm'
       WHEN weapon_used_cd BETWEEN 200 AND 299 THEN 'blade' WHEN weapon_used_cd BETWEEN 300 AND 399 THEN 'blunt_or_vehicle'
       WHEN weapon_used_cd BETWEEN 400 AND 499 THEN 'bodily_force' ELSE 'other' END AS category FROM crime_reports)
SELECT area, CAST(year AS INT) AS year, category, count(DISTINCT dr_no) AS n_reports
FROM d WHERE year IS NOT NULL GROUP BY 1, 2, 3
"""
