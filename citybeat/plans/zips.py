"""ZIP codes and incomes: reverse-geocoding lookups joined to reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citybeat.functions.dates import leading_date
from citybeat.functions.geo import valid_position
from citybeat.functions.text import digits_number, zip5
from citybeat.plans.common import SQL_OCC_DATE
from citybeat.plans.profile_reports import with_descent
from citybeat.sources.tables import crime_reports, descent_codes, geo_zip_lookup, zip_income

RICH_POOR_YEAR = 2015
RICH_POOR_SIZE = 3


def normalized_lookup(lookup: DataFrame) -> DataFrame:
    """One row per distinct (lat, lon): the smallest five-digit ZIP among its rows, or NULL."""
    return lookup.groupBy("lat", "lon").agg(F.min(zip5("zip_code")).alias("zip5"))


def parsed_income(income: DataFrame) -> DataFrame:
    """zip_code, median_income as a number and the list of community names."""
    communities = F.filter(F.transform(F.split("community", ","), lambda x: F.trim(F.regexp_replace(x, r"^\s+|\s+$", ""))),
                           lambda x: x != "")
    return income.select("zip_code", digits_number("median_income").alias("median_income"),
                         communities.alias("communities"))


def geo_lookup_normalize(spark: SparkSession, root: str) -> DataFrame:
    """The reverse-geocoding table reduced to one five-digit ZIP per coordinate pair."""
    return normalized_lookup(geo_zip_lookup(spark, root))


SQL_ZIP5 = "CASE WHEN regexp_matches(substr(trim(zip_code), 1, 5), '^[0-9]{5}$') THEN substr(trim(zip_code), 1, 5) END"
GEO_LOOKUP_NORMALIZE_SQL = f"SELECT lat, lon, min({SQL_ZIP5}) AS zip5 FROM geo_zip_lookup GROUP BY lat, lon"


def zip_income_parse(spark: SparkSession, root: str) -> DataFrame:
    """The ZIP income table with numeric incomes and community lists."""
    return parsed_income(zip_income(spark, root))


def match_lookup(reports: DataFrame, lookup: DataFrame, value: str) -> DataFrame:
    """Adds ``value`` of the row with the same (lat, lon) in ``lookup``, which has each pair once; NULL without one.

    The (0, 0) placeholder and NULL positions are a large share of all reports
    and would each hash to one partition.  They take part in the join under
    keys that match nothing and spread out; what the lookup has for (0, 0)
    comes from a scalar subquery.
    """
    lat, lon = F.col("lat"), F.col("lon")
    zero = F.coalesce((lat == 0.0) & (lon == 0.0), F.lit(False))
    ordinary = lat.isNotNull() & lon.isNotNull() & ~zero
    nowhere = F.lit(1000.0) + F.pmod(F.xxhash64(*reports.columns), F.lit(1 << 20))   # no latitude is this large
    at_zero = lookup.where(zero).agg(F.max(value)).scalar()
    other = lookup.select(F.col("lat").alias("_at_lat"), F.col("lon").alias("_at_lon"), F.col(value).alias("_value"))
    keyed = (reports.withColumn("_lat", F.when(ordinary, lat).otherwise(nowhere))
             .withColumn("_lon", F.when(ordinary, lon).otherwise(0.0)))
    return (keyed.join(other, (F.col("_lat") == F.col("_at_lat")) & (F.col("_lon") == F.col("_at_lon")), "left")
            .select(*reports.columns, F.when(zero, at_zero).otherwise(F.col("_value")).alias(value)))


def report_zips(reports: DataFrame, lookup: DataFrame) -> DataFrame:
    """Adds ``zip5`` to every report row by an exact coordinate match (NULL without one)."""
    return match_lookup(reports, normalized_lookup(lookup), "zip5")


def report_zip_codes(spark: SparkSession, root: str) -> DataFrame:
    """Five-digit ZIP of every distinct (dr_no, lat, lon) report position."""
    units = crime_reports(spark, root).select("dr_no", "lat", "lon").distinct()
    return report_zips(units, geo_zip_lookup(spark, root)).select("dr_no", "lat", "lon", "zip5")


_SQL_LOOKUP = f"(SELECT lat, lon, min({SQL_ZIP5}) AS zip5 FROM geo_zip_lookup GROUP BY lat, lon HAVING min({SQL_ZIP5}) IS NOT NULL)"
REPORT_ZIP_CODES_SQL = f"""
SELECT u.dr_no, u.lat, u.lon, z.zip5 FROM (SELECT DISTINCT dr_no, lat, lon FROM crime_reports) u
LEFT JOIN {_SQL_LOOKUP} z ON u.lat = z.lat AND u.lon = z.lon
"""


def _reports_with_zip_income(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    reports = crime_reports(spark, root).select("dr_no", "lat", "lon", *cols)
    with_zip = report_zips(reports, geo_zip_lookup(spark, root)).where("zip5 IS NOT NULL")
    income = parsed_income(zip_income(spark, root)).select(
        F.col("zip_code").alias("_zip_num"), "median_income")
    return with_zip.join(income, with_zip.zip5.cast("int") == income._zip_num, "left").drop("_zip_num")


def crimes_by_zip_with_income(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reports per ZIP code with the ZIP's median income."""
    df = _reports_with_zip_income(spark, root, [])
    return df.groupBy("zip5").agg(F.countDistinct("dr_no").alias("n_reports"),
                                  F.max("median_income").alias("median_income"))


_SQL_INCOME = "CAST(nullif(regexp_replace(median_income, '[^0-9]', '', 'g'), '') AS BIGINT)"
CRIMES_BY_ZIP_WITH_INCOME_SQL = f"""
WITH r AS (SELECT c.dr_no, c.weapon_used_cd, c.vict_descent, c.date_occ, z.zip5 FROM crime_reports c JOIN {_SQL_LOOKUP} z
           ON c.lat = z.lat AND c.lon = z.lon),
i AS (SELECT zip_code, {_SQL_INCOME} AS median_income FROM zip_income)
SELECT r.zip5, count(DISTINCT r.dr_no) AS n_reports, max(i.median_income) AS median_income
FROM r LEFT JOIN i ON CAST(r.zip5 AS INT) = i.zip_code GROUP BY r.zip5
"""


def income_crime_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson and Spearman correlation across ZIP codes of income and report count."""
    per_zip = crimes_by_zip_with_income(spark, root).where("median_income IS NOT NULL")
    # Average ranks (ties share the mean rank): ordered over at most one row
    # per ZIP code, a small aggregated table.
    def avg_rank(col):
        w = Window.orderBy(col)
        wt = Window.partitionBy(col)
        return ((F.rank().over(w) + F.count(F.lit(1)).over(wt) - 1 + F.rank().over(w)) / 2.0)
    ranked = (per_zip.withColumn("x", F.col("median_income").cast("double"))
              .withColumn("y", F.col("n_reports").cast("double"))
              .withColumn("rx", avg_rank("x")).withColumn("ry", avg_rank("y")))
    stats = ranked.agg(F.count(F.lit(1)).alias("n_zips"),
                       F.corr("x", "y").alias("pearson"), F.corr("rx", "ry").alias("spearman"),
                       F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy"))
    ok = (F.col("n_zips") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    return stats.select("n_zips", F.when(ok, F.col("pearson")).alias("pearson_r"),
                        F.when(ok, F.col("spearman")).alias("spearman_r"))


INCOME_CRIME_CORRELATION_SQL = f"""
WITH z AS ({CRIMES_BY_ZIP_WITH_INCOME_SQL}),
q AS (SELECT CAST(median_income AS DOUBLE) AS x, CAST(n_reports AS DOUBLE) AS y FROM z WHERE median_income IS NOT NULL),
r AS (SELECT x, y, (rank() OVER (ORDER BY x) + rank() OVER (ORDER BY x) + count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
             (rank() OVER (ORDER BY y) + rank() OVER (ORDER BY y) + count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM q)
SELECT count(*) AS n_zips,
       CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(x, y) END AS pearson_r,
       CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(rx, ry) END AS spearman_r
FROM r
"""


def income_decile_crime_mix(spark: SparkSession, root: str) -> DataFrame:
    """Report and firearm-report counts by income decile of the ZIP code."""
    df = _reports_with_zip_income(spark, root, ["weapon_used_cd"]).where("median_income IS NOT NULL")
    per_zip = df.groupBy("zip5", "median_income").agg(
        F.countDistinct("dr_no").alias("n_reports"),
        F.countDistinct(F.when(F.col("weapon_used_cd").between(100, 199), F.col("dr_no"))).alias("n_firearm"))
    # ntile over one row per ZIP code: lower deciles take the extra ZIPs.
    deciled = per_zip.withColumn("decile", F.ntile(10).over(Window.orderBy("median_income", "zip5")).cast("int"))
    # A report can fall in two ZIPs only via two positions; decile counts are distinct per decile.
    dec_of_zip = deciled.select("zip5", "decile")
    counts = (df.join(dec_of_zip, "zip5").groupBy("decile").agg(
        F.countDistinct("dr_no").alias("n_reports"),
        F.countDistinct(F.when(F.col("weapon_used_cd").between(100, 199), F.col("dr_no"))).alias("n_firearm")))
    zips = deciled.groupBy("decile").agg(F.count(F.lit(1)).alias("n_zips"))
    return (zips.join(counts, "decile")
            .select("decile", "n_zips", "n_reports", "n_firearm",
                    (F.col("n_firearm") / F.col("n_reports")).alias("firearm_share")))


INCOME_DECILE_CRIME_MIX_SQL = f"""
WITH r AS (SELECT c.dr_no, c.weapon_used_cd, z.zip5 FROM crime_reports c JOIN {_SQL_LOOKUP} z ON c.lat = z.lat AND c.lon = z.lon),
i AS (SELECT zip_code, {_SQL_INCOME} AS median_income FROM zip_income),
ri AS (SELECT r.*, i.median_income FROM r JOIN i ON CAST(r.zip5 AS INT) = i.zip_code WHERE i.median_income IS NOT NULL),
zs AS (SELECT zip5, median_income FROM ri GROUP BY 1, 2),
d AS (SELECT zip5, CAST(ntile(10) OVER (ORDER BY median_income, zip5) AS INT) AS decile FROM zs)
SELECT d.decile, count(DISTINCT d.zip5) AS n_zips, count(DISTINCT ri.dr_no) AS n_reports,
       count(DISTINCT CASE WHEN weapon_used_cd BETWEEN 100 AND 199 THEN ri.dr_no END) AS n_firearm,
       count(DISTINCT CASE WHEN weapon_used_cd BETWEEN 100 AND 199 THEN ri.dr_no END) / count(DISTINCT ri.dr_no) AS firearm_share
FROM ri JOIN d USING (zip5) GROUP BY d.decile
"""


def zip_coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Where the chain position -> lookup -> ZIP -> income breaks, per distinct position unit."""
    units = crime_reports(spark, root).select("dr_no", "lat", "lon").distinct()
    lookup = normalized_lookup(geo_zip_lookup(spark, root)).withColumn("found", F.coalesce("zip5", F.lit("")))
    incomes = zip_income(spark, root).select(F.col("zip_code").alias("_zip_num"), F.lit(True).alias("has_income"))
    df = (match_lookup(units, lookup, "found").withColumn("zip5", F.when(F.col("found") != "", F.col("found")))
          .join(incomes, F.col("zip5").cast("int") == F.col("_zip_num"), "left"))
    outcome = (F.when(~valid_position("lat", "lon"), "invalid_position")
                .when(F.col("found").isNull(), "no_lookup")
                .when(F.col("zip5").isNull(), "no_zip")
                .when(F.col("has_income").isNull(), "no_income")
                .otherwise("complete"))
    return df.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n_units"))


ZIP_COVERAGE_AUDIT_SQL = f"""
WITH u AS (SELECT DISTINCT dr_no, lat, lon FROM crime_reports),
l AS (SELECT lat, lon, min({SQL_ZIP5}) AS zip5 FROM geo_zip_lookup GROUP BY lat, lon)
SELECT CASE WHEN NOT coalesce(lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) THEN 'invalid_position'
            WHEN NOT EXISTS (SELECT 1 FROM l WHERE l.lat = u.lat AND l.lon = u.lon) THEN 'no_lookup'
            WHEN (SELECT zip5 FROM l WHERE l.lat = u.lat AND l.lon = u.lon) IS NULL THEN 'no_zip'
            WHEN NOT EXISTS (SELECT 1 FROM zip_income i WHERE i.zip_code = CAST((SELECT zip5 FROM l WHERE l.lat = u.lat AND l.lon = u.lon) AS INT)) THEN 'no_income'
            ELSE 'complete' END AS outcome, count(*) AS n_units
FROM u GROUP BY 1
"""


def victim_descent_rich_poor_zips(spark: SparkSession, root: str, year: int = RICH_POOR_YEAR) -> DataFrame:
    """Victim descent counts in the three richest and three poorest ZIPs with reports in a year."""
    df = _reports_with_zip_income(spark, root, ["date_occ", "vict_descent"])
    df = df.where((F.year(leading_date("date_occ")) == year) & F.col("median_income").isNotNull())
    zips = df.select("zip5", "median_income").distinct()
    top = zips.withColumn("r", F.row_number().over(Window.orderBy(F.col("median_income").desc(), "zip5")))
    low = zips.withColumn("r", F.row_number().over(Window.orderBy(F.col("median_income"), "zip5")))
    groups = (top.where(F.col("r") <= RICH_POOR_SIZE).select("zip5", F.lit("highest").alias("zip_group"))
              .unionByName(low.where(F.col("r") <= RICH_POOR_SIZE).select("zip5", F.lit("lowest").alias("zip_group"))))
    victims = with_descent(df.where("vict_descent IS NOT NULL"), descent_codes(spark, root), out="victim_descent")
    return (victims.join(groups, "zip5")
            .groupBy("zip_group", "victim_descent").agg(F.countDistinct("dr_no").alias("n_victims")))


VICTIM_DESCENT_RICH_POOR_ZIPS_SQL = f"""
WITH r AS (SELECT c.dr_no, c.vict_descent, z.zip5, i.median_income FROM crime_reports c
           JOIN {_SQL_LOOKUP} z ON c.lat = z.lat AND c.lon = z.lon
           JOIN (SELECT zip_code, {_SQL_INCOME} AS median_income FROM zip_income) i ON CAST(z.zip5 AS INT) = i.zip_code
           WHERE year({SQL_OCC_DATE.replace('date_occ', 'c.date_occ')}) = {RICH_POOR_YEAR} AND i.median_income IS NOT NULL),
zs AS (SELECT DISTINCT zip5, median_income FROM r),
g AS (SELECT zip5, 'highest' AS zip_group FROM (SELECT zip5, row_number() OVER (ORDER BY median_income DESC, zip5) AS k FROM zs) WHERE k <= 3
      UNION ALL SELECT zip5, 'lowest' FROM (SELECT zip5, row_number() OVER (ORDER BY median_income, zip5) AS k FROM zs) WHERE k <= 3)
SELECT g.zip_group, coalesce(d.description, r.vict_descent) AS victim_descent, count(DISTINCT r.dr_no) AS n_victims
FROM r JOIN g USING (zip5) LEFT JOIN descent_codes d ON r.vict_descent = d.code
WHERE r.vict_descent IS NOT NULL GROUP BY 1, 2
"""


ZIP_INCOME_PARSE_SQL = f"""
SELECT zip_code, {_SQL_INCOME} AS median_income,
       list_filter(list_transform(string_split(community, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')),
                   lambda x: x <> '') AS communities
FROM zip_income
"""
