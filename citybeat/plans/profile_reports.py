"""Who, where and how: victim, premise, modus-operandi and location profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citybeat.functions.dates import leading_date
from citybeat.functions.text import normalize_address, split_codes
from citybeat.plans.common import SQL_OCC_DATE, count_reports, top_n
from citybeat.sources.tables import crime_reports, descent_codes

AGE_BANDS = [(1, 17, "1-17"), (18, 24, "18-24"), (25, 34, "25-34"), (35, 44, "35-44"),
             (45, 54, "45-54"), (55, 64, "55-64"), (65, 110, "65+")]


def _age_band(age):
    expr = F.when(age.isNull() | (age <= 0) | (age > 110), "unknown")
    for lo, hi, label in AGE_BANDS:
        expr = expr.when(age.between(lo, hi), label)
    return expr


def with_victim_group(df: DataFrame) -> DataFrame:
    """Adds the victim's ``sex`` (M, F or other) and ``age_band``."""
    return (df.withColumn("sex", F.when(F.col("vict_sex").isin("M", "F"), F.col("vict_sex")).otherwise("other"))
              .withColumn("age_band", _age_band(F.col("vict_age"))))


def victim_age_bands(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reports by victim sex (M, F, other) and age band."""
    return count_reports(with_victim_group(crime_reports(spark, root)), ["sex", "age_band"])


VICTIM_AGE_BANDS_SQL = """
SELECT CASE WHEN vict_sex IN ('M', 'F') THEN vict_sex ELSE 'other' END AS sex,
       CASE WHEN vict_age IS NULL OR vict_age <= 0 OR vict_age > 110 THEN 'unknown'
            WHEN vict_age <= 17 THEN '1-17' WHEN vict_age <= 24 THEN '18-24' WHEN vict_age <= 34 THEN '25-34'
            WHEN vict_age <= 44 THEN '35-44' WHEN vict_age <= 54 THEN '45-54' WHEN vict_age <= 64 THEN '55-64'
            ELSE '65+' END AS age_band,
       count(DISTINCT dr_no) AS n_reports
FROM crime_reports GROUP BY 1, 2
"""


def with_descent(df: DataFrame, codes: DataFrame, code_col: str = "vict_descent",
                 out: str = "descent") -> DataFrame:
    """Descent description for a one-letter code, or the code itself when unlisted.

    The code table is a small lookup; Catalyst broadcasts it when its
    measured size is under the broadcast threshold (so the report side is
    not shuffled for it) and falls back to a shuffle join otherwise.
    """
    lookup = codes.select(F.col("code").alias("_code"), F.col("description").alias("_desc"))
    return (df.join(lookup, F.col(code_col) == F.col("_code"), "left")
              .withColumn(out, F.coalesce("_desc", code_col)).drop("_code", "_desc"))


def victim_descent_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Per area, distinct reports by victim descent and their share of the area."""
    df = crime_reports(spark, root).select("dr_no", "area", "vict_descent").where("vict_descent IS NOT NULL")
    counts = count_reports(with_descent(df, descent_codes(spark, root)), ["area", "descent"])
    totals = count_reports(df, ["area"], "area_total")
    return (counts.join(totals, "area")
            .select("area", "descent", "n_reports", (F.col("n_reports") / F.col("area_total")).alias("share")))


VICTIM_DESCENT_BY_AREA_SQL = """
WITH d AS (SELECT r.dr_no, r.area, coalesce(c.description, r.vict_descent) AS descent
           FROM crime_reports r LEFT JOIN descent_codes c ON r.vict_descent = c.code WHERE r.vict_descent IS NOT NULL),
t AS (SELECT area, count(DISTINCT dr_no) AS tot FROM crime_reports WHERE vict_descent IS NOT NULL GROUP BY 1)
SELECT d.area, descent, count(DISTINCT dr_no) AS n_reports, count(DISTINCT dr_no) / max(t.tot) AS share
FROM d JOIN t USING (area) GROUP BY 1, 2
"""


def premise_top_five_per_area(spark: SparkSession, root: str) -> DataFrame:
    """The five premise codes with most distinct reports in each area."""
    df = crime_reports(spark, root).select("dr_no", "area", "premis_cd", "premis_desc").where("premis_cd IS NOT NULL")
    counts = count_reports(df, ["area", "premis_cd"])
    names = df.groupBy("premis_cd").agg(F.min("premis_desc").alias("premis_desc"))
    ranked = top_n(counts, ["area"], [F.col("n_reports").desc(), F.col("premis_cd")], 5)
    return (ranked.join(names, "premis_cd", "left")
            .select("area", F.col("rank").cast("int"), "premis_cd", "premis_desc", "n_reports"))


PREMISE_TOP_FIVE_PER_AREA_SQL = """
WITH c AS (SELECT area, premis_cd, count(DISTINCT dr_no) AS n_reports FROM crime_reports
           WHERE premis_cd IS NOT NULL GROUP BY 1, 2),
n AS (SELECT premis_cd, min(premis_desc) AS premis_desc FROM crime_reports WHERE premis_cd IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY n_reports DESC, premis_cd) AS rank FROM c)
SELECT area, CAST(rank AS INT) AS rank, r.premis_cd, n.premis_desc, n_reports
FROM r JOIN n USING (premis_cd) WHERE rank <= 5
"""


def mocode_occurrences(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct (dr_no, keys..., mo_code) from the space-separated mocodes text."""
    # explode_outer plus a NULL filter: a plain explode makes Catalyst add a
    # non-empty filter that splits the text a second and third time.
    return (df.select("dr_no", *keys, F.explode_outer(split_codes("mocodes")).alias("mo_code"))
              .where(F.col("mo_code").isNotNull()).distinct())


def mocode_top_per_crime(spark: SparkSession, root: str) -> DataFrame:
    """The ten most common modus-operandi codes per crime code."""
    occ = mocode_occurrences(crime_reports(spark, root).select("dr_no", "crm_cd", "mocodes"), ["crm_cd"])
    counts = occ.groupBy("crm_cd", "mo_code").agg(F.count(F.lit(1)).alias("n_reports"))
    ranked = top_n(counts, ["crm_cd"], [F.col("n_reports").desc(), F.col("mo_code")], 10)
    return ranked.select("crm_cd", F.col("rank").cast("int"), "mo_code", "n_reports")


MOCODE_TOP_PER_CRIME_SQL = """
WITH o AS (SELECT DISTINCT dr_no, crm_cd, unnest(regexp_split_to_array(trim(mocodes), '\\s+')) AS mo_code
           FROM crime_reports WHERE mocodes IS NOT NULL),
c AS (SELECT crm_cd, mo_code, count(*) AS n_reports FROM o WHERE mo_code <> '' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY crm_cd ORDER BY n_reports DESC, mo_code) AS rank FROM c)
SELECT crm_cd, CAST(rank AS INT) AS rank, mo_code, n_reports FROM r WHERE rank <= 10
"""


def secondary_crime_codes(spark: SparkSession, root: str) -> DataFrame:
    """How often each crime code appears in each of the four code slots."""
    df = crime_reports(spark, root).select("dr_no", "crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4")
    slots = df.select("dr_no", F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(f"crm_cd_{i}").alias("code")) for i in range(1, 5)])).alias("s"))
    slots = slots.select("dr_no", "s.position", "s.code").where("code IS NOT NULL")
    return count_reports(slots, ["position", "code"])


SECONDARY_CRIME_CODES_SQL = """
WITH s AS (SELECT dr_no, 1 AS position, crm_cd_1 AS code FROM crime_reports
           UNION ALL SELECT dr_no, 2, crm_cd_2 FROM crime_reports
           UNION ALL SELECT dr_no, 3, crm_cd_3 FROM crime_reports
           UNION ALL SELECT dr_no, 4, crm_cd_4 FROM crime_reports)
SELECT CAST(position AS INT) AS position, code, count(DISTINCT dr_no) AS n_reports FROM s WHERE code IS NOT NULL GROUP BY 1, 2
"""

_SQL_NORM = "nullif(upper(trim(regexp_replace({c}, '\\s+', ' ', 'g'))), '')"


def top_locations(spark: SparkSession, root: str) -> DataFrame:
    """The twenty normalised addresses with most distinct reports."""
    df = crime_reports(spark, root).select("dr_no", normalize_address("location").alias("address"))
    counts = count_reports(df.where("address IS NOT NULL"), ["address"])
    ranked = top_n(counts, [], [F.col("n_reports").desc(), F.col("address")], 20)
    return ranked.select(F.col("rank").cast("int"), "address", "n_reports")


TOP_LOCATIONS_SQL = f"""
WITH c AS (SELECT {_SQL_NORM.format(c='location')} AS address, count(DISTINCT dr_no) AS n_reports
           FROM crime_reports GROUP BY 1 HAVING address IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY n_reports DESC, address) AS rank FROM c)
SELECT CAST(rank AS INT) AS rank, address, n_reports FROM r WHERE rank <= 20
"""


def intersection_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """The twenty street intersections (unordered street pairs) with most reports."""
    df = crime_reports(spark, root).select("dr_no", normalize_address("location").alias("a"),
                                           normalize_address("cross_street").alias("b"))
    df = df.where("a IS NOT NULL AND b IS NOT NULL").select(
        "dr_no", F.least("a", "b").alias("street_a"), F.greatest("a", "b").alias("street_b"))
    counts = count_reports(df, ["street_a", "street_b"])
    ranked = top_n(counts, [], [F.col("n_reports").desc(), F.col("street_a"), F.col("street_b")], 20)
    return ranked.select(F.col("rank").cast("int"), "street_a", "street_b", "n_reports")


INTERSECTION_HOTSPOTS_SQL = f"""
WITH n AS (SELECT dr_no, {_SQL_NORM.format(c='location')} AS a, {_SQL_NORM.format(c='cross_street')} AS b FROM crime_reports),
c AS (SELECT least(a, b) AS street_a, greatest(a, b) AS street_b, count(DISTINCT dr_no) AS n_reports
      FROM n WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (ORDER BY n_reports DESC, street_a, street_b) AS rank FROM c)
SELECT CAST(rank AS INT) AS rank, street_a, street_b, n_reports FROM r WHERE rank <= 20
"""


def area_crime_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reports per (area, crime code), per area and overall, in one rollup."""
    df = crime_reports(spark, root).select("dr_no", "area", "crm_cd")
    rolled = df.rollup("area", "crm_cd").agg(F.countDistinct("dr_no").alias("n_reports"),
                                            F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, "area_crime").when(F.col("gid") == 1, "area").otherwise("all")
    return rolled.select(level.alias("level"), "area", "crm_cd", "n_reports")


AREA_CRIME_ROLLUP_SQL = """
SELECT 'area_crime' AS level, area, crm_cd, count(DISTINCT dr_no) AS n_reports FROM crime_reports GROUP BY area, crm_cd
UNION ALL SELECT 'area', area, NULL, count(DISTINCT dr_no) FROM crime_reports GROUP BY area
UNION ALL SELECT 'all', NULL, NULL, count(DISTINCT dr_no) FROM crime_reports
"""

REPEAT_WINDOW_DAYS = 7


def repeat_location_incidents_7d(spark: SparkSession, root: str) -> DataFrame:
    """Reports at an address that had another report the same day or up to 7 days before.

    Instead of self-joining reports by address (quadratic in a busy
    address), every unit is spread over the eight days whose look-back
    window contains it; the distinct reports landing on (address, day) are
    then exactly those in that day's window, counted with a plain
    aggregation that combines map-side.
    """
    df = crime_reports(spark, root).select(
        "dr_no", normalize_address("location").alias("address"), leading_date("date_occ").alias("date_occ"))
    units = df.where("address IS NOT NULL AND date_occ IS NOT NULL").distinct()
    spread = units.select("dr_no", "address", F.explode(F.sequence(
        F.col("date_occ"), F.date_add("date_occ", REPEAT_WINDOW_DAYS))).alias("day"))
    window_counts = spread.groupBy("address", "day").agg(F.countDistinct("dr_no").alias("n_in_window"))
    return (units.join(window_counts.withColumnRenamed("day", "date_occ"), ["address", "date_occ"])
            .select("dr_no", "address", "date_occ", (F.col("n_in_window") - 1).alias("prior_count"))
            .where("prior_count > 0"))


REPEAT_LOCATION_INCIDENTS_7D_SQL = f"""
WITH u AS (SELECT DISTINCT dr_no, {_SQL_NORM.format(c='location')} AS address, {SQL_OCC_DATE} AS d FROM crime_reports),
v AS (SELECT * FROM u WHERE address IS NOT NULL AND d IS NOT NULL)
SELECT a.dr_no, a.address, a.d AS date_occ, count(DISTINCT b.dr_no) AS prior_count
FROM v a JOIN v b ON a.address = b.address AND b.dr_no <> a.dr_no AND b.d BETWEEN a.d - INTERVAL 7 DAY AND a.d
GROUP BY 1, 2, 3
"""
