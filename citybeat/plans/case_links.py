"""Reports of one crime type committed in nearly the same way within a month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citybeat.functions.dates import leading_date
from citybeat.plans.common import SQL_OCC_DATE
from citybeat.sources.tables import crime_reports

FEWEST_CODES = 4
SIMILARITY_PERCENT = 60
LINK_DAYS = 30


def _rarest_first(sets: DataFrame) -> DataFrame:
    """``codes`` and the same codes ordered by how few sets have them."""
    held = sets.select("codes", F.explode("codes").alias("code"))
    return (held.join(held.groupBy("code").agg(F.count(F.lit(1)).alias("n")), "code")
            .groupBy("codes").agg(F.transform(F.sort_array(F.collect_list(F.struct("n", "code"))), lambda c: c["code"]).alias("ordered")))


def linked_cases(reports: DataFrame) -> DataFrame:
    """``dr_no_a, dr_no_b, similarity, days_apart`` for pairs of reports with similar MO codes.

    Sets as similar as required share at least two codes, and with codes in a
    fixed order the first two they share come early in both.  So reports meet on
    pairs of early codes, rarest codes first, within their crime code and time
    span; reports that share only a widespread code never meet.  A pair counts
    where it meets on its first two common codes, and nowhere else.
    """
    codes = F.array_sort(F.array_distinct(F.filter(F.split("mocodes", r"\s+"), lambda c: c != "")))
    events = (reports.select("dr_no", "crm_cd", leading_date("date_occ").alias("date"), codes.alias("codes"))
              .where((F.size("codes") >= FEWEST_CODES) & F.col("date").isNotNull()).distinct())
    ordered = _rarest_first(events.select("codes").distinct())
    fewest_common = F.ceil(F.size("ordered") * SIMILARITY_PERCENT / 100)
    early = F.slice("ordered", 1, (F.size("ordered") - fewest_common + 2).cast("int"))
    pairs = F.flatten(F.transform("early", lambda a, i: F.transform(
        F.slice("early", i + 2, F.size("early")), lambda b: F.struct(a.alias("first"), b.alias("second")))))
    events = (events.join(ordered, "codes").withColumn("early", early)
              .select("dr_no", "crm_cd", F.unix_date("date").alias("day"), "ordered", F.explode(pairs).alias("met"))
              .withColumn("span", F.floor(F.col("day") / (2 * LINK_DAYS))))
    # One side also looks into the time span on its nearer side.
    offset = F.col("day") - F.col("span") * 2 * LINK_DAYS
    other = events.withColumn("span", F.explode(F.array(F.col("span"), F.when(offset < LINK_DAYS, F.col("span") - 1).otherwise(F.col("span") + 1))))
    other = other.withColumnsRenamed({c: f"{c}_b" for c in ("dr_no", "day", "ordered")})
    common = F.array_intersect("ordered", "ordered_b")
    n_common = F.size("common")
    n_either = F.size("ordered") + F.size("ordered_b") - n_common
    gap = F.abs(F.col("day") - F.col("day_b"))
    return (events.join(other, ["crm_cd", "met", "span"])
            .where((F.col("dr_no") < F.col("dr_no_b")) & (gap <= LINK_DAYS)).withColumn("common", common)
            .where((F.get("common", F.lit(0)) == F.col("met.first")) & (F.get("common", F.lit(1)) == F.col("met.second"))
                   & (n_common * 100 >= n_either * SIMILARITY_PERCENT))
            .groupBy(F.col("dr_no").alias("dr_no_a"), "dr_no_b")
            .agg(F.max(n_common / n_either).alias("similarity"), F.min(gap).alias("days_apart")))


def linked_cases_by_method(spark: SparkSession, root: str) -> DataFrame:
    """Candidates for one offender among all reports."""
    return linked_cases(crime_reports(spark, root))


LINKED_CASES_BY_METHOD_SQL = rf"""
WITH r AS (SELECT DISTINCT dr_no, crm_cd, {SQL_OCC_DATE} AS d,
                  list_sort(list_distinct(list_filter(string_split_regex(mocodes, '\s+'), lambda c: c <> ''))) AS codes
           FROM crime_reports),
pairs AS (SELECT a.dr_no AS a, b.dr_no AS b, len(list_intersect(a.codes, b.codes)) AS common,
                 len(a.codes) + len(b.codes) - common AS either, abs(a.d - b.d) AS gap
          FROM r a JOIN r b ON a.crm_cd = b.crm_cd AND a.dr_no < b.dr_no AND abs(a.d - b.d) <= {LINK_DAYS}
          WHERE len(a.codes) >= {FEWEST_CODES} AND len(b.codes) >= {FEWEST_CODES})
SELECT a AS dr_no_a, b AS dr_no_b, max(common / either) AS similarity, CAST(min(gap) AS INT) AS days_apart
FROM pairs WHERE common * 100 >= either * {SIMILARITY_PERCENT} GROUP BY a, b
"""
