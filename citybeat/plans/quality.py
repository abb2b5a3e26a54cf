"""Data-quality audits of the report archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citybeat.functions.dates import full_timestamp, valid_hhmm
from citybeat.sources.tables import REPORT_NAMES, crime_reports


def _as_text(field: T.StructField):
    """Exact text of a value; -0.0 becomes 0.0 so both count as one value, as in Spark's distinct."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.DoubleType):
        c = F.when(c == 0.0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per archive column: NULLs, blank strings and distinct non-null values.

    NULL and blank counts come from one aggregation pass.  Distinct values
    are counted on a narrow unpivot ``(column, value text)``: the distinct
    step combines map-side, so low-cardinality columns shrink to a few rows
    before any shuffle, and no 27-way expansion of whole rows is needed.
    """
    df = crime_reports(spark, root)
    fields = df.schema.fields
    aggs = []
    for f in fields:
        c = F.col(f.name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n{f.name}"))
        blank = (F.count(F.when(F.trim(F.regexp_replace(c, r"\s", " ")) == "", 1))
                 if isinstance(f.dataType, T.StringType) else F.lit(0).cast("bigint"))
        aggs.append(blank.alias(f"b{f.name}"))
    counts = df.agg(*aggs).select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(f.name).alias("column_name"), F.col(f"n{f.name}").alias("n_null"),
                 F.col(f"b{f.name}").alias("n_blank")) for i, f in enumerate(fields)])).alias("p")).select("p.*")
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), _as_text(f).alias("v")) for i, f in enumerate(fields)])).alias("p"))
    distinct = (values.select("p.*").where("v IS NOT NULL").distinct()
                .groupBy("i").agg(F.count(F.lit(1)).alias("n_distinct")))
    return (counts.join(distinct, "i", "left")
            .select("column_name", "n_null", "n_blank", F.coalesce("n_distinct", F.lit(0)).alias("n_distinct")))


def column_null_profile_sql() -> str:
    parts = []
    for n, t in zip(REPORT_NAMES, ["x"] * len(REPORT_NAMES)):
        blank = (f"count(*) FILTER (WHERE trim(regexp_replace({n}, '\\s', ' ', 'g')) = '')"
                 if n in _STRING_COLUMNS else "0")
        parts.append(f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {n} IS NULL) AS n_null, "
                     f"CAST({blank} AS BIGINT) AS n_blank, count(DISTINCT {n}) AS n_distinct FROM crime_reports")
    return "\nUNION ALL ".join(parts)


_STRING_COLUMNS = {"date_rptd", "date_occ", "area_name", "crm_cd_desc", "mocodes", "vict_sex", "vict_descent",
                   "premis_desc", "weapon_desc", "status", "status_desc", "location", "cross_street"}
COLUMN_NULL_PROFILE_SQL = column_null_profile_sql()


def duplicate_report_audit(spark: SparkSession, root: str) -> DataFrame:
    """Report numbers with several archive rows and the columns that differ between them.

    A column differs when its min and max disagree or when it holds both NULL
    and non-NULL values; min, max and counts combine map-side, so a report
    number with very many rows does not land whole in one task.
    """
    df = crime_reports(spark, root)
    cols = [c for c in df.columns]
    per_key = df.groupBy("dr_no").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.min(c).alias(f"{c}__min") for c in cols if c != "dr_no"],
        *[F.max(c).alias(f"{c}__max") for c in cols if c != "dr_no"],
        *[F.count(c).alias(f"{c}__nn") for c in cols if c != "dr_no"],
    ).where("n_rows >= 2")
    differs = []
    for c in cols:
        if c == "dr_no":
            continue
        nn, n = F.col(f"{c}__nn"), F.col("n_rows")
        d = ((nn > 0) & (nn < n)) | ((nn > 0) & ~F.col(f"{c}__min").eqNullSafe(F.col(f"{c}__max")))
        differs.append(F.when(d, F.lit(c)))
    versions = df.distinct().groupBy("dr_no").agg(F.count(F.lit(1)).alias("n_versions"))
    audited = per_key.select("dr_no", "n_rows", F.filter(F.array(*differs), lambda x: x.isNotNull())
                             .alias("differing_columns"))
    return audited.join(versions, "dr_no").select("dr_no", "n_rows", "n_versions", "differing_columns")


def date_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows with unreadable dates or times, and reports filed before the crime."""
    df = crime_reports(spark, root).select("date_occ", "date_rptd", "time_occ")
    occ, rptd = full_timestamp("date_occ"), full_timestamp("date_rptd")
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(occ.isNull(), 1)).alias("n_bad_date_occ"),
        F.count(F.when(rptd.isNull(), 1)).alias("n_bad_date_rptd"),
        F.count(F.when(~valid_hhmm("time_occ"), 1)).alias("n_bad_time"),
        F.count(F.when(rptd < occ, 1)).alias("n_rptd_before_occ"))


_SQL_FULL = ("CASE WHEN regexp_matches({c}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} (AM|PM)$') "
             "THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') END")
DATE_VALIDATION_REPORT_SQL = f"""
WITH d AS (SELECT {_SQL_FULL.format(c='date_occ')} AS o, {_SQL_FULL.format(c='date_rptd')} AS r, time_occ FROM crime_reports)
SELECT count(*) AS n_rows, count(*) FILTER (WHERE o IS NULL) AS n_bad_date_occ,
       count(*) FILTER (WHERE r IS NULL) AS n_bad_date_rptd,
       count(*) FILTER (WHERE time_occ IS NULL OR time_occ < 0 OR time_occ // 100 > 23 OR time_occ % 100 > 59) AS n_bad_time,
       count(*) FILTER (WHERE r < o) AS n_rptd_before_occ
FROM d
"""


def archive_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The archive without exactly repeated rows (NULLs equal to NULLs)."""
    return crime_reports(spark, root).distinct()


ARCHIVE_DEDUP_SQL = "SELECT DISTINCT * FROM crime_reports"


DUPLICATE_REPORT_AUDIT_SQL = (
    "WITH g AS (SELECT dr_no, count(*) AS n_rows, count(DISTINCT struct_pack(" + ", ".join(REPORT_NAMES) + ")) AS n_versions, "
    + ", ".join(f"(count(DISTINCT {n}) + CASE WHEN count({n}) < count(*) THEN 1 ELSE 0 END) > 1 AS d_{n}"
                for n in REPORT_NAMES if n != "dr_no")
    + " FROM crime_reports GROUP BY dr_no HAVING count(*) >= 2) "
    + "SELECT dr_no, n_rows, n_versions, list_filter([" + ", ".join(
        f"CASE WHEN d_{n} THEN '{n}' END" for n in REPORT_NAMES if n != "dr_no")
    + "], lambda x: x IS NOT NULL) AS differing_columns FROM g")
