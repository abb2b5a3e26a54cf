"""How well last year's busiest map cells foretell where next month's reports occur."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citybeat.functions.dates import leading_date
from citybeat.plans.common import SQL_OCC_DATE, SQL_VALID_POS, count_reports, valid_pos
from citybeat.plans.hotspots import CELLS_PER_DEGREE
from citybeat.session import shared_dir
from citybeat.sources.tables import crime_reports

HISTORY_MONTHS = 12
CHOSEN_PERCENT = 1


def backtest(reports: DataFrame) -> DataFrame:
    """``month_start, n_cells, n_chosen, n_reports, n_hits, hit_rate`` for every month with a full year before it.

    The chosen cells are the busiest hundredth of those with reports in the
    twelve months before.  Reports are counted per month and cell once; each
    count then goes to the twelve months that look back on it.  Ranking a month
    sorts its map cells, whose number depends on the map and not on the reports.
    """
    shared_dir(reports.sparkSession)
    cell = ["cell_lat", "cell_lon"]
    day = leading_date("date_occ")
    dated = (valid_pos(reports).withColumn("day", day).where("day IS NOT NULL")
             .select("dr_no", (F.year("day") * 12 + F.month("day") - 1).alias("month"),
                     *[F.floor(F.col(c) * CELLS_PER_DEGREE).alias(f"cell_{c}") for c in ("lat", "lon")]))
    counts = count_reports(dated, ["month", *cell], "x").checkpoint()
    span = counts.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    first, last = (span["first"] + HISTORY_MONTHS, span["last"]) if span["first"] is not None else (0, -1)
    months = reports.sparkSession.range(first, max(last + 1, first)).select(F.col("id").cast("int").alias("month"))

    ahead = F.explode(F.sequence(F.col("month") + 1, F.col("month") + HISTORY_MONTHS)).alias("month")
    seen = (counts.select(*cell, "x", ahead).where(F.col("month").between(first, last))
            .groupBy("month", *cell).agg(F.sum("x").alias("seen")))
    sizes = seen.groupBy("month").agg(F.count(F.lit(1)).alias("n_cells")).withColumn(
        "n_chosen", F.ceil(F.col("n_cells") * CHOSEN_PERCENT / 100))
    busiest = Window.partitionBy("month").orderBy(F.desc("seen"), *cell)
    chosen = (seen.withColumn("rank", F.row_number().over(busiest)).join(sizes, "month")
              .where("rank <= n_chosen").select("month", *cell, F.lit(True).alias("chosen")))
    hits = (counts.join(chosen, ["month", *cell], "left").groupBy("month")
            .agg(F.sum("x").alias("n_reports"), F.sum(F.when(F.col("chosen"), F.col("x"))).alias("n_hits")))
    number = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (months.join(sizes, "month", "left").join(hits, "month", "left")
            .select(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month_start"),
                    *map(number, ("n_cells", "n_chosen", "n_reports", "n_hits")))
            .withColumn("hit_rate", F.when(F.col("n_reports") > 0, F.col("n_hits") / F.col("n_reports"))))


def hotspot_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The test over all reports, month by month."""
    return backtest(crime_reports(spark, root))


HOTSPOT_BACKTEST_SQL = f"""
WITH r AS (SELECT DISTINCT dr_no, date_trunc('month', {SQL_OCC_DATE})::DATE AS m, floor(lat * 100) AS a, floor(lon * 100) AS o
           FROM crime_reports WHERE {SQL_VALID_POS} AND {SQL_OCC_DATE} IS NOT NULL),
months AS (SELECT unnest(generate_series(min(m) + INTERVAL 12 MONTH, max(m), INTERVAL 1 MONTH))::DATE AS month_start FROM r),
past AS (SELECT month_start, a, o, row_number() OVER (PARTITION BY month_start ORDER BY count(*) DESC, a, o) AS place
         FROM months JOIN r ON m < month_start AND m >= month_start - INTERVAL 12 MONTH GROUP BY month_start, a, o),
sizes AS (SELECT month_start, count(place) AS n_cells, CAST(ceil(count(place) / 100) AS BIGINT) AS n_chosen
          FROM months LEFT JOIN past USING (month_start) GROUP BY month_start)
SELECT month_start, n_cells, n_chosen, count(dr_no) AS n_reports, count(dr_no) FILTER (WHERE place <= n_chosen) AS n_hits,
       count(dr_no) FILTER (WHERE place <= n_chosen) / nullif(count(dr_no), 0) AS hit_rate
FROM sizes LEFT JOIN r ON m = month_start LEFT JOIN past USING (month_start, a, o) GROUP BY ALL
"""
