"""Where and when reports cluster: Getis-Ord Gi* scores over map cells and months."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citybeat.functions.dates import leading_date
from citybeat.plans.common import SQL_OCC_DATE, SQL_VALID_POS, count_reports, valid_pos
from citybeat.session import shared_dir
from citybeat.sources.tables import crime_reports

CELLS_PER_DEGREE = 100


def hotspot_scores(reports: DataFrame) -> DataFrame:
    """``cell_lat, cell_lon, month_start, n_reports, score`` for every cell with reports and every month.

    The score compares the reports of a cell and month and its neighbours (one
    cell or month away at most) with what as many average points would have.
    Counts are sparse, so neighbourhoods are summed by sending each count to its
    neighbours, months first and then cells; only the result is a dense grid.
    """
    shared_dir(reports.sparkSession)
    day = leading_date("date_occ")
    cell = [F.floor(F.col(c) * CELLS_PER_DEGREE).alias(f"cell_{c}") for c in ("lat", "lon")]
    counted = (valid_pos(reports).withColumn("day", day).where("day IS NOT NULL")
               .select("dr_no", *cell, (F.year("day") * 12 + F.month("day") - 1).alias("month")))
    x = count_reports(counted, ["cell_lat", "cell_lon", "month"], "x").checkpoint()
    cells = x.select("cell_lat", "cell_lon").distinct()
    total = x.agg(F.count_distinct("cell_lat", "cell_lon").alias("cells"), F.min("month").alias("first"),
                  F.max("month").alias("last"), F.sum("x").alias("sum"), F.sum(F.col("x") * F.col("x")).alias("squares")).first()
    first, last = total["first"] or 0, total["last"] or 0
    n = max(total["cells"] * (last - first + 1), 1)
    mean = (total["sum"] or 0) / n
    spread = math.sqrt(n * int(total["squares"] or 0) - int(total["sum"] or 0) ** 2) / n

    near = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    by_month = (x.select("*", F.explode(near).alias("step"))
                .groupBy("cell_lat", "cell_lon", (F.col("month") + F.col("step")).alias("month"))
                .agg(F.sum("x").alias("s"), F.sum(F.when(F.col("step") == 0, F.col("x")).otherwise(0)).alias("x"))
                .where(F.col("month").between(first, last)))
    spread_out = lambda df: (df.withColumn("up", F.explode(near)).withColumn("right", F.explode(near))
                             .withColumn("own", (F.col("up") == 0) & (F.col("right") == 0))
                             .withColumn("cell_lat", F.col("cell_lat") + F.col("up"))
                             .withColumn("cell_lon", F.col("cell_lon") + F.col("right")))
    around = (spread_out(by_month).groupBy("cell_lat", "cell_lon", "month")
              .agg(F.sum("s").alias("s"), F.sum(F.when(F.col("own"), F.col("x")).otherwise(0)).alias("x")))
    grid = (spread_out(cells).groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("near_cells"), F.max("own").alias("own"))
            .where("own").withColumn("month", F.explode(F.sequence(F.lit(first), F.lit(last)))))
    near_months = F.least(F.col("month") + 1, F.lit(last)) - F.greatest(F.col("month") - 1, F.lit(first)) + 1
    w = F.col("near_cells") * near_months
    divisor = F.lit(spread) * F.sqrt((n * F.col("w") - F.col("w") * F.col("w")) / max(n - 1, 1))
    return (grid.join(around, ["cell_lat", "cell_lon", "month"], "left").withColumn("w", w)
            .select("cell_lat", "cell_lon",
                    F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month_start"),
                    F.coalesce("x", F.lit(0)).alias("n_reports"),
                    F.when(divisor > 0, (F.coalesce("s", F.lit(0)) - mean * F.col("w")) / divisor).alias("score")))


def space_time_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Gi* scores of all cells of 0.01 degrees and months with reports."""
    return hotspot_scores(crime_reports(spark, root))


SPACE_TIME_HOTSPOTS_SQL = f"""
WITH r AS (SELECT dr_no, CAST(floor(lat * 100) AS BIGINT) AS a, CAST(floor(lon * 100) AS BIGINT) AS o,
                  date_trunc('month', {SQL_OCC_DATE})::DATE AS m
           FROM crime_reports WHERE {SQL_VALID_POS} AND {SQL_OCC_DATE} IS NOT NULL),
months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM r),
grid AS (SELECT a, o, months.m, count(DISTINCT dr_no) AS x
         FROM (SELECT DISTINCT a, o FROM r) CROSS JOIN months LEFT JOIN r USING (a, o, m) GROUP BY ALL),
k AS (SELECT count(*) AS n, avg(x) AS mean, sqrt(avg(x * x) - avg(x) ** 2) AS s FROM grid),
near AS (SELECT g.a, g.o, g.m, g.x, count(*) AS w, sum(h.x) AS s FROM grid g JOIN grid h
         ON h.a BETWEEN g.a - 1 AND g.a + 1 AND h.o BETWEEN g.o - 1 AND g.o + 1
         AND h.m BETWEEN g.m - INTERVAL 1 MONTH AND g.m + INTERVAL 1 MONTH GROUP BY ALL)
SELECT a AS cell_lat, o AS cell_lon, m AS month_start, x AS n_reports,
       (near.s - mean * w) / nullif(k.s * sqrt((n * w - w * w) / nullif(n - 1, 0)), 0) AS score FROM near, k
"""
