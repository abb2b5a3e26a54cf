"""Models fitted over the report archive."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citybeat.functions.dates import leading_date
from citybeat.functions.geo import valid_position
from citybeat.functions.text import split_codes
from citybeat.operators.kmeans import lloyd
from citybeat.operators.logistic import fit_logistic
from citybeat.sources.tables import crime_reports, police_stations

ARREST_FEATURES = ["firearm", "street", "victim_known"]
ITEMSET_MIN_SUPPORT = 0.01
ITEMSET_MAX_SIZE = 3
FORECAST_HORIZON = 12
FORECAST_PULL = 1e-6
HELD_OUT_SHARE = 0.2


def arrest_examples(reports: DataFrame) -> DataFrame:
    """Distinct (dr_no, firearm, street, victim_known, arrested) with NULLs read as false."""
    return reports.select(
        "dr_no",
        F.coalesce(F.col("weapon_used_cd").between(100, 199), F.lit(False)).cast("int").alias("firearm"),
        F.coalesce(F.upper(F.trim(F.col("premis_desc"))) == "STREET", F.lit(False)).cast("int").alias("street"),
        F.coalesce(F.col("vict_age").between(1, 110), F.lit(False)).cast("int").alias("victim_known"),
        F.coalesce(F.col("status").isin("AA", "JA"), F.lit(False)).cast("int").alias("arrested"),
    ).distinct()


def arrest_logistic_model(spark: SparkSession, root: str) -> DataFrame:
    """Maximum-likelihood logistic model of arrest on firearm, street and known-victim flags."""
    coefs = fit_logistic(arrest_examples(crime_reports(spark, root)), ARREST_FEATURES, "arrested")
    return spark.createDataFrame(coefs, "term string, coefficient double")


def _one_row_per_report(reports: DataFrame) -> DataFrame:
    """The greatest row of each report number, so versions of a report never split across train and test."""
    cols = ["crm_cd", "mocodes", "premis_cd", "weapon_used_cd"]
    best = reports.groupBy("dr_no").agg(F.max(F.struct(*cols)).alias("r"))
    return best.select("dr_no", *[F.col(f"r.{c}").alias(c) for c in cols])


def crime_type_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Naive Bayes model of the crime code from MO codes, premise and weapon.

    Reports are split by a hash of dr_no into training (80%) and held-out
    (20%) sets; the model is fitted on the training set and every report is
    returned with its prediction and its split, so held-out accuracy can be
    read off the result.
    """
    df = _one_row_per_report(crime_reports(spark, root))
    df = (df.withColumn("codes", F.coalesce(split_codes("mocodes"), F.array().cast("array<string>")))
            .withColumn("premise", F.coalesce(F.col("premis_cd").cast("string"), F.lit("none")))
            .withColumn("weapon", F.coalesce(F.col("weapon_used_cd").cast("string"), F.lit("none")))
            .withColumn("label_text", F.col("crm_cd").cast("string"))
            .withColumn("split", F.when((F.abs(F.xxhash64("dr_no")) % 100) < HELD_OUT_SHARE * 100, "test")
                        .otherwise("train")))
    pipeline = Pipeline(stages=[
        CountVectorizer(inputCol="codes", outputCol="code_vec", minDF=1.0, vocabSize=(1 << 31) - 1),
        StringIndexer(inputCols=["premise", "weapon"], outputCols=["premise_ix", "weapon_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["premise_ix", "weapon_ix"], outputCols=["premise_vec", "weapon_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["code_vec", "premise_vec", "weapon_vec"], outputCol="features"),
        StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="skip"),
        NaiveBayes(modelType="multinomial", smoothing=1.0),
    ])
    model = pipeline.fit(df.where("split = 'train'"))
    labels = model.stages[4].labels
    scored = model.stages[-1].transform(
        model.stages[3].transform(model.stages[2].transform(model.stages[1].transform(model.stages[0].transform(df)))))
    label_arr = F.array(*[F.lit(int(x)) for x in labels])
    return scored.select("dr_no", "crm_cd", label_arr[F.col("prediction").cast("int")].alias("predicted_crm_cd"),
                         "split")


def monthly_counts(reports: DataFrame) -> DataFrame:
    """Distinct reports per area and month of occurrence, months without reports filled with 0."""
    df = reports.select("dr_no", "area", F.trunc(leading_date("date_occ"), "month").alias("month_start"))
    counts = df.where("month_start IS NOT NULL").groupBy("area", "month_start").agg(
        F.countDistinct("dr_no").alias("n_reports"))
    span = counts.groupBy("area").agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    cal = span.select("area", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    return (cal.join(counts, ["area", "month_start"], "left")
            .select("area", "month_start", F.coalesce("n_reports", F.lit(0)).cast("bigint").alias("n_reports")))


def seasonal_trend_forecast(history: np.ndarray, first_month: int, horizon: int = FORECAST_HORIZON) -> np.ndarray:
    """Fit of a level, a linear trend and month-of-year effects, extended ``horizon`` months.

    ``first_month`` is the calendar month (1-12) of ``history[0]``.  The fit is
    least squares with a slight pull of trend and month effects towards zero,
    so a short history gives nearly its mean and a long one is hardly touched.
    Forecasts are clipped at zero.
    """
    n = len(history)
    t = np.arange(n + horizon, dtype=float)
    months = (first_month - 1 + np.arange(n + horizon)) % 12
    # Time is counted in years back from the last month.
    x = np.column_stack([np.ones(n + horizon), (t - n + 1) / 12, months[:, None] == np.arange(12)])
    pull = np.diag([0.0] + [FORECAST_PULL] * 13)
    coef = np.linalg.solve(x[:n].T @ x[:n] + pull, x[:n].T @ history.astype(float))
    return np.clip(x[n:] @ coef, 0.0, None)


def _forecast_area(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("month_start")
    first = pd.Timestamp(pdf["month_start"].iloc[0])
    last = pd.Timestamp(pdf["month_start"].iloc[-1])
    fc = seasonal_trend_forecast(pdf["n_reports"].to_numpy(), first.month)
    months = [(last + pd.DateOffset(months=i + 1)).date() for i in range(FORECAST_HORIZON)]
    return pd.DataFrame({"area": pdf["area"].iloc[0], "month_start": months, "forecast_reports": fc,
                         "step": np.arange(1, FORECAST_HORIZON + 1, dtype=np.int32)})


def monthly_count_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next twelve months of report counts per area, from a seasonal trend fit on its history.

    The monthly series are aggregated by Spark first; each area's series is
    then at most one row per month, a small group for ``applyInPandas``.
    """
    series = monthly_counts(crime_reports(spark, root))
    return series.groupBy("area").applyInPandas(
        _forecast_area, "area int, month_start date, forecast_reports double, step int")


def mocode_baskets(reports: DataFrame) -> DataFrame:
    """One basket per report number: the distinct codes of all its rows (non-empty baskets only)."""
    occ = (reports.select("dr_no", F.explode_outer(split_codes("mocodes")).alias("code"))
           .where(F.col("code").isNotNull()))
    return occ.groupBy("dr_no").agg(F.array_sort(F.collect_set("code")).alias("items"))


def mocode_frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Itemsets of one to three MO codes contained in at least 1% of report baskets (FP-growth)."""
    baskets = mocode_baskets(crime_reports(spark, root).select("dr_no", "mocodes"))
    n = baskets.count()
    model = FPGrowth(itemsCol="items", minSupport=ITEMSET_MIN_SUPPORT, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("n_reports"))
    return (sets.withColumn("size", F.size("items").cast("int"))
            .where(F.col("size") <= ITEMSET_MAX_SIZE)
            .where(F.col("n_reports") >= F.lit(ITEMSET_MIN_SUPPORT * n))
            .select("items", "size", "n_reports", (F.col("n_reports") / F.lit(float(n))).alias("support")))


def hotspot_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Lloyd's k-means of report positions into one hotspot per station, starting at the stations."""
    pts = (crime_reports(spark, root).select("dr_no", "lat", "lon").distinct()
           .where(valid_position("lat", "lon")))
    st = police_stations(spark, root).select("station_id", "y", "x")
    stations = st.collect()   # the centres are the model, as large as it is asked to be
    centres = lloyd(pts, "lat", "lon", {r.station_id: (r.y, r.x) for r in stations})
    return spark.createDataFrame(centres, "cluster_id int, center_lat double, center_lon double, n_points bigint")


MOCODE_FREQUENT_ITEMSETS_SQL = """
WITH o AS (SELECT DISTINCT dr_no, unnest(regexp_split_to_array(trim(mocodes), '\\s+')) AS code
           FROM crime_reports WHERE mocodes IS NOT NULL),
i AS (SELECT * FROM o WHERE code <> ''),
n AS (SELECT count(DISTINCT dr_no) AS n FROM i),
s1 AS (SELECT [code] AS items, count(*) AS c FROM i GROUP BY code),
s2 AS (SELECT [x.code, y.code] AS items, count(*) AS c FROM i x JOIN i y ON x.dr_no = y.dr_no AND x.code < y.code
       GROUP BY x.code, y.code),
s3 AS (SELECT [x.code, y.code, z.code] AS items, count(*) AS c
       FROM i x JOIN i y ON x.dr_no = y.dr_no AND x.code < y.code JOIN i z ON z.dr_no = x.dr_no AND y.code < z.code
       GROUP BY x.code, y.code, z.code),
a AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3)
SELECT items, CAST(len(items) AS INT) AS size, c AS n_reports, c / n AS support FROM a, n WHERE c >= 0.01 * n
"""
