"""Properties of the distance and nearest-site operators."""

import math
import random

from pyspark.sql import functions as F

from citybeat.operators.distance import great_circle_distance
from citybeat.operators.nearest import add_nearest_site
from citybeat.plans import geo_reports as g


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371009.0 * math.asin(math.sqrt(min(1.0, h)))


def test_great_circle_properties_on_random_pairs(spark):
    rnd = random.Random(11)
    rows = [(rnd.uniform(-89, 89), rnd.uniform(-179, 179), rnd.uniform(-89, 89), rnd.uniform(-179, 179))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    df = great_circle_distance(df, ("a", "b"), ("c", "d"), out="ab")
    df = great_circle_distance(df, ("c", "d"), ("a", "b"), out="ba")
    df = great_circle_distance(df, ("a", "b"), ("a", "b"), out="aa")
    for r in df.collect():
        assert abs(r.ab - _hav(r.a, r.b, r.c, r.d)) < 1e-6
        assert r.ab == r.ba and r.ab >= 0 and r.aa == 0.0


def test_nearest_site_tie_goes_to_smaller_id(spark):
    # Made-up sites at equal distance east and west of the point.
    pts = spark.createDataFrame([(1, 10.0, 0.0)], "pid long, lat double, lon double")
    sites = spark.createDataFrame([(2, 10.0, 1.0), (1, 10.0, -1.0)], "station_id int, y double, x double")
    for bound in (2_000, 0):
        (r,) = add_nearest_site(pts, sites, ["pid"], max_sites=bound).collect()
        assert r.nearest_station_id == 1


def test_nearest_never_farther_than_handling_station(spark, odd):
    near = g.nearest_station(spark, odd)
    handled = g.great_circle_distance(spark, odd).where("distance_m IS NOT NULL")
    joined = handled.join(near.select("dr_no", "lat", "lon", F.col("distance_m").alias("nearest_m")),
                          ["dr_no", "lat", "lon"])
    assert joined.count() > 0
    assert joined.where(F.col("nearest_m") > F.col("distance_m") + 1e-6).count() == 0


def test_summary_survives_repartitioning(spark, odd):
    a = sorted(tuple(r) for r in g.distance_summary_by_station(spark, odd).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in g.distance_summary_by_station(spark, odd).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [x[:3] + x[4:] for x in a] == [x[:3] + x[4:] for x in b]
