"""The grid search for large site tables gives the same answers as the site-list method."""

import math
import random

from pyspark.sql import functions as F

from citybeat.operators.nearest import add_k_nearest_sites, add_nearest_site


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371009.0 * math.asin(math.sqrt(min(1.0, h)))


def test_grid_matches_site_list_on_reports(spark, odd):
    units = spark.read.parquet(f"{odd}/crime_reports.parquet").select("dr_no", "lat", "lon").distinct()
    st = spark.read.parquet(f"{odd}/police_stations.parquet")
    keys = ["dr_no", "lat", "lon"]
    a = {tuple(r[:3]): (r.nearest_station_id, r.distance_m) for r in add_nearest_site(units, st, keys).collect()}
    b = {tuple(r[:3]): (r.nearest_station_id, r.distance_m)
         for r in add_nearest_site(units, st, keys, max_sites=0).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0]
        assert (a[k][1] is None and b[k][1] is None) or abs(a[k][1] - b[k][1]) < 1e-6


def test_grid_k_nearest_worldwide(spark):
    # Made-up sites and points spread over the globe, including poles and the antimeridian.
    rnd = random.Random(7)
    sites = [(i, rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(1, 41)] + [(99, 89.999, 179.9)]
    pts = [(j, rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for j in range(300)]
    pts += [(1000, 90.0, 0.0), (1001, -90.0, 0.0), (1002, 0.0, 180.0), (1003, 0.0, -180.0)]
    sdf = spark.createDataFrame(sites, "station_id int, y double, x double")
    pdf = spark.createDataFrame(pts, "pid long, lat double, lon double")
    got = {r.pid: [(c.id, c.distance_m) for c in r.nearest]
           for r in add_k_nearest_sites(pdf, sdf, ["pid"], 3, max_sites=0).collect()}
    for pid, la, lo in pts:
        want = sorted(((_hav(la, lo, y, x), sid) for sid, y, x in sites))[:3]
        assert [g[0] for g in got[pid]] == [w[1] for w in want]
        assert all(abs(g[1] - w[0]) < 1e-6 for g, w in zip(got[pid], want))


def test_grid_within_radius_matches_site_list(spark, odd):
    from citybeat.operators.nearest import add_sites_within
    units = spark.read.parquet(f"{odd}/crime_reports.parquet").select("dr_no", "lat", "lon").distinct()
    st = spark.read.parquet(f"{odd}/police_stations.parquet")
    keys = ["dr_no", "lat", "lon"]
    a = {(*r[:3], r.id): r.distance_m for r in add_sites_within(units, st, keys, 2500.0).collect()}
    b = {(*r[:3], r.id): r.distance_m for r in add_sites_within(units, st, keys, 2500.0, max_sites=0).collect()}
    assert a.keys() == b.keys() and a
    assert all(abs(a[k] - b[k]) < 1e-6 for k in a)


def test_grid_geodesic_nearest_matches_site_list(spark, odd):
    from citybeat.operators.nearest import add_nearest_site_geodesic
    units = (spark.read.parquet(f"{odd}/crime_reports.parquet").where("weapon_used_cd BETWEEN 100 AND 199")
             .select("dr_no", "lat", "lon").distinct())
    st = spark.read.parquet(f"{odd}/police_stations.parquet")
    keys = ["dr_no", "lat", "lon"]
    a = {tuple(r[:3]): (r.nearest_station_id, r.distance_m) for r in add_nearest_site_geodesic(units, st, keys).collect()}
    b = {tuple(r[:3]): (r.nearest_station_id, r.distance_m)
         for r in add_nearest_site_geodesic(units, st, keys, max_sites=0).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0]
        assert (a[k][1] is None and b[k][1] is None) or abs(a[k][1] - b[k][1]) < 1e-6
