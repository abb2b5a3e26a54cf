"""Known distances (metres, 0.001 m tolerance) and properties of the distance operators."""

import math

import pytest

from citybeat.operators.distance import distance_summary, geodesic_distance, great_circle_distance

# (from, to, great circle, geodesic or status) -- geodesic values from Vincenty's formula.
KNOWN = [
    ((10, 20), (10, 20), 0.0, 0.0),
    ((0, 1), (0, 2), 111195.084, 111319.491),
    ((0, 1), (1, 1), 111195.084, 110574.389),
    ((0, 1), (90, 1), 10007557.535, 10001965.729),
    ((0, 179.5), (0, -179.5), 111195.084, 111319.491),
    ((38, 23), (41, 26), 421287.407, 421273.619),
    ((0.001, 0), (0.5, 179.7), None, "not_converged"),
    ((None, 0), (0, 1), None, "invalid"),
    ((91, 0), (0, 1), None, "invalid"),
]


@pytest.fixture(scope="module")
def pairs(spark):
    rows = [tuple(None if v is None else float(v) for v in (a[0], a[1], b[0], b[1])) for a, b, _, _ in KNOWN]
    return spark.createDataFrame(rows, "lat1 double, lon1 double, lat2 double, lon2 double")


def test_known_distances(spark, pairs):
    df = great_circle_distance(pairs, ("lat1", "lon1"), ("lat2", "lon2"), out="gc")
    df = geodesic_distance(df, ("lat1", "lon1"), ("lat2", "lon2"), out="geo")
    got = df.collect()
    for r, (_, _, gc, geo) in zip(got, KNOWN):
        if gc is not None:
            assert abs(r.gc - gc) < 1e-3
        if isinstance(geo, float):
            assert r.geo_status == "ok" and abs(r.geo - geo) < 1e-3
        else:
            assert r.geo is None and r.geo_status == geo


def test_symmetric_and_zero(spark):
    rows = [(44.9, -93.2, 45.1, -93.4), (45.1, -93.4, 44.9, -93.2), (44.9, -93.2, 44.9, -93.2)]
    df = great_circle_distance(spark.createDataFrame(rows, "a double, b double, c double, d double"),
                               ("a", "b"), ("c", "d"))
    d = [r.distance_m for r in df.collect()]
    assert math.isclose(d[0], d[1]) and d[2] == 0.0 and d[0] > 0


def test_distance_summary_rounds_then_sums(spark):
    # Made-up points and sites: two points on site 1, one without a site, one invalid.
    pts = spark.createDataFrame([(1, 0.0, 1.0), (1, 0.0, 2.0), (3, 0.0, 1.0), (1, None, 1.0)],
                                "site long, lat double, lon double")
    sites = spark.createDataFrame([(1, 10, 0.0, 3.0)], "site long, site_id int, y double, x double")
    (row,) = distance_summary(pts, sites, ["site"], "site_id").collect()
    assert row.site_id == 10 and row.n_points == 2
    assert row.total_m == round(111195.084) + round(2 * 111195.084) and row.max_m == round(2 * 111195.084)
