"""Vincenty-based reports against a brute-force NumPy computation over the same rows."""

import math
from datetime import datetime

import numpy as np

from citybeat.functions.geo import vincenty_inverse
from citybeat.plans import geo_reports as g


def _load(spark, root):
    reports = spark.read.parquet(f"{root}/crime_reports.parquet").collect()
    stations = spark.read.parquet(f"{root}/police_stations.parquet").collect()
    return reports, stations


def _valid(lat, lon):
    return (lat is not None and lon is not None and not math.isnan(lat) and not math.isnan(lon)
            and not (lat == 0 and lon == 0) and -90 <= lat <= 90 and -180 <= lon <= 180)


def _year(text):
    try:
        return datetime.strptime(text[:10], "%m/%d/%Y").year if len(text) >= 10 and text[2] == "/" else None
    except ValueError:
        return None


def _vin(lat1, lon1, lat2, lon2):
    d, ok = vincenty_inverse(np.array([lat1]), np.array([lon1]), np.array([lat2]), np.array([lon2]))
    return float(d[0]) if ok[0] else None


def test_geodesic_distance_brute_force(spark, odd):
    reports, stations = _load(spark, odd)
    by_prec = {s.prec: s for s in stations}
    expected = {}
    for r in reports:
        if r.area not in by_prec:
            continue
        key = (r.dr_no, r.area, r.lat, r.lon)
        s = by_prec[r.area]
        if _valid(r.lat, r.lon):
            d = _vin(r.lat, r.lon, s.y, s.x)
            expected[key] = (d, "ok" if d is not None else "not_converged")
        else:
            expected[key] = (None, "invalid")
    got = {(r.dr_no, r.area, r.lat, r.lon): (r.distance_m, r.distance_status)
           for r in g.geodesic_distance(spark, odd).collect()}
    assert set(got) == set(expected)
    for k, (d, st) in expected.items():
        assert got[k][1] == st
        assert (d is None and got[k][0] is None) or abs(got[k][0] - d) < 1e-6


def _firearm_units(reports):
    units = set()
    for r in reports:
        if r.weapon_used_cd is not None and 100 <= r.weapon_used_cd <= 199 and _valid(r.lat, r.lon):
            y = _year(r.date_occ)
            if y is not None:
                units.add((r.dr_no, r.date_occ, r.area, r.lat, r.lon, y))
    return units


def test_firearm_nearest_station_brute_force(spark, odd):
    reports, stations = _load(spark, odd)
    per_div = {}
    for (_, _, _, lat, lon, _) in _firearm_units(reports):
        best = min(((_vin(lat, lon, s.y, s.x), s.station_id, s.division) for s in stations),
                   key=lambda t: (t[0], t[1]))
        per_div.setdefault(best[2], []).append(best[0] / 1000.0)
    got = {r.division: (r.n_reports, r.average_distance_km)
           for r in g.firearm_nearest_station_by_division(spark, odd).collect()}
    assert set(got) == set(per_div)
    for div, ds in per_div.items():
        assert got[div][0] == len(ds)
        assert abs(got[div][1] - sum(ds) / len(ds)) < 1e-9


def test_firearm_station_distance_by_year_brute_force(spark, odd):
    reports, stations = _load(spark, odd)
    by_prec = {s.prec: s for s in stations}
    per_year = {}
    for (_, _, area, lat, lon, y) in _firearm_units(reports):
        if area in by_prec:
            s = by_prec[area]
            per_year.setdefault(y, []).append(_vin(lat, lon, s.y, s.x) / 1000.0)
    got = {r.year: (r.n_reports, r.average_distance_km)
           for r in g.firearm_station_distance_by_year(spark, odd).collect()}
    assert set(got) == set(per_year)
    for y, ds in per_year.items():
        assert got[y][0] == len(ds)
        assert abs(got[y][1] - sum(ds) / len(ds)) < 1e-9


def test_station_pairs(spark, odd):
    _, stations = _load(spark, odd)
    rows = g.station_pair_distances(spark, odd).collect()
    n = len(stations)
    assert len(rows) == n * (n - 1) // 2
    by_id = {s.station_id: s for s in stations}
    for r in rows:
        a, b = by_id[r.station_a], by_id[r.station_b]
        assert r.station_a < r.station_b
        assert abs(r.geodesic_m - _vin(a.y, a.x, b.y, b.x)) < 1e-6
        assert abs(r.great_circle_m - r.geodesic_m) / r.geodesic_m < 0.006


def test_distance_quantiles_within_rank_error(spark, odd):
    reports, stations = _load(spark, odd)
    by_prec = {s.prec: s for s in stations}
    per_div = {}
    for (_, _, area, lat, lon, _) in _firearm_units(reports):
        if area in by_prec:
            s = by_prec[area]
            per_div.setdefault(s.division, []).append(_vin(lat, lon, s.y, s.x) / 1000.0)
    got = {r.division: r for r in g.distance_quantiles_approx(spark, odd).collect()}
    assert set(got) == set(per_div)
    for div, ds in per_div.items():
        ds.sort()
        n = len(ds)
        assert got[div].n_reports == n
        for q, v in ((0.5, got[div].median_km), (0.9, got[div].p90_km)):
            ranks = [i + 1 for i, x in enumerate(ds) if abs(x - v) < 1e-9]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= max(0.01 * n, 1)
