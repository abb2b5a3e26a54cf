"""Near-repeat pairs and chains against a brute-force comparison of every burglary pair."""

import math
from datetime import date, datetime

from pyspark.sql import types as T

from citybeat.operators.components import connected_components
from citybeat.operators.spacetime import near_pairs
from citybeat.plans import near_repeat as nr

R = 6371009.0


def hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, h)))


def brute(events, max_m, max_days):
    out = {}
    for i, (ia, la, oa, da) in enumerate(events):
        for ib, lb, ob, db in events[i + 1:]:
            if ia == ib:
                continue
            a, b = min(ia, ib), max(ia, ib)
            dist, gap = hav(la, oa, lb, ob), abs((da - db).days)
            if dist <= max_m and gap <= max_days:
                cur = out.get((a, b))
                out[(a, b)] = (dist, gap) if cur is None else (min(cur[0], dist), min(cur[1], gap))
    return out


def _burglaries(spark, root):
    ev = set()
    for r in spark.read.parquet(f"{root}/crime_reports.parquet").collect():
        if r.crm_cd not in (310, 320) or r.lat is None or r.lon is None:
            continue
        if (r.lat == 0 and r.lon == 0) or not (-90 <= r.lat <= 90 and -180 <= r.lon <= 180):
            continue
        try:
            d = datetime.strptime(r.date_occ[:10], "%m/%d/%Y").date()
        except ValueError:
            continue
        ev.add((r.dr_no, r.lat, r.lon, d))
    return sorted(ev)


def test_pairs_match_brute_force(spark, odd):
    expected = brute(_burglaries(spark, odd), 200.0, 14)
    got = {(r.dr_no_a, r.dr_no_b): (r.distance_m, r.days_apart) for r in nr.near_repeat_pairs(spark, odd).collect()}
    assert set(got) == set(expected)
    for k, (d, g) in expected.items():
        assert abs(got[k][0] - d) < 1e-6 and got[k][1] == g


def test_pairs_at_poles_and_antimeridian(spark):
    # Made-up events around the antimeridian and near the north pole, at the 200 m / 14 day limits.
    rows = [(1, 0.0, 179.9995, date(2020, 1, 1)), (2, 0.0, -179.9995, date(2020, 1, 15)),
            (3, 89.9995, 0.0, date(2020, 3, 1)), (4, 89.9995, 180.0, date(2020, 3, 1)),
            (5, 10.0, 10.0, date(2020, 1, 1)), (6, 10.0018, 10.0, date(2020, 1, 1)),
            (7, 10.0, 10.0, date(2020, 1, 16)), (8, 45.0, 7.0, date(2020, 5, 5))]
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("lat", T.DoubleType()),
                           T.StructField("lon", T.DoubleType()), T.StructField("day", T.DateType())])
    got = {(r.id_a, r.id_b): (r.distance_m, r.days_apart)
           for r in near_pairs(spark.createDataFrame(rows, schema), "id", "lat", "lon", "day", 200.0, 14).collect()}
    expected = brute(rows, 200.0, 14)
    assert set(got) == set(expected) and (1, 2) in got and (3, 4) in got


def test_chains_are_components(spark, odd):
    pairs = brute(_burglaries(spark, odd), 200.0, 14)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in list(parent):
        members.setdefault(find(n), []).append(n)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.dr_no: (r.chain_id, r.chain_size) for r in nr.near_repeat_chains(spark, odd).collect()}
    assert got == expected


def test_components_on_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 300)] + [(1000, 1001)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert all(got[i] == 1 for i in range(1, 301)) and got[1000] == got[1001] == 1000
