"""Hotspots, new sites and linked cases against searches through everything."""

import math
import random
from datetime import date, timedelta

import pytest

from citybeat.plans import case_links, hotspots, new_sites
from tests.helpers import assert_same_rows
from tests.test_near_repeat import hav


@pytest.mark.parametrize("job, sql", [
    (new_sites.new_station_sites, new_sites.NEW_STATION_SITES_SQL),
    (hotspots.space_time_hotspots, hotspots.SPACE_TIME_HOTSPOTS_SQL),
    (case_links.linked_cases_by_method, case_links.LINKED_CASES_BY_METHOD_SQL)])
@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_equals_reference_sql(spark, request, job, sql, tables):
    root = request.getfixturevalue(tables)
    assert_same_rows(job(spark, root), root, sql, rel=1e-6, abs_tol=1e-5)


def test_hotspot_scores(spark):
    # Made-up reports: two cells side by side and one far away, with an empty month in between.
    rows = [(1, "01/05/2020", 10.001, 20.001), (1, "01/05/2020", 10.001, 20.001), (2, "01/09/2020", 10.001, 20.001),
            (3, "03/01/2020", 10.001, 20.011), (4, "03/31/2020", -5.0, -7.0), (5, "13/01/2020", 1.0, 1.0), (6, "01/01/2020", 0.0, 0.0)]
    got = {(r.cell_lat, r.cell_lon, r.month_start.month): r[3:] for r in hotspots.hotspot_scores(
        spark.createDataFrame(rows, "dr_no long, date_occ string, lat double, lon double")).collect()}
    x = {(a, o, m): 0 for a, o in ((1000, 2000), (1000, 2001), (-500, -700)) for m in (1, 2, 3)}
    x |= {(1000, 2000, 1): 2, (1000, 2001, 3): 1, (-500, -700, 3): 1}
    n, mean = len(x), sum(x.values()) / len(x)
    spread = math.sqrt(sum(v * v for v in x.values()) / n - mean ** 2)
    assert got.keys() == x.keys()
    for point, value in x.items():
        near = [v for other, v in x.items() if all(abs(a - b) <= 1 for a, b in zip(point, other))]
        w = len(near)
        score = (sum(near) - mean * w) / (spread * math.sqrt((n * w - w * w) / (n - 1)))
        assert got[point] == (value, pytest.approx(score))


@pytest.mark.parametrize("rows", [[], [(1, "01/05/2020", 10.0, 20.0)], [(1, "01/05/2020", 10.0, 20.0), (2, "01/05/2020", 30.0, 20.0)]])
def test_hotspots_without_differences_have_no_score(spark, rows):
    got = hotspots.hotspot_scores(spark.createDataFrame(rows, "dr_no long, date_occ string, lat double, lon double")).collect()
    assert [(r.n_reports, r.score) for r in got] == [(1, None)] * len(rows)


def test_new_sites_anywhere_on_the_globe(spark):
    # Made-up stations at the date line, near a pole and at (0, 0).
    stations = [(1, 179.9, 10.0), (2, 40.0, 89.9), (3, 0.0, 0.0)]
    r = random.Random(3)
    places = [(10 + r.uniform(-.05, .05), r.choice([-180, 179.9]) + r.uniform(0, .1)) for _ in range(40)]
    places += [(r.uniform(89.8, 90), r.uniform(-180, 180)) for _ in range(12)] + [(.01, -.02), (0.0, 0.01), (10.0, 180.0), (45.0, 45.0)]
    got = new_sites.site_gains(spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "dr_no long, lat double, lon double"),
                               spark.createDataFrame(stations, "station_id int, x double, y double"))
    nearest = {p: min(hav(*p, y, x) for _, x, y in stations) for p in places}
    near = {p: d for p, d in nearest.items() if d <= 50_000}
    expected = {}
    for a, o in {(math.floor(lat * 100), math.floor(lon * 100)) for lat, lon in near}:
        gains = [d - hav(*p, (a + .5) / 100, (o + .5) / 100) for p, d in near.items()]
        expected[a, o] = len([g for g in gains if g > 0]), pytest.approx(sum(g for g in gains if g > 0), abs=1e-4)
    assert {(r.cell_lat, r.cell_lon): (r.n_closer, r.saved_m) for r in got.collect()} == expected


def test_linked_cases_equal_all_pairs(spark):
    # Made-up MO codes; one of them is in every report.
    r = random.Random(7)
    rows = []
    for i in range(400):
        codes = ["0001", *r.sample([f"{c:04d}" for c in range(2, 14)], r.randint(1, 9))]
        r.shuffle(codes)
        day = date(2020, 1, 1) + timedelta(r.randrange(150))
        rows.append((r.randrange(300), r.choice([1, 2, None]), f"{day:%m/%d/%Y} 12:00:00 AM", "  ".join(codes + codes[:1])))
    rows += [(500, 1, None, "1 2 3 4"), (501, 1, "01/01/2020", None), (502, 1, "01/01/2020", "")]
    expected = {}
    parsed = [(d, c, date(int(t[6:10]), int(t[:2]), int(t[3:5])), set(m.split())) for d, c, t, m in rows[:400]]
    for a, crime, day, codes in parsed:
        for b, crime_b, day_b, codes_b in parsed:
            common, either, gap = len(codes & codes_b), len(codes | codes_b), abs((day - day_b).days)
            if a < b and crime == crime_b and crime and min(len(codes), len(codes_b)) >= 4 and gap <= 30 and 10 * common >= 6 * either:
                best = expected.get((a, b), (0, 99))
                expected[a, b] = max(best[0], common / either), min(best[1], gap)
    got = case_links.linked_cases(spark.createDataFrame(rows, "dr_no long, crm_cd int, date_occ string, mocodes string"))
    assert {(r.dr_no_a, r.dr_no_b): (r.similarity, r.days_apart) for r in got.collect()} == expected and len(expected) > 50
