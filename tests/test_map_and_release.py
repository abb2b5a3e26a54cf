"""Outlines, misspellings, map windows, the backtest and the open-data release."""

import glob
import itertools
import math
import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from citybeat.plans import backtest, map_windows, misspellings, open_data, outlines, repeat_risk
from tests.helpers import assert_same_rows
from tests.test_near_repeat import hav


@pytest.mark.parametrize("job, sql", [
    (misspellings.misspelled_addresses, misspellings.MISSPELLED_ADDRESSES_SQL),
    (map_windows.map_window_scan, map_windows.MAP_WINDOW_SCAN_SQL),
    (backtest.hotspot_backtest, backtest.HOTSPOT_BACKTEST_SQL),
    (repeat_risk.near_repeat_risk, repeat_risk.NEAR_REPEAT_RISK_SQL),
    (open_data.open_data_release, open_data.OPEN_DATA_RELEASE_SQL)])
@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_equals_reference_sql(spark, request, job, sql, tables):
    root = request.getfixturevalue(tables)
    assert_same_rows(job(spark, root), root, sql)


def turn(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def outline_by_sides(points):
    """Corners found by trying every pair of points as a side."""
    points = set(points)
    if len(points) < 3:
        return sorted(points)
    after = {}
    for a, b in itertools.permutations(points, 2):
        others = [(turn(a, b, c), c) for c in points if c not in (a, b)]
        if all(t > 0 or t == 0 and min(a, b) < c < max(a, b) for t, c in others):
            after[a] = b
    corners = [min(points)]
    while after[corners[-1]] != corners[0]:
        corners.append(after[corners[-1]])
    return corners


def test_outlines_equal_a_search_through_all_sides(spark):
    # Made-up positions in millionths of a degree: a coarse grid has many points on one line.
    r = random.Random(5)
    points = {1: [(r.randrange(12) * 1000, r.randrange(12) * 1000) for _ in range(90)], 2: [(5, 5)] * 3,
              3: [(i * 7, i * 7) for i in range(1, 70)], 4: [(-r.randrange(10 ** 5), r.randrange(10 ** 5)) for _ in range(80)]}
    points[1] = [p for p in points[1] if p != (0, 0)]
    rows = [(area, y / 1e6, x / 1e6) for area, places in points.items() for x, y in places]
    # Misplaced by more than 50 km, and without a usable position.
    rows += [(1, 1.0, 1.0), (1, 0.0, 0.0), (2, None, 1.0), (4, float("nan"), 1.0), (None, 1.0, 1.0)]
    assert hav(1.0, 1.0, 0.0, 0.0) > 50_000
    reports = spark.createDataFrame(rows, "area int, lat double, lon double")
    stations = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.0)], "prec int, x double, y double")
    expected = [(area, i + 1, y / 1e6, x / 1e6) for area, places in points.items() for i, (x, y) in enumerate(outline_by_sides(places))]
    for parts in (1, 9):
        got = outlines.report_outlines(reports.repartition(parts), stations).collect()
        assert sorted(map(tuple, got)) == expected


def test_outlines_of_all_areas(spark, sf001, odd):
    for root in (sf001, odd):
        rows = outlines.area_outlines(spark, root).collect()
        assert rows and len({(r.area, r.corner_no) for r in rows}) == len(rows)


def test_misspelled_addresses_equal_all_pairs(spark):
    # Made-up addresses, with doubled letters, accents and characters beyond 16 bits.
    r = random.Random(2)
    addresses = {"".join(r.choice("AÉB 1😀") for _ in range(r.randint(1, 5))) for _ in range(250)}
    addresses = {" ".join(a.split()) for a in addresses} - {""}
    rows = [(i, a) for i, a in enumerate(sorted(addresses))] + [(0, " \t "), (1, None), (900, "  éé\t1 "), (901, "ÉÉ 1"), (901, "ÉÉ 1")]
    digits = lambda a: [c for c in a if c.isdigit()]
    shorter = lambda a: {a[:i] + a[i + 1:] for i in range(len(a))}
    replaced = lambda a, b: len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    addresses.add("ÉÉ 1")
    expected = {(a, b) for a in addresses for b in addresses
                if a < b and digits(a) == digits(b) and (a in shorter(b) or b in shorter(a) or replaced(a, b))}
    got = misspellings.one_error_apart(spark.createDataFrame(rows, "dr_no long, location string")).collect()
    assert len(got) == len(expected) > 50 and {(r.address_a, r.address_b) for r in got} == expected
    counts = {r.address_a: r.n_reports_a for r in got} | {r.address_b: r.n_reports_b for r in got}
    assert counts["ÉÉ 1"] == 2 + (("ÉÉ 1") in [a for _, a in rows[:-5]])


def test_small_window_reads_few_row_groups(spark, tmp_path):
    # Made-up positions all over a city; a third of the reports at one place.
    r = random.Random(4)
    place = lambda i: (44.5, -93.5) if i % 3 == 0 else (r.uniform(44, 45), r.uniform(-94, -93))
    rows = [(i, "01/05/2020", 1, 2, f"{i} MAIN ST", *place(i)) for i in range(60_000)]
    rows += [(-1, None, None, None, None, None, 1.0), (-2, "x", 1, 2, " a ", float("nan"), 1.0), (-3, "x", 1, 2, "b", 999.0, 1e300)]
    reports = spark.createDataFrame(rows, "dr_no long, date_occ string, time_occ int, crm_cd int, location string, lat double, lon double")
    path = str(tmp_path / "archive")
    map_windows.write_by_position(reports, path, row_group_bytes=40_000)
    assert spark.read.parquet(path).count() == len(rows)
    lat, lon = (44.20, 44.25), (-93.30, -93.25)
    got = map_windows.read_window(spark, path, lat, lon)
    assert {r.dr_no for r in got.collect()} == {i for i, *_, a, o in rows if a and o and lat[0] <= a <= lat[1] and lon[0] <= o <= lon[1]}
    assert "GreaterThanOrEqual(lat,44.2)" in got._jdf.queryExecution().toString()
    groups = [f.metadata.row_group(g) for f in map(pq.ParquetFile, glob.glob(f"{path}/*.parquet")) for g in range(f.metadata.num_row_groups)]
    meets = lambda s, low, high: s is None or not s.has_min_max or s.min <= high and s.max >= low
    read = [g for g in groups if meets(g.column(5).statistics, *lat) and meets(g.column(6).statistics, *lon)]
    assert len(groups) >= 20 and len(read) <= len(groups) / 5


def test_release_withholds_rare_details(spark):
    # Made-up victims: six share all details, four and one share all but the descent, two stand alone.
    people = [(30, "F", "A")] * 6 + [(30, "F", "B")] * 4 + [(30, "F", None)] + [(70, "M", "A")] * 2
    rows = [(i, 1, 510, date, *p) for date in ("05/01/2020", "no date") for i, p in enumerate(people)]
    got = open_data.withhold_rare_details(spark.createDataFrame(
        rows, "dr_no int, area int, crm_cd int, date_occ string, vict_age int, vict_sex string, vict_descent string")).collect()
    kept = [("25-34", "F", "A")] * 6 + [("25-34", "F", None)] * 5 + [(None, None, None)] * 2
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((i, 1, 510, year, *k)) for year in (2020, None) for i, k in enumerate(kept))


@pytest.mark.parametrize("job", [misspellings.one_error_apart, backtest.backtest, open_data.withhold_rare_details])
def test_no_reports(spark, sf001, job):
    assert job(spark.read.parquet(f"{sf001}/crime_reports.parquet").limit(0)).collect() == []


def test_repeat_risk_equals_all_pairs(spark):
    # Made-up burglaries at few places around a street corner and on few days.
    r = random.Random(8)
    rows = [(i, 310, r.randrange(1, 60), 44.9 + r.randrange(6) * .0009, -93.2 + r.randrange(6) * .0011) for i in range(150)]
    text = lambda day: f"{1 + day // 28:02d}/{1 + day % 28:02d}/2021"
    number = lambda day: (date(2021, 1 + day // 28, 1 + day % 28) - date(2021, 1, 1)).days
    pairs = []
    for a, b in itertools.combinations(rows, 2):
        metres, days = hav(*a[3:], *b[3:]), abs(number(a[2]) - number(b[2]))
        pairs.append((0 if a[3:] == b[3:] else 100 * math.ceil(metres / 100), max(7, 7 * math.ceil(days / 7))))
    reports = spark.createDataFrame([(i, c, text(d), *p) for i, c, d, *p in rows] * 2 + [(999, 310, None, 44.9, -93.2)],
                                    "dr_no long, crm_cd int, date_occ string, lat double, lon double")
    got = {(x.distance_band, x.days_band): x[2:] for x in repeat_risk.repeat_risk(reports).collect()}
    assert len(got) == 20
    for (m, d), (observed, expected, ratio) in got.items():
        assert observed == pairs.count((m, d))
        assert expected == pytest.approx(sum(p[0] == m for p in pairs) * sum(p[1] == d for p in pairs) / len(pairs))
        assert ratio == pytest.approx(observed / expected)
    none = repeat_risk.repeat_risk(reports.limit(0)).collect()
    assert len(none) == 20 and {x[2:] for x in none} == {(0, 0.0, None)}


def test_backtest_by_hand(spark):
    # Made-up reports in two cells; one report is repeated, one has no date.
    a, b = (10.001, 20.001), (11.001, 20.001)
    rows = [(1, "01/05/2020", *a), (2, "01/06/2020", *a), (3, "01/07/2020", *a), (3, "01/07/2020", *a), (4, "02/01/2020", *b),
            (5, "01/01/2021", *a), (6, "01/31/2021", *a), (7, "01/02/2021", *b), (8, "03/01/2021", *b), (9, None, *b)]
    got = backtest.backtest(spark.createDataFrame(rows, "dr_no long, date_occ string, lat double, lon double")).collect()
    assert sorted(map(tuple, got)) == [(date(2021, 1, 1), 2, 1, 3, 2, 2 / 3), (date(2021, 2, 1), 2, 1, 0, 0, None),
                                       (date(2021, 3, 1), 2, 1, 1, 0, 0.0)]
