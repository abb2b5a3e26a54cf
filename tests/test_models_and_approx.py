import itertools
from datetime import datetime

import numpy as np
import pytest

from citybeat.operators.logistic import fit_cells
from citybeat.plans import approx as ap
from citybeat.plans import models as m


def _reports(spark, root):
    return spark.read.parquet(f"{root}/crime_reports.parquet").collect()


def _norm(s):
    return " ".join(s.split()).upper() if s is not None and s.strip() else None


def test_distinct_addresses_within_5_percent(spark, odd):
    exact = {}
    for r in _reports(spark, odd):
        a = _norm(r.location)
        if a:
            exact.setdefault(r.area, set()).add(a)
    got = {r.area: r.n_addresses for r in ap.distinct_addresses_approx(spark, odd).collect()}
    assert set(got) == set(exact)
    for area, s in exact.items():
        assert abs(got[area] - len(s)) <= 0.05 * len(s)


def _codes(s):
    return [c for c in s.split() if c] if s else []


def test_heavy_hitters_exact_counts(spark, odd):
    occ = {(r.dr_no, c) for r in _reports(spark, odd) for c in _codes(r.mocodes)}
    counts = {}
    for _, c in occ:
        counts[c] = counts.get(c, 0) + 1
    got = {r.mo_code: r.est_count for r in ap.heavy_hitter_mocodes_approx(spark, odd).collect()}
    assert len(got) == 20
    e = 0.001 * len(occ)
    assert all(abs(got[c] - counts[c]) <= e for c in got)
    twentieth = sorted(counts.values(), reverse=True)[19]
    assert all(c in got for c, v in counts.items() if v > twentieth + 2 * e)


def test_reporting_delay_quantiles_rank_error(spark, odd):
    units = set()
    for r in _reports(spark, odd):
        try:
            o = datetime.strptime(r.date_occ[:10], "%m/%d/%Y")
            p = datetime.strptime(r.date_rptd[:10], "%m/%d/%Y")
        except (ValueError, TypeError):
            continue
        units.add((r.dr_no, r.area, o, p))
    per_area = {}
    for dr, area, o, p in units:
        per_area.setdefault(area, []).append((p - o).days)
    for r in ap.reporting_delay_quantiles_approx(spark, odd).collect():
        ds = sorted(per_area[r.area])
        n = len(ds)
        assert r.n_reports == n
        for q, v in ((0.5, r.median_days), (0.9, r.p90_days)):
            ranks = [i + 1 for i, d in enumerate(ds) if d == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_logistic_fit_on_known_cells():
    # Cells generated from known coefficients recover them exactly.
    beta = np.array([-1.0, 0.7, -0.4, 1.2])
    x = np.array([[1.0, *bits] for bits in itertools.product([0, 1], repeat=3)])
    n = np.full(8, 1_000_000.0)
    pos = n / (1 + np.exp(-(x @ beta)))
    assert np.allclose(fit_cells(x, n, pos), beta, atol=1e-9)
    # Perfect separation on the first feature: no finite maximum.
    pos_sep = np.where(x[:, 1] == 1, n, 0.0)
    assert fit_cells(x, n, pos_sep) is None


def test_arrest_model_matches_cell_fit(spark, odd):
    rows = {r.term: r.coefficient for r in m.arrest_logistic_model(spark, odd).collect()}
    assert set(rows) == {"intercept", "firearm", "street", "victim_known"}
    ex = set()
    for r in _reports(spark, odd):
        ex.add((r.dr_no, int(r.weapon_used_cd is not None and 100 <= r.weapon_used_cd <= 199),
                int(r.premis_desc is not None and r.premis_desc.strip().upper() == "STREET"),
                int(r.vict_age is not None and 1 <= r.vict_age <= 110), int(r.status in ("AA", "JA"))))
    cells = {}
    for _, f, s, v, a in ex:
        c = cells.setdefault((f, s, v), [0, 0])
        c[0] += 1
        c[1] += a
    keys = sorted(cells)
    beta = fit_cells(np.array([[1.0, *k] for k in keys]), np.array([cells[k][0] for k in keys], float),
                     np.array([cells[k][1] for k in keys], float))
    assert np.allclose([rows[t] for t in ["intercept", "firearm", "street", "victim_known"]], beta, atol=1e-9)


def test_classifier_beats_majority_on_held_out(spark, odd):
    rows = m.crime_type_classifier(spark, odd).where("split = 'test'").collect()
    assert rows
    acc = sum(r.crm_cd == r.predicted_crm_cd for r in rows) / len(rows)
    labels = [r.crm_cd for r in rows]
    majority = max(labels.count(x) for x in set(labels)) / len(labels)
    assert acc > majority


def test_seasonal_forecast_recovers_pattern():
    season = np.array([5, 3, 4, 6, 8, 9, 10, 9, 7, 6, 5, 4], float)
    hist = np.array([20 + 0.5 * t + season[t % 12] for t in range(48)])
    fc = m.seasonal_trend_forecast(hist, first_month=1)
    want = np.array([20 + 0.5 * t + season[t % 12] for t in range(48, 60)])
    assert np.allclose(fc, want)


def test_monthly_forecast_shape(spark, odd):
    rows = m.monthly_count_forecast(spark, odd).collect()
    areas = {r.area for r in _reports(spark, odd)}
    assert {r.area for r in rows} == areas
    assert len(rows) == 12 * len(areas)
    assert all(r.forecast_reports >= 0 and np.isfinite(r.forecast_reports) for r in rows)


def test_frequent_itemsets_brute_force(spark, odd):
    baskets = {}
    for r in _reports(spark, odd):
        baskets.setdefault(r.dr_no, set()).update(_codes(r.mocodes))
    baskets = [b for b in baskets.values() if b]
    n = len(baskets)
    counts = {}
    for b in baskets:
        for k in (1, 2, 3):
            for combo in itertools.combinations(sorted(b), k):
                counts[combo] = counts.get(combo, 0) + 1
    expected = {c: v for c, v in counts.items() if v >= 0.01 * n}
    got = {tuple(r["items"]): (r["size"], r["n_reports"], r["support"]) for r in m.mocode_frequent_itemsets(spark, odd).collect()}
    assert set(got) == set(expected)
    for c, v in expected.items():
        assert got[c][:2] == (len(c), v) and abs(got[c][2] - v / n) < 1e-12


def test_kmeans_matches_numpy_lloyd(spark, odd):
    pts = set()
    for r in _reports(spark, odd):
        lat, lon = r.lat, r.lon
        if lat is not None and lon is not None and not (lat == 0 and lon == 0) and -90 <= lat <= 90 and -180 <= lon <= 180:
            pts.add((r.dr_no, lat, lon))
    p = np.array([(la, lo) for _, la, lo in pts])
    st = sorted((r.station_id, r.y, r.x) for r in spark.read.parquet(f"{odd}/police_stations.parquet").collect())
    ids = np.array([s[0] for s in st])
    c = np.array([(s[1], s[2]) for s in st])
    prev = None
    for _ in range(100):
        d = ((p[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        a = d.argmin(1)
        if prev is not None and (a == prev).all():
            break
        new = c.copy()
        for k in range(len(c)):
            if (a == k).any():
                new[k] = p[a == k].mean(0)
        prev, c = a, new
    got = {r.cluster_id: r for r in m.hotspot_kmeans(spark, odd).collect()}
    for k, cid in enumerate(ids):
        assert abs(got[cid].center_lat - c[k, 0]) < 1e-9 and abs(got[cid].center_lon - c[k, 1]) < 1e-9
        assert got[cid].n_points == int((a == k).sum())
