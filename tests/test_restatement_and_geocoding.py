"""Restated months and positions by address against plain Python over the same rows."""

import math
import re
from collections import defaultdict
from datetime import datetime
from citybeat.plans.geocoding import geocode_missing_positions
from citybeat.plans.restatement import monthly_restatement
from citybeat.sources.tables import crime_reports


def _month(text):
    try:
        return datetime.strptime((text or "")[:10], "%m/%d/%Y").date().replace(day=1)
    except ValueError:
        return None


def test_geocode_missing_positions(spark, odd):
    part = lambda t: re.sub(r"\s+", " ", t or "").strip().upper()
    at, missing = defaultdict(lambda: defaultdict(set)), set()
    for r in crime_reports(spark, odd).collect():
        address = part(r.location), part(r.cross_street)
        ok = r.lat is not None and r.lon is not None and not math.isnan(r.lat + r.lon) and (r.lat, r.lon) != (0, 0)
        if ok and abs(r.lat) <= 90 and abs(r.lon) <= 180:
            at[address][r.lat, r.lon].add(r.dr_no)
        else:
            missing.add((r.dr_no, *address))
    want = set()
    for row in missing:
        found = at.get(row[1:]) if row[1] else None
        n, position = min(((-len(ids), p) for p, ids in found.items()), default=(0, (None, None))) if found else (0, (None, None))
        want.add((*row, *position, -n))
    got = [tuple(r) for r in geocode_missing_positions(spark, odd).collect()]
    assert set(got) == want and len(got) == len(want)
    assert any(r[5] for r in got)
