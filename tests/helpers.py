"""Comparison helpers: a Spark result against DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["crime_reports", "export_records", "geo_zip_lookup", "police_stations",
          "zip_income", "descent_codes"]


def data_root(sf: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return f"{base.rstrip('/')}/{sf}" if sf != "odd" else f"{base.rstrip('/')}/odd"


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 4) if isinstance(x, float) else x)
                 if not isinstance(x, tuple) else (False, "t", x) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, root: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-7):
    """Same column names and the same multiset of rows (floats compared with a tolerance)."""
    s_cols = spark_df.columns
    s_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    d_cols, d_rows = duck_rows(root, sql)
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    bad = [(a, b) for a, b in zip(s_sorted, d_sorted) if not _close(a, b, rel, abs_tol)]
    assert not bad, bad[:5]
