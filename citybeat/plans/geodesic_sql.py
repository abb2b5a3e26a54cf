"""Reference SQL (DuckDB) for Vincenty's inverse method, used to test the geodesic jobs.

``vincenty_sql(pairs)`` wraps a query with columns ``k`` (a row key),
``lat1, lon1, lat2, lon2`` and yields ``k, distance_m, status`` with the same
stopping rule as ``citybeat.functions.geo.vincenty_inverse``: iterate until
lambda changes by at most 1e-12 rad, at most 200 times, and evaluate the
distance from the sigma terms of the last step.
"""

from __future__ import annotations

_A = "6378137.0"
_F = "(1 / 298.257223563)"
_B = f"({_A} * (1 - {_F}))"


def vincenty_sql(pairs: str) -> str:
    return f"""
WITH RECURSIVE src AS ({pairs}),
base AS (
  SELECT k, radians(lon2 - lon1) AS L,
         atan((1 - {_F}) * tan(radians(lat1))) AS U1, atan((1 - {_F}) * tan(radians(lat2))) AS U2
  FROM src),
it AS (
  SELECT k, L, sin(U1) AS sU1, cos(U1) AS cU1, sin(U2) AS sU2, cos(U2) AS cU2, L AS lam, 0 AS n, false AS done,
         CAST(0 AS DOUBLE) AS ss, CAST(1 AS DOUBLE) AS cs, CAST(0 AS DOUBLE) AS sg, CAST(1 AS DOUBLE) AS csa,
         CAST(0 AS DOUBLE) AS c2m
  FROM base
  UNION ALL
  SELECT k, L, sU1, cU1, sU2, cU2, lam_new, n + 1, (ss_ = 0) OR abs(lam_new - lam) <= 1e-12, ss_, cs_, sg_, csa_, c2m_
  FROM (
    SELECT *, L + (1 - C) * {_F} * sa * (sg_ + C * ss_ * (c2m_ + C * cs_ * (-1 + 2 * c2m_ * c2m_))) AS lam_new
    FROM (
      SELECT *, {_F} / 16 * csa_ * (4 + {_F} * (4 - 3 * csa_)) AS C,
             CASE WHEN csa_ <> 0 THEN cs_ - 2 * sU1 * sU2 / csa_ ELSE 0 END AS c2m_
      FROM (
        SELECT *, 1 - sa * sa AS csa_
        FROM (
          SELECT *, CASE WHEN ss_ = 0 THEN 0 ELSE cU1 * cU2 * sin(lam) / ss_ END AS sa, atan2(ss_, cs_) AS sg_
          FROM (
            SELECT k, L, sU1, cU1, sU2, cU2, lam, n, done, ss, cs, sg, csa, c2m,
                   sqrt(pow(cU2 * sin(lam), 2) + pow(cU1 * sU2 - sU1 * cU2 * cos(lam), 2)) AS ss_,
                   sU1 * sU2 + cU1 * cU2 * cos(lam) AS cs_
            FROM it WHERE NOT done AND n < 200))))) step),
last AS (SELECT * FROM it WHERE done OR n = 200),
fin AS (
  SELECT k, done, ss, cs, sg, c2m,
         csa * ({_A} * {_A} - {_B} * {_B}) / ({_B} * {_B}) AS u2 FROM last),
ab AS (
  SELECT *, 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2))) AS A,
         u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2))) AS B FROM fin)
SELECT k,
       CASE WHEN NOT done THEN NULL WHEN ss = 0 THEN CAST(0 AS DOUBLE)
            ELSE {_B} * A * (sg - B * ss * (c2m + B / 4 * (cs * (-1 + 2 * c2m * c2m)
                 - B / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))) END AS distance_m,
       CASE WHEN done THEN 'ok' ELSE 'not_converged' END AS status
FROM ab
"""
