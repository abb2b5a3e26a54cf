"""Geographic positions and distances.

Positions are (latitude, longitude) pairs in WGS-84 degrees.

* ``great_circle_m`` is the haversine distance on a sphere of radius
  6,371,009 m (the mean Earth radius), written with built-in functions so it
  runs inside whole-stage code generation.
* ``geodesic_m`` is the inverse geodesic distance on the WGS-84 ellipsoid by
  Vincenty's iteration.  The iteration has a data-dependent number of steps,
  which built-in expressions cannot express without unrolling, so it runs as
  a vectorised pandas UDF: Arrow batches in, NumPy arrays iterated until every
  pair of the batch has converged (or 200 steps), Arrow batches out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EARTH_RADIUS_M = 6371009.0          # mean radius of the sphere used for great-circle distance
WGS84_A = 6378137.0                 # WGS-84 semi-major axis, metres
WGS84_F = 1 / 298.257223563         # WGS-84 flattening
WGS84_B = WGS84_A * (1 - WGS84_F)   # semi-minor axis
VINCENTY_TOLERANCE = 1e-12          # stop when lambda changes by at most this, radians
VINCENTY_MAX_STEPS = 200


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_range(lat, lon) -> Column:
    """Latitude in [-90, 90] and longitude in [-180, 180]; NULL and NaN fail."""
    lat, lon = _col(lat), _col(lon)
    return (lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
            & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))


def valid_position(lat, lon) -> Column:
    """A usable report position: in range and not the (0, 0) placeholder."""
    lat, lon = _col(lat), _col(lon)
    return in_range(lat, lon) & ~((lat == 0.0) & (lon == 0.0))


def great_circle_m(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres; NULL when any coordinate is NULL.

    The haversine term is clamped to 1 before ``asin`` so rounding can never
    push it out of the function's domain for nearly antipodal points.
    ``least`` ignores NULLs, so NULL inputs are checked outside the clamp.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    dist = F.lit(2.0 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
    return F.when(h.isNotNull(), dist)


def vincenty_inverse(lat1, lon1, lat2, lon2):
    """Vincenty's inverse method on NumPy arrays of degrees.

    Returns ``(distance_m, converged)``.  Pairs that do not converge within
    ``VINCENTY_MAX_STEPS`` (nearly antipodal points) get NaN and False.  The
    distance is evaluated from the sigma terms of the last step, as in
    Vincenty's 1975 formulation.
    """
    lat1 = np.asarray(lat1, dtype=np.float64)
    lat2 = np.asarray(lat2, dtype=np.float64)
    lon1 = np.asarray(lon1, dtype=np.float64)
    lon2 = np.asarray(lon2, dtype=np.float64)
    n = lat1.shape[0]
    f, a, b = WGS84_F, WGS84_A, WGS84_B
    L = np.radians(lon2 - lon1)
    U1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
    U2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
    sinU1, cosU1 = np.sin(U1), np.cos(U1)
    sinU2, cosU2 = np.sin(U2), np.cos(U2)

    lam = L.copy()
    sin_sigma = np.zeros(n)
    cos_sigma = np.ones(n)
    sigma = np.zeros(n)
    cos_sq_alpha = np.ones(n)
    cos2sm = np.zeros(n)
    done = np.zeros(n, dtype=bool)
    converged = np.zeros(n, dtype=bool)
    coincident = np.zeros(n, dtype=bool)
    active = np.arange(n)
    for _ in range(VINCENTY_MAX_STEPS):
        if active.size == 0:
            break
        i = active
        sin_lam, cos_lam = np.sin(lam[i]), np.cos(lam[i])
        s_sig = np.sqrt((cosU2[i] * sin_lam) ** 2
                        + (cosU1[i] * sinU2[i] - sinU1[i] * cosU2[i] * cos_lam) ** 2)
        zero = s_sig == 0.0
        c_sig = sinU1[i] * sinU2[i] + cosU1[i] * cosU2[i] * cos_lam
        sig = np.arctan2(s_sig, c_sig)
        with np.errstate(divide="ignore", invalid="ignore"):
            sin_alpha = np.where(zero, 0.0, cosU1[i] * cosU2[i] * sin_lam / np.where(zero, 1.0, s_sig))
            csa = 1.0 - sin_alpha ** 2
            c2sm = np.where(csa != 0.0, c_sig - 2.0 * sinU1[i] * sinU2[i] / np.where(csa != 0.0, csa, 1.0), 0.0)
        C = f / 16.0 * csa * (4.0 + f * (4.0 - 3.0 * csa))
        lam_prev = lam[i]
        lam_new = L[i] + (1.0 - C) * f * sin_alpha * (
            sig + C * s_sig * (c2sm + C * c_sig * (-1.0 + 2.0 * c2sm ** 2)))
        sin_sigma[i], cos_sigma[i], sigma[i] = s_sig, c_sig, sig
        cos_sq_alpha[i], cos2sm[i] = csa, c2sm
        lam[i] = lam_new
        finished = zero | (np.abs(lam_new - lam_prev) <= VINCENTY_TOLERANCE)
        coincident[i[zero]] = True
        converged[i[finished]] = True
        done[i[finished]] = True
        active = i[~finished]

    u_sq = cos_sq_alpha * (a * a - b * b) / (b * b)
    A = 1.0 + u_sq / 16384.0 * (4096.0 + u_sq * (-768.0 + u_sq * (320.0 - 175.0 * u_sq)))
    B = u_sq / 1024.0 * (256.0 + u_sq * (-128.0 + u_sq * (74.0 - 47.0 * u_sq)))
    d_sigma = B * sin_sigma * (cos2sm + B / 4.0 * (
        cos_sigma * (-1.0 + 2.0 * cos2sm ** 2)
        - B / 6.0 * cos2sm * (-3.0 + 4.0 * sin_sigma ** 2) * (-3.0 + 4.0 * cos2sm ** 2)))
    dist = b * A * (sigma - d_sigma)
    dist = np.where(coincident, 0.0, dist)
    dist = np.where(converged, dist, np.nan)
    return dist, converged


_GEODESIC_TYPE = T.StructType([
    T.StructField("distance_m", T.DoubleType()),
    T.StructField("status", T.StringType()),
])


@F.pandas_udf(_GEODESIC_TYPE)
def _geodesic_udf(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.DataFrame:
    la1, lo1 = lat1.to_numpy(dtype=np.float64, na_value=np.nan), lon1.to_numpy(dtype=np.float64, na_value=np.nan)
    la2, lo2 = lat2.to_numpy(dtype=np.float64, na_value=np.nan), lon2.to_numpy(dtype=np.float64, na_value=np.nan)
    ok = (np.isfinite(la1) & np.isfinite(lo1) & np.isfinite(la2) & np.isfinite(lo2)
          & (np.abs(la1) <= 90) & (np.abs(la2) <= 90) & (np.abs(lo1) <= 180) & (np.abs(lo2) <= 180))
    dist = np.full(la1.shape[0], np.nan)
    status = np.full(la1.shape[0], "invalid", dtype=object)
    if ok.any():
        d, conv = vincenty_inverse(la1[ok], lo1[ok], la2[ok], lo2[ok])
        dist[ok] = d
        status[ok] = np.where(conv, "ok", "not_converged")
    out = pd.DataFrame({"distance_m": dist, "status": status})
    out.loc[status != "ok", "distance_m"] = None
    return out


def geodesic(lat1, lon1, lat2, lon2) -> Column:
    """Struct ``(distance_m, status)`` of the WGS-84 geodesic between two positions.

    ``status`` is ``ok``, ``invalid`` (a coordinate NULL, NaN or out of range)
    or ``not_converged``; the distance is NULL unless the status is ``ok``.
    """
    # Non-deterministic only in the optimizer's eyes: it keeps Catalyst from
    # copying the UDF into pushed-down predicates and running it twice per row.
    return _geodesic_udf.asNondeterministic()(_col(lat1), _col(lon1), _col(lat2), _col(lon2))


def geodesic_m(lat1, lon1, lat2, lon2) -> Column:
    """WGS-84 geodesic distance in metres, NULL unless it converged."""
    return geodesic(lat1, lon1, lat2, lon2).getField("distance_m")
