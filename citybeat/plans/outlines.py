"""The ground each police area covers: the convex outline of its reports."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citybeat.functions.geo import great_circle_m, in_range
from citybeat.plans.common import valid_pos
from citybeat.sources.tables import crime_reports, police_stations

MISPLACED_M = 50_000
UNITS_PER_DEGREE = 1_000_000   # whole numbers keep every turn exact
MERGE_SHARES = 64


def _turn(a, b, c):
    """Positive where c lies left of the line from a to b, 0 on it; points are (x, y)."""
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def convex_outline(points: np.ndarray) -> np.ndarray:
    """Corners of the smallest convex polygon, counter-clockwise from the leftmost, lowest point.

    ``points`` are rows of whole (x, y).  Points on a side are no corners.
    """
    if len(points) > 50:   # what lies inside the polygon of eight extreme points is no corner
        x, y = points.T
        far = convex_outline(points[[f(v) for v in (x, y, x + y, x - y) for f in (np.argmin, np.argmax)]])
        if len(far) > 2:
            inside = np.logical_and.reduce([_turn(a, b, (x, y)) > 0 for a, b in zip(far, np.roll(far, -1, axis=0))])
            points = points[~inside]
    ordered = [tuple(p) for p in np.unique(points, axis=0).tolist()]
    if len(ordered) < 3:
        return np.array(ordered, np.int64).reshape(-1, 2)
    corners = []
    for way in (ordered, ordered[::-1]):
        chain = []
        for p in way:
            while len(chain) > 1 and _turn(chain[-2], chain[-1], p) <= 0:
                chain.pop()
            chain.append(p)
        corners += chain[:-1]
    return np.array(corners, np.int64)


def _partial_outlines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        for area, points in batch.groupby("area")[["x", "y"]]:
            points = points.to_numpy(np.int64)
            found[area] = convex_outline(np.concatenate([found[area], points]) if area in found else points)
    for area, corners in found.items():
        yield pd.DataFrame({"area": area, "x": corners[:, 0], "y": corners[:, 1]})


def _merged(points: pd.DataFrame) -> pd.DataFrame:
    corners = convex_outline(points[["x", "y"]].to_numpy(np.int64))
    return pd.DataFrame({"area": points["area"].iloc[0], "corner_no": np.arange(1, len(corners) + 1),
                         "x": corners[:, 0], "y": corners[:, 1]})


def report_outlines(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """``area, corner_no, lat, lon``: corners counter-clockwise from the westernmost (then southernmost).

    Reports far from their area's station are misplaced and left out; an area
    without a station keeps all.  The outline of outlines is the outline of all
    points, so every task sends only its corners, and these are merged in two
    steps: first in shares of the tasks, then per area.
    """
    sites = (stations.where(in_range("y", "x")).groupBy(F.col("prec").alias("area"))
             .agg(F.collect_set(F.struct("y", "x")).alias("sites")))
    near = F.exists("sites", lambda s: great_circle_m("lat", "lon", s["y"], s["x"]) <= MISPLACED_M)
    whole = lambda c: F.round(F.round(c, 6) * UNITS_PER_DEGREE).cast("bigint")
    points = (valid_pos(reports).where("area IS NOT NULL").select("area", "lat", "lon").join(sites, "area", "left")
              .where(F.col("sites").isNull() | near)
              .select("area", whole("lon").alias("x"), whole("lat").alias("y")))
    corners = "area int, corner_no int, x bigint, y bigint"
    return (points.mapInPandas(_partial_outlines, "area int, x bigint, y bigint")
            .withColumn("share", F.spark_partition_id() % MERGE_SHARES)
            .groupBy("area", "share").applyInPandas(_merged, corners)
            .groupBy("area").applyInPandas(_merged, corners)
            .select("area", "corner_no", (F.col("y") / UNITS_PER_DEGREE).alias("lat"), (F.col("x") / UNITS_PER_DEGREE).alias("lon")))


def area_outlines(spark: SparkSession, root: str) -> DataFrame:
    """Outlines of all police areas."""
    return report_outlines(crime_reports(spark, root), police_stations(spark, root))
