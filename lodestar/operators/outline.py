"""The outer boundary of points on the sphere.

It encloses the smallest region that holds every point and, with any two, the
shorter great-circle arc between them. Seen from a direction that has all points
in front of it, great circles are straight lines, so the boundary is a convex
hull in a plane. Each task keeps only the corners of its own points, and the
corners are merged in two more steps, so no task holds all points.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.geo import unit_vector

#: Tasks that merge the corners of all partitions before the last one does.
MERGERS = 16
#: A corner nearer than this to the line between its neighbours lies on that line (a thousandth of a millimetre).
STRAIGHT = 1e-13


def _nearest_to_centre(corners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The point nearest to the globe's centre of the solid that ``corners`` span, and the corners that it lies between."""
    best = corners[0], corners[:1]
    for size in range(1, min(len(corners), 4) + 1):
        for chosen in itertools.combinations(corners, size):
            own = np.array(chosen)
            system = np.ones((size + 1, size + 1))
            system[:size, :size], system[size, size] = own @ own.T, 0.0
            weights = np.linalg.lstsq(system, np.append(np.zeros(size), 1.0), rcond=None)[0][:size]
            if weights.min() >= 0 and np.linalg.norm(weights @ own) < np.linalg.norm(best[0]):
                best = weights @ own, own
    return best


def facing_direction(points: DataFrame) -> np.ndarray | None:
    """A direction less than 90 degrees from every point (``lon``, ``lat``); None if there is none, or no point.

    The mean of the points usually is one. If not, the point that lies furthest
    behind is found by an aggregate and corrects the direction, until none does.
    """
    x, y, z = unit_vector(F.col("lon"), F.col("lat"))
    vectors = points.select(x.alias("x"), y.alias("y"), z.alias("z"))
    direction = np.array(vectors.agg(F.avg("x"), F.avg("y"), F.avg("z")).first(), dtype=float)
    if np.isnan(direction).any():
        return None
    corners = np.empty((0, 3))
    while True:
        ahead = sum(F.col(c) * float(d) for c, d in zip("xyz", direction, strict=True))
        last = np.array(vectors.agg(F.min_by(F.struct("x", "y", "z"), ahead)).first()[0])
        if last @ direction > 1e-12:
            return direction / np.linalg.norm(direction)
        if (corners == last).all(axis=1).any():
            return None
        direction, corners = _nearest_to_centre(np.vstack([corners, last]))
        if np.linalg.norm(direction) < 1e-9:
            return None


def _turns(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Positive where the way from a over b to c turns left."""
    return (b[..., 0] - a[..., 0]) * (c[..., 1] - a[..., 1]) - (b[..., 1] - a[..., 1]) * (c[..., 0] - a[..., 0])


def _left_turning(order: np.ndarray, plane: np.ndarray) -> np.ndarray:
    """Drop points from the sorted row until every one that is left is a left turn."""
    while len(order) > 2:
        left = _turns(plane[order[:-2]], plane[order[1:-1]], plane[order[2:]]) > 0
        if left.all():
            break
        order = order[np.concatenate(([True], left, [True]))]
    return order


def convex_corners(lon_lat: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """The boundary's corners among the rows of ``lon_lat``, counter-clockwise from the least longitude (then latitude)."""
    lon_lat = np.unique(lon_lat, axis=0)
    if len(lon_lat) < 2:
        return lon_lat
    lon, lat = np.radians(lon_lat.T)
    vectors = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    right = np.cross(direction, np.eye(3)[np.abs(direction).argmin()])
    right /= np.linalg.norm(right)
    plane = vectors @ np.stack([right, np.cross(direction, right)], axis=1) / (vectors @ direction)[:, None]
    order = np.lexsort((plane[:, 1], plane[:, 0]))
    ring = np.concatenate([_left_turning(order, plane)[:-1], _left_turning(order[::-1], plane)[:-1]])
    # The point furthest from another is a corner for certain; from there, leave out points on a straight line.
    ring = np.roll(ring, -np.linalg.norm(plane[ring] - plane[ring[0]], axis=1).argmax())
    kept = [ring[0]]
    for at, after in zip(ring[1:], np.append(ring[2:], ring[0]), strict=True):
        a, b, c = plane[kept[-1]], plane[at], plane[after]
        if _turns(a, b, c) > STRAIGHT * (1 + b @ b) * np.linalg.norm(c - a) or (len(ring) == 2):
            kept.append(at)
    corners = lon_lat[kept]
    return np.roll(corners, -np.lexsort((corners[:, 1], corners[:, 0]))[0], axis=0)


def outer_corners(points: DataFrame) -> DataFrame:
    """Corners of the boundary around ``points`` (``lon``, ``lat``), numbered by ``pos`` in counter-clockwise order.

    No rows if the points do not fit within half the globe. Points that share
    one place, or lie on one arc, leave fewer than three corners.
    """
    direction = facing_direction(points)
    schema = "pos long, lon double, lat double"
    if direction is None:
        return points.sparkSession.createDataFrame([], schema)

    def corners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.empty((0, 2))
        for batch in batches:
            own = np.stack([batch.column(name).to_numpy(zero_copy_only=False) for name in ("lon", "lat")], axis=1)
            found = convex_corners(np.concatenate([found, own]), direction)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(found))), pa.array(found[:, 0]), pa.array(found[:, 1])], names=["pos", "lon", "lat"])

    found = points.select("lon", "lat").mapInArrow(corners, schema)
    for tasks in (MERGERS, 1):
        found = found.repartition(tasks).mapInArrow(corners, schema)
    return found
