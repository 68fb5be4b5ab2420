"""Outer boundaries against a test of every pair of points."""

import itertools
import random

import numpy as np
import pytest

from lodestar.operators.outline import outer_corners
from lodestar.plans import geo_jobs as gj
from lodestar.sources import places as pl
from lodestar.sources.tables import read_table


def vector(lon, lat):
    lon, lat = np.radians([lon, lat])
    return np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def boundary_by_pairs(points):
    """Follow the pairs of points that have all others on their left."""
    points = sorted(set(points))
    vectors = np.array([vector(*p) for p in points])
    after = {}
    for a, b in itertools.permutations(range(len(points)), 2):
        side = vectors @ np.cross(vectors[a], vectors[b])
        side[[a, b]] = 1
        if (side > 0).all():
            after[a] = b
    ring = [min(after)]
    while after[ring[-1]] != ring[0]:
        ring.append(after[ring[-1]])
    return [points[i] for i in ring]


def corners(spark, points):
    df = spark.createDataFrame(points, "lon double, lat double").repartition(3)
    return [(r.lon, r.lat) for r in outer_corners(df).orderBy("pos").collect()]


def around(seed, lon, lat, spread, n):
    """Random points of the sphere about one place."""
    rng = np.random.default_rng(seed)
    vectors = vector(lon, lat) + rng.uniform(-spread, spread, (n, 3))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    return [(float(x), float(y)) for x, y in np.degrees(
        np.stack([np.arctan2(vectors[:, 1], vectors[:, 0]), np.arcsin(vectors[:, 2])], axis=1))]


@pytest.mark.parametrize("points", [
    around(1, -78.9, 36.0, 0.002, 80),
    around(2, 179.9, 10.0, 0.3, 80),
    around(3, 20.0, 89.0, 0.4, 80),
    # Most points lie in one place, so the mean faces away from the few others.
    around(4, 0.0, 0.0, 0.01, 60) + [(100.0, 5.0), (110.0, -20.0)],
], ids=["county", "date line", "pole", "lopsided"])
def test_boundary_equals_all_pairs(spark, points):
    assert corners(spark, points + points[:5]) == boundary_by_pairs(points)


def test_points_on_a_straight_line_are_no_corners(spark):
    square = [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0)]
    between = [(1.0, 0.0), (0.5, 0.0), (2.0, 1.0), (0.0, 0.7), (0.0, 1.3), (1.0, 1.0)]
    mixed = random.Random(1).sample(square + between, 10)
    assert corners(spark, mixed) == square


def test_points_without_a_boundary(spark):
    assert corners(spark, []) == []
    assert corners(spark, [(5.0, 5.0)] * 3) == [(5.0, 5.0)]
    assert len(corners(spark, [(0.0, 0.0), (10.0, 0.0), (20.0, 0.0)])) == 2
    # Spread over the whole globe.
    assert corners(spark, [(0.0, -30.0), (120.0, -30.0), (-120.0, -30.0), (0.0, 90.0)]) == []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_foreclosures_inside_equal_all_pairs(spark, request, folder):
    base = request.getfixturevalue(folder)
    usable = "lon between -180 and 180 and lat between -90 and 90"
    sites = [(r.lon, r.lat) for r in pl.site_points(gj.large_sites(spark, base)).where(usable).collect()]
    filings = read_table(spark, base, "durham_foreclosures")
    places = [vector(r.lon, r.lat) for r in pl.foreclosure_points(filings).where(usable).collect()]
    ring = boundary_by_pairs(sites)
    edges = [np.cross(vector(*a), vector(*b)) for a, b in zip(ring, ring[1:] + ring[:1], strict=True)]
    inside = sum(all(p @ e >= 0 for e in edges) for p in places)
    [row] = gj.foreclosures_in_outer_boundary_job(spark, base).collect()
    assert [tuple(p) for p in row.boundary] == ring + ring[:1]
    assert (row.n_sites, row.n_inside, row.n_total) == (len(sites), inside, filings.count())
