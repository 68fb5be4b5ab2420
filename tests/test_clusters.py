"""Density clusters against a comparison of all pairs."""

import math
import random

from lodestar.operators import clusters
from lodestar.operators.clusters import connected_groups, density_clusters
from lodestar.plans import geo_jobs as gj
from lodestar.sources import places as pl
from lodestar.sources.tables import read_table


def metres(a, b):
    p1, p2 = math.radians(a[2]), math.radians(b[2])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6378100.0 * math.asin(math.sqrt(min(h, 1.0)))


def all_pairs(points, radius, least):
    """The same clusters, by looking at every pair of points."""
    near = {p[0]: [q for q in points if metres(p, q) <= radius] for p in points}
    core = {i for i, around in near.items() if len(around) >= least}
    cluster = {}
    for start in sorted(core):
        reached = [] if start in cluster else [start]
        while reached:
            i = reached.pop()
            if i not in cluster:
                cluster[i] = start
                reached += [q[0] for q in near[i] if q[0] in core]
    places = {p[0]: p for p in points}
    for i, around in near.items():
        cores = [(metres(places[i], q), q[0]) for q in around if q[0] in core]
        if i not in core:
            cluster[i] = cluster[min(cores)[1]] if cores else None
    return {(i, i in core, cluster[i]) for i in places}


def test_clusters_equal_all_pairs(spark):
    draw = random.Random(4)
    # Crowds, a chain of points 90 m apart, repeated places and lone points.
    points = [(draw.gauss(-78.9, 0.002), draw.gauss(36.0, 0.002)) for _ in range(60)]
    points += [(-78.8 + k * 0.001, 36.1) for k in range(40)] + [(-78.5, 36.2)] * 5 + [(-78.5, 36.2005), (10.0, 10.0), (179.9999, 0.0), (-179.9999, 0.0)]
    ids = draw.sample(range(1000), len(points))
    rows = [(i, *p) for i, p in zip(ids, points, strict=True)]
    df = spark.createDataFrame(rows, "id long, lon double, lat double")
    for radius, least in ((100.0, 3), (100.0, 2), (60.0, 1), (250.0, 8)):
        assert {tuple(r) for r in density_clusters(df, radius, least).collect()} == all_pairs(rows, radius, least)


def test_crowds_are_not_compared_place_by_place(spark, monkeypatch):
    draw = random.Random(7)
    # Two discs of 150 m side by side, whose rims come closest at an angle, and a few places around them.
    discs = [(x, y) for x, y in ((draw.uniform(-150, 150), draw.uniform(-150, 150)) for _ in range(900)) if math.hypot(x, y) <= 150]
    points = [(x + 425 * (k % 2), y + 425 * (k % 2)) for k, (x, y) in enumerate(discs)] + [(draw.uniform(-900, 1200), draw.uniform(-900, 1200)) for _ in range(12)]
    rows = [(i, -78.9 + x / 90_000, 36.0 + y / 111_300) for i, (x, y) in enumerate(points)]
    pairs = []

    def counted(*args, **kwargs):
        found = within(*args, **kwargs)
        pairs.append(found.count())
        return found

    within = clusters.within_distance
    monkeypatch.setattr(clusters, "within_distance", counted)
    df = spark.createDataFrame(rows, "id long, lon double, lat double")
    assert {tuple(r) for r in density_clusters(df, 300.0, 3).collect()} == all_pairs(rows, 300.0, 3)
    assert sum(pairs) < 20 * len(rows)


def test_foreclosures_equal_all_pairs(spark, odd):
    filings = read_table(spark, odd, "durham_foreclosures")
    usable = [tuple(r) for r in pl.foreclosure_points(filings).collect() if abs(r.lon) <= 180 and abs(r.lat) <= 90]
    want = all_pairs(usable, 300.0, 3) | {(r.id, False, None) for r in filings.collect() if r.id not in {p[0] for p in usable}}
    got = gj.foreclosure_clusters_job(spark, odd).collect()
    assert len(got) == filings.count() and {tuple(r) for r in got} == want


def test_long_chains_and_busy_nodes(spark):
    chain = [(k, k + 1) for k in range(0, 300)]
    draw = random.Random(9)
    draw.shuffle(chain)
    links = chain + [(1000, k) for k in range(1001, 1400)] + [(2000, 2000)]
    got = {r.node: r.root for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(301)} | {k: 1000 for k in range(1000, 1400)} | {2000: 2000}
