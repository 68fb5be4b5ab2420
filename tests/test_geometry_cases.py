"""Hand-worked geometry cases and a brute-force check of the polygon test."""

import math

from pyspark.sql import functions as F

from lodestar.operators.nearest import knn_join, within_distance
from lodestar.operators.polygon import build_rings, points_in_ordered_rings, points_in_rings, ring_sizes
from lodestar.plans import geo_jobs as gj
from lodestar.sources import places as pl
from lodestar.sources.tables import read_table


def _nearest(spark, origin, candidates, k=1):
    left = spark.createDataFrame([(1, float(origin[0]), float(origin[1]))], "lid long, lon double, lat double")
    right = spark.createDataFrame([(i, float(lon), float(lat)) for i, lon, lat in candidates], "rid long, lon double, lat double")
    return [(r.rank, r.rid) for r in knn_join(left, "lid", right, k).orderBy("rank").collect()]


def test_axis_order_is_lon_lat(spark):
    assert _nearest(spark, (0, 60), [(1, 3, 60), (2, 0, 62)]) == [(1, 1)]


def test_antimeridian(spark):
    assert _nearest(spark, (179.5, 0), [(1, -179.5, 0), (2, 177, 0)]) == [(1, 1)]


def test_pole(spark):
    assert _nearest(spark, (0, 89), [(1, 180, 89), (2, 0, 86)]) == [(1, 1)]


def test_tie_goes_to_smaller_id(spark):
    assert _nearest(spark, (0, 0), [(2, -1, 0), (1, 1, 0)]) == [(1, 1)]


def test_far_neighbour_is_found(spark):
    # Only candidate on the opposite side of the sphere: the search must widen to it.
    assert _nearest(spark, (0, 0), [(7, 180, 0)]) == [(1, 7)]


def test_k_nearest_with_repeated_locations(spark):
    cands = [(i, 10.0, 10.0) for i in range(1, 6)] + [(9, 10.5, 10.0)]
    got = _nearest(spark, (10.0, 10.0), cands, k=6)
    assert got == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 9)]


def test_within_distance_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    left = [(i, rnd.uniform(-180, 180), rnd.uniform(-89, 89)) for i in range(60)]
    right = [(j, rnd.uniform(-180, 180), rnd.uniform(-89, 89)) for j in range(300)]
    radius = 2_000_000.0

    def hav(a, b):
        p1, p2 = math.radians(a[2]), math.radians(b[2])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
        return 2 * 6378100.0 * math.asin(math.sqrt(min(h, 1.0)))

    want = {(a[0], b[0]) for a in left for b in right if hav(a, b) <= radius * (1 - 1e-9)}
    maybe = {(a[0], b[0]) for a in left for b in right if hav(a, b) <= radius * (1 + 1e-9)}
    ldf = spark.createDataFrame(left, "lid long, lon double, lat double")
    rdf = spark.createDataFrame(right, "rid long, lon double, lat double")
    got = {(r.lid, r.rid) for r in within_distance(ldf, "lid", rdf, radius).collect()}
    assert want <= got <= maybe


def _inside(spark, ring_pts, probes):
    pts = spark.createDataFrame([(i, float(lon), float(lat)) for i, (lon, lat) in enumerate(ring_pts)], "seq long, lon double, lat double")
    probe = spark.createDataFrame([(i, float(lon), float(lat)) for i, (lon, lat) in enumerate(probes)], "id long, lon double, lat double")
    return {r.id for r in points_in_rings(probe, build_rings(pts)).collect()}


def test_edges_are_great_circle_arcs(spark):
    # A planar test in lon/lat would say the opposite for both points.
    assert _inside(spark, [(0, 50), (60, 50), (60, 60), (0, 60)], [(30, 62), (30, 52)]) == {0}


def test_self_crossing_ring_uses_even_odd(spark):
    assert _inside(spark, [(0, 0), (2, 2), (2, 0), (0, 2)], [(0.25, 1), (1, 0.25)]) == {0}


def test_reversed_ring_gives_same_answer(spark):
    ring = [(0, 0), (3, 0.5), (4, 3), (1.5, 1.2), (0.5, 3)]
    # Probes are offset so none lies exactly on an edge, where either answer is allowed.
    probes = [(x / 4 + 0.013, y / 4 + 0.017) for x in range(-2, 20) for y in range(-2, 16)]
    assert _inside(spark, ring, probes) == _inside(spark, list(reversed(ring)), probes)


def test_fewer_than_three_distinct_points_gives_no_ring(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 1.0), (3, 0.0, 0.0)], "seq long, lon double, lat double")
    assert build_rings(pts).count() == 0


def _densified_inside(ring, p, steps=400):
    """Even-odd test against the ring's arcs, each cut into many short pieces."""
    def vec(lon, lat):
        a, b = math.radians(lon), math.radians(lat)
        return (math.cos(b) * math.cos(a), math.cos(b) * math.sin(a), math.sin(b))

    def back(v):
        return (math.degrees(math.atan2(v[1], v[0])), math.degrees(math.asin(max(-1.0, min(1.0, v[2])))))

    poly = []
    for (a, b) in zip(ring[:-1], ring[1:]):
        va, vb = vec(*a), vec(*b)
        om = math.acos(max(-1.0, min(1.0, sum(x * y for x, y in zip(va, vb)))))
        for s in range(steps):
            t = s / steps
            if om < 1e-15:
                poly.append(a)
                continue
            w1, w2 = math.sin((1 - t) * om) / math.sin(om), math.sin(t * om) / math.sin(om)
            poly.append(back(tuple(w1 * x + w2 * y for x, y in zip(va, vb))))
    poly.append(poly[0])
    x, y = p
    inside = False
    for (x1, y1), (x2, y2) in zip(poly[:-1], poly[1:]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def test_foreclosures_in_ring_match_brute_force(spark, sf01):
    ring_rows = gj.boundary_ring_job(spark, sf01).collect()
    assert len(ring_rows) == 1
    ring = [tuple(v) for v in ring_rows[0].ring]
    pts = pl.foreclosure_points(read_table(spark, sf01, "durham_foreclosures")).collect()
    want = {r.id for r in pts if _densified_inside(ring, (r.lon, r.lat))}
    got = {r.id for r in gj.points_in_polygon_job(spark, sf01).collect()}
    assert got == want


def test_counts_in_and_total(spark, sf01):
    row = gj.foreclosures_in_site_ring_job(spark, sf01).collect()[0]
    assert row.n_total == read_table(spark, sf01, "durham_foreclosures").count()
    assert row.n_inside == gj.points_in_polygon_job(spark, sf01).count()


def test_rings_by_zip_match_single_ring_logic(spark, odd):
    sites = pl.site_points(gj.large_sites(spark, odd))
    per_zip = {r.Premise_Zip: (r.n_points, r.n_inside) for r in gj.site_rings_by_zip_job(spark, odd).collect()}
    fps = pl.foreclosure_points(read_table(spark, odd, "durham_foreclosures")).collect()
    zips = [r.Premise_Zip for r in sites.select("Premise_Zip").distinct().collect()]
    want = {}
    for z in zips:
        pts = sorted((r.seq, r.lon, r.lat) for r in sites.where(F.col("Premise_Zip") == z).collect())
        if len({(lon, lat) for _, lon, lat in pts}) < 3:
            continue
        ring = [(lon, lat) for _, lon, lat in pts] + [(pts[0][1], pts[0][2])]
        want[z] = (len(pts), sum(1 for r in fps if _densified_inside(ring, (r.lon, r.lat))))
    assert per_zip == want


def test_a_far_off_vertex_keeps_the_ring(spark):
    # The last site has longitude and latitude swapped, so the ring reaches beyond a hemisphere.
    ring = [(-79, 35), (-78, 35), (-78, 36), (-78.5, 36.2), (-79, 36), (35.9, -78.9)]
    probes = [(-78.5, 35.5), (-78.2, 35.1), (-78.9, 35.9), (-78.5, 37), (-60, 35.5), (10, 10), (500, 3), (1e300, 3)]
    want = {i for i, p in enumerate(probes[:6]) if _densified_inside(ring + ring[:1], p, 4000)}
    assert 0 in want and _inside(spark, ring, probes) == want


def test_no_sites_or_no_points_give_no_rows(spark):
    probe = spark.createDataFrame([(1, 0.5, 0.5)], "id long, lon double, lat double")
    sites = spark.createDataFrame([(k, 0.5, float(k)) for k in range(3)], "seq long, lon double, lat double")
    assert points_in_ordered_rings(probe, sites.limit(0)).count() == 0
    assert points_in_ordered_rings(probe.limit(0), sites).count() == 0


def _inside_by_strips(spark, ring_pts, probes, edges_per_strip):
    pts = spark.createDataFrame([(i, float(lon), float(lat)) for i, (lon, lat) in enumerate(ring_pts)],
                                "seq long, lon double, lat double")
    probe = spark.createDataFrame([(i, float(lon), float(lat)) for i, (lon, lat) in enumerate(probes)],
                                  "id long, lon double, lat double")
    return {r.id for r in points_in_rings(probe, build_rings(pts), edges_per_strip=edges_per_strip, max_reach=0).collect()}


def test_many_bands_match_brute_force(spark):
    import random
    rnd = random.Random(11)
    # A tidy ring (a wobbly circle) gets many bands; a ring through the same
    # region in random order crosses itself and gets few, long-edged bands.
    tidy = [(-78.9 + 0.2 * math.cos(t) * (1 + 0.3 * math.sin(5 * t)), 36.0 + 0.15 * math.sin(t))
            for t in (2 * math.pi * i / 200 for i in range(200))]
    tangled = [(rnd.uniform(-79.1, -78.7), rnd.uniform(35.85, 36.15)) for _ in range(120)]
    probes = [(rnd.uniform(-79.15, -78.65), rnd.uniform(35.8, 36.2)) for _ in range(400)]
    # Repeated probe locations must each be reported.
    probes += probes[:25]
    for ring in (tidy, tangled):
        closed = ring + [ring[0]]
        want = {i for i, p in enumerate(probes) if _densified_inside(closed, p, steps=20)}
        assert _inside(spark, ring, probes) == want
        assert _inside_by_strips(spark, ring, probes, edges_per_strip=4) == want
        assert _inside_by_strips(spark, ring, probes, edges_per_strip=10_000) == want


def test_clustered_points_start_small_and_match_brute_force(spark):
    import random
    from lodestar.operators import nearest as nn
    rnd = random.Random(5)
    # A dense cluster about 10 km across plus a few points spread over the globe.
    right = [(i, rnd.uniform(-78.95, -78.85), rnd.uniform(35.95, 36.05)) for i in range(300)]
    right += [(1000 + i, rnd.uniform(-180, 180), rnd.uniform(-89, 89)) for i in range(20)]
    left = [(i, rnd.uniform(-78.95, -78.85), rnd.uniform(35.95, 36.05)) for i in range(50)]
    left += [(100 + i, rnd.uniform(-180, 180), rnd.uniform(-89, 89)) for i in range(10)]
    k = 3

    def hav(a, b):
        p1, p2 = math.radians(a[2]), math.radians(b[2])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
        return 2 * 6378100.0 * math.asin(math.sqrt(min(h, 1.0)))

    want = {a[0]: [b[0] for b in sorted(right, key=lambda b: (hav(a, b), b[0]))[:k]] for a in left}
    ldf = spark.createDataFrame(left, "lid long, lon double, lat double")
    rdf = spark.createDataFrame(right, "rid long, lon double, lat double")
    got = {}
    for r in nn.knn_join(ldf, "lid", rdf, k).orderBy("lid", "rank").collect():
        got.setdefault(r.lid, []).append(r.rid)
    assert got == want

    # Inside the cluster the search starts with cells far smaller than the
    # mean spacing of the right points over the whole sphere would give
    # (sqrt(4 pi * 2k / 320), about 0.49 of the radius: level 1). Locations
    # on the cluster's rim may need one level coarser than its centre.
    prepared = nn._level_cells(nn._prepare_right(rdf, k), "r")
    counts = prepared.groupBy("level", "rcx", "rcy", "rcz").agg(F.count(F.lit(1)).alias("n"))
    locs = nn._with_vector(ldf.where(F.col("lid") < 100).select("lon", "lat"))
    levels = [r.level for r in nn._start_levels(locs, counts, k).collect()]
    assert min(levels) >= 5  # cell edge at most 2 * 4**-5 of the radius, about 12 km
    # Locations far from everything still start below the whole sphere (level 0).
    far = nn._with_vector(ldf.where(F.col("lid") >= 100).select("lon", "lat"))
    assert min(r.level for r in nn._start_levels(far, counts, k).collect()) >= 1


def test_rings_keep_null_keys_apart(spark):
    # Two rings over the same square, one under a NULL key: each reports the point inside it.
    square = [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0)]
    rows = [(key, i, lon, lat) for key in ("27701", None) for i, (lon, lat) in enumerate(square)]
    sites = spark.createDataFrame(rows, "Premise_Zip string, seq long, lon double, lat double")
    probe = spark.createDataFrame([(1, 1.0, 1.0), (2, 3.0, 3.0)], "id long, lon double, lat double")
    got = [(r.id, r.Premise_Zip) for r in points_in_ordered_rings(probe, sites, ("Premise_Zip",), "seq").collect()]
    assert len(got) == 2 and set(got) == {(1, None), (1, "27701")}
    sizes = {r.Premise_Zip: r.n_points for r in ring_sizes(sites, ("Premise_Zip",)).collect()}
    assert sizes == {"27701": 4, None: 4}
