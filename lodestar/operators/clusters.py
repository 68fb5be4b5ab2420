"""Density clusters of points on the sphere, and the connected groups of a graph.

A place is core if enough points lie within the radius, itself included. Core places
within the radius of each other belong to one cluster, and so do all that are linked
through others. Points at one place always share its fate, so places are compared
instead of points: a place where a third of all points lies costs one search.

Crowded areas are not compared place by place. Space is cut into cubes so small that
all places in one are within the radius of each other. A cube with enough points makes
all its places core, and the core places of a cube always share a cluster. So only
places in thinly filled cubes look for their neighbours, and clusters grow by linking
cubes. Two cubes are cut into smaller ones only while it is open whether they are in reach.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.geo import chord_for_distance, haversine_m, unit_vector
from lodestar.operators.nearest import within_distance
from lodestar.session import ensure_checkpoint_dir

CUBE = ["cx", "cy", "cz"]
#: How often cubes are cut, into 4 parts a side, before single places are compared.
CUTS = 4


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, root): each node of the links ``(a, b)`` and the smallest node it is linked with, directly or through others.

    Every node points to a smaller or equal one of its group. In each round a node, and
    the one it points to, move on to the smallest node that any neighbour points to, and
    then all skip ahead to where their target points. Chains shrink by half a round, and a node with very
    many links is only ever one row of an aggregate.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint(eager=True)
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")).checkpoint(eager=True)
    while True:
        seen = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("least"))
        offered = roots.join(seen, F.col("node") == F.col("a")).select("node", "root", "least")
        moved = (offered.select("node", F.least("root", "least").alias("root"))
                 .union(offered.select(F.col("root").alias("node"), F.least("root", "least").alias("root")))
                 .groupBy("node").agg(F.min("root").alias("root")).checkpoint(eager=True))
        ahead = moved.select(F.col("node").alias("root"), F.col("root").alias("next"))
        skipped = moved.join(ahead, "root").select("node", F.col("next").alias("root")).checkpoint(eager=True)
        settled = skipped.join(roots.withColumnRenamed("root", "before"), "node").where("root != before")
        done, roots = not settled.take(1), skipped
        if done:
            return roots


def _cube(edge: float) -> list[Column]:
    return [F.floor(F.col(c) / edge).alias(f"c{c}") for c in "xyz"]


def _boxes(places: DataFrame, *keys: str | Column) -> DataFrame:
    """One row per group of ``places``: ``box``, with its bounds, its number of places and its outermost ones along each axis."""
    corner = {c: F.struct(c, *[d for d in "xyz" if d != c], "lon", "lat") for c in "xyz"}
    ends = places.groupBy(*keys).agg(
        F.min("place").alias("least"), F.count(F.lit(1)).alias("n"),
        *[f(corner[c]).alias(f"{name}_{c}") for c in "xyz" for name, f in (("low", F.min), ("high", F.max))])
    sides = [f"{name}_{c}" for c in "xyz" for name in ("low", "high")]
    outermost = F.array_distinct(F.array(*[F.struct(f"{side}.lon", f"{side}.lat") for side in sides]))
    bounds = [F.col(f"{side}.{side[-1]}").alias(side) for side in sides]
    return ends.select(*[c for c in ends.columns if c not in ("n", *sides)], F.struct("n", outermost.alias("outermost"), *bounds).alias("box"))


def _compared(pairs: DataFrame, radius_m: float) -> DataFrame:
    """Those of ``pairs`` of boxes ``of_a, of_b`` that may be in reach: ``linked`` if two of their outermost places are, ``open`` if others still may be."""
    gaps = [F.greatest(F.col(f"of_a.low_{c}") - F.col(f"of_b.high_{c}"), F.col(f"of_b.low_{c}") - F.col(f"of_a.high_{c}"), F.lit(0.0)) for c in "xyz"]
    reach = chord_for_distance(radius_m) * (1 + 1e-9) + 1e-12
    near = F.exists("of_a.outermost", lambda p: F.exists("of_b.outermost", lambda q: haversine_m(p["lon"], p["lat"], q["lon"], q["lat"]) <= radius_m))
    # Of one or two places, all are outermost.
    unseen = (F.col("of_a.n") > 2) | (F.col("of_b.n") > 2)
    return pairs.where(sum(g * g for g in gaps) <= reach * reach).withColumn("linked", near).withColumn("open", ~F.col("linked") & unseen)


def _linked_cubes(core: DataFrame, edge: float, radius_m: float) -> DataFrame:
    """(node, root): the smallest core place of each cube, and that of all cubes linked with it.

    ``core`` has ``place, lon, lat, x, y, z`` and its cube of size ``edge``.
    Pairs of cubes that are already linked through others are not looked at again.
    """
    cubes = _boxes(core, *CUBE).checkpoint(eager=True)
    # Places in reach are at most two cubes apart; each pair is found from one side, and only cubes that the sphere passes are asked for.
    steps = [(i, j, k) for i in range(-2, 3) for j in range(-2, 3) for k in range(-2, 3) if (i, j, k) > (0, 0, 0)]
    offsets = F.array(*[F.struct(*[F.lit(d).alias(f"d{c}") for c, d in zip("xyz", step, strict=True)]) for step in steps])
    middle = F.sqrt(sum(F.pow((F.col(c) + 0.5) * edge, F.lit(2.0)) for c in CUBE))
    around = cubes.select(F.col("least").alias("a"), F.col("box").alias("of_a"), *CUBE, F.inline(offsets)).select(
        "a", "of_a", *[(F.col(f"c{c}") + F.col(f"d{c}")).alias(f"c{c}") for c in "xyz"]).where(F.abs(middle - 1) <= edge * 0.87 + 1e-12)
    pairs = around.join(cubes.select(*CUBE, F.col("least").alias("b"), F.col("box").alias("of_b")), CUBE).drop(*CUBE)
    links = [cubes.select(F.col("least").alias("a"), F.col("least").alias("b"))]
    owners = core.join(cubes.select(*CUBE, "least"), CUBE).select(F.col("least").alias("cube"), "place", "lon", "lat", "x", "y", "z")
    for cut in range(1, CUTS + 2):
        seen = _compared(pairs, radius_m).select("a", "b", "of_a", "of_b", "linked", "open").checkpoint(eager=True)
        links.append(seen.where("linked").select("a", "b").distinct())
        groups = connected_groups(reduce(DataFrame.union, links))
        sides = [groups.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}")) for side in "ab"]
        left = seen.where("open").select("a", "b").distinct().join(sides[0], "a").join(sides[1], "b").where("root_a != root_b").select("a", "b").checkpoint(eager=True)
        if cut > CUTS or not left.take(1):
            return groups
        wanted = left.select(F.explode(F.array("a", "b")).alias("cube")).distinct()
        part = _cube(edge / 4 ** cut) if cut < CUTS else [F.col("place")]
        parts = _boxes(owners.join(wanted, "cube", "left_semi"), "cube", *part).checkpoint(eager=True)
        pairs = left.join(parts.select(F.col("cube").alias("a"), F.col("box").alias("of_a")), "a").join(
            parts.select(F.col("cube").alias("b"), F.col("box").alias("of_b")), "b")


def density_clusters(points: DataFrame, radius_m: float, min_points: int) -> DataFrame:
    """(id, is_core, cluster_id) for ``points`` with ``id, lon, lat``, all valid.

    ``cluster_id`` is the smallest id of a core point in the cluster. A point that is not core joins the
    cluster of its nearest core point within the radius, ties to the smallest
    id, and has NULL if there is none.
    """
    x, y, z = unit_vector(F.col("lon"), F.col("lat"))
    # The longest way through a cube is a hair shorter than the radius.
    edge = max(chord_for_distance(radius_m) * (1 - 1e-6), 1e-15) / math.sqrt(3)
    places = points.groupBy("lon", "lat").agg(F.min("id").alias("place"), F.count(F.lit(1)).alias("n")).select(
        "place", "lon", "lat", "n", x.alias("x"), y.alias("y"), z.alias("z")).select("*", *_cube(edge)).checkpoint(eager=True)
    filled = places.groupBy(*CUBE).agg((F.sum("n") >= min_points).alias("crowded"))
    places = places.join(filled, CUBE).checkpoint(eager=True)
    thin = places.where("not crowded")
    around = within_distance(thin, "place", places.select(F.col("place").alias("rid"), "lon", "lat", "n"), radius_m, carried=("n",))
    busy = around.groupBy("place").agg(F.sum("n").alias("around")).where(F.col("around") >= min_points).select("place")
    core = places.where("crowded").unionByName(thin.join(busy, "place", "left_semi")).checkpoint(eager=True)
    groups = _linked_cubes(core, edge, radius_m)
    owners = core.groupBy(*CUBE).agg(F.min("place").alias("node")).join(groups, "node").select(*CUBE, "root")
    rooted = core.join(owners, CUBE).select("place", "lon", "lat", "root").checkpoint(eager=True)
    rest = thin.join(rooted, "place", "left_anti")
    nearest = within_distance(rest, "place", rooted.select(F.col("place").alias("rid"), "lon", "lat", "root"), radius_m, carried=("root",)).groupBy(
        "place").agg(F.min(F.struct("distance_m", "rid", "root")).alias("best"))
    found = rooted.select("place", F.col("root").alias("cluster_id"), F.lit(True).alias("is_core")).unionByName(
        nearest.select("place", F.col("best.root").alias("cluster_id"), F.lit(False).alias("is_core")))
    named = places.select("lon", "lat", "place").join(found, "place", "left")
    return points.join(named, ["lon", "lat"]).select("id", F.coalesce("is_core", F.lit(False)).alias("is_core"), "cluster_id")
