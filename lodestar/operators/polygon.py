"""Rings through ordered points, and points inside them on the sphere.

A ring joins its points in order and closes on the first. Its edges are
great-circle arcs, the shorter way round, and it may reach anywhere and cross
itself. A point is inside if the way from it to a place outside meets an odd
number of edges. That way leads along the point's meridian to the north pole,
and from there to the antipode of the ring's centre, which counts as outside.
So only the edges over the point's own longitude matter, plus one fact per
ring: whether the pole itself is inside.

No ring is gathered into one row for the test. Vertices get consecutive
positions from a range-partitioned sort, and an edge is the equi-join of a
vertex with the next position (plus the closing edge). Identical point
locations are tested once and joined back afterwards.

Seen from the middle of the ring, great circles are straight lines (the
gnomonic projection), so a ring that stays within ``MAX_REACH`` of its middle is
tested in a plane. A grid is laid over it, and each cell knows whether its lower
left corner is inside. A point needs only the edges of its own cell: it is
inside as its corner is, unless the way there meets an odd number of them. So a
ring that crosses itself all over, as one through sites in record order does,
costs a point no more than a tidy one.

Wider rings are tested on the sphere itself. The globe is cut into strips of
longitude, and a point meets the edges of its own strip.

:func:`build_rings` still returns a ring as one row, since that row is the
answer when the ring itself is asked for.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.geo import in_range, unit_vector
from lodestar.operators.ordering import with_global_position
from lodestar.session import ensure_checkpoint_dir

#: Level ``k`` cuts the globe into ``4 ** k`` strips; the finest is about 2 m wide.
MAX_LEVEL = 12
#: Rings are tested in a plane if no vertex is further than this from their middle, in degrees.
MAX_REACH = 75.0
#: Cells on a side of a ring's grid: as many as edges, but at most this often the root of the number of points. More
#: would cost more rows for the edges than they save for the points.
CELLS_PER_ROOT = 1
#: Tables with a row or a few per ring are broadcast up to this number of rings, since one ring may have most of the rows.
BROADCAST_RINGS = 10_000


def build_rings(points: DataFrame, group_cols: tuple[str, ...] = (), order_col: str = "seq") -> DataFrame:
    """One ring per group: ``ring`` (``[lon, lat]`` per point in ``order_col``
    order, closed by the first again) and ``n_points``; groups with fewer than
    three distinct points give no ring.

    A ring is one row by definition, so its vertices are collected per group;
    groups are the units the rings are drawn for (one county, one zip code).
    """
    grouped = points.groupBy(*group_cols).agg(
        F.array_sort(F.collect_list(F.struct(order_col, "lon", "lat"))).alias("pts"),
        F.count_distinct(F.struct("lon", "lat")).alias("n_distinct"),
    ).where(F.col("n_distinct") >= 3)
    vertices = F.transform("pts", lambda p: F.array(p["lon"], p["lat"]))
    return grouped.select(
        *group_cols,
        F.concat(vertices, F.slice(vertices, 1, 1)).alias("ring"),
        F.size("pts").cast("int").alias("n_points"),
    )


def _ring_id(ring_key: tuple[str, ...]) -> Column:
    # A non-NULL join key per ring; a NULL key value (no zip code) is a ring of its own.
    return F.to_json(F.struct(*[F.col(c) for c in ring_key])) if ring_key else F.lit("{}")


def ring_sizes(points: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """(group_cols..., n_points) of the groups that make a ring (three or more
    distinct points), counted without gathering any group's points: Spark
    counts the distinct points in two aggregation steps, the first keyed by
    the points themselves."""
    sized = points.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("int").alias("n_points"),
        F.count_distinct(F.col("lon"), F.col("lat")).alias("n_distinct"))
    return sized.where(F.col("n_distinct") >= 3).select(*group_cols, "n_points")


def ring_vertices(points: DataFrame, ring_key: tuple[str, ...], order_col: str) -> DataFrame:
    """(__ring, pos, x, y, z) for the vertices of every ring with three or more
    distinct points.

    ``pos`` numbers all vertices consecutively in (ring, ``order_col``, lon,
    lat) order, from a range-partitioned sort, so a ring's next vertex is the
    row with the next position and no ring is gathered into one task.
    """
    keyed = points.select(_ring_id(ring_key).alias("__ring"), order_col, "lon", "lat")
    if ring_key:
        rings = ring_sizes(keyed, ("__ring",)).select("__ring")
        kept = keyed.join(rings, "__ring", "left_semi")
    else:
        # A single ring: its size check is one number, and no join on a constant key is needed.
        enough = keyed.select("lon", "lat").distinct().count() >= 3
        kept = keyed if enough else keyed.where(F.lit(False))
    placed = with_global_position(kept, [F.col("__ring"), F.col(order_col), F.col("lon"), F.col("lat")])
    x, y, z = unit_vector(F.col("lon"), F.col("lat"))
    return placed.select("__ring", "pos", x.alias("x"), y.alias("y"), z.alias("z"))


def _per_ring(rings: DataFrame, frames: DataFrame) -> DataFrame:
    """``rings``, marked for broadcast if ``frames`` lists few enough rings, so that a join leaves a ring's rows where they are."""
    return F.broadcast(rings) if frames.limit(BROADCAST_RINGS + 1).count() <= BROADCAST_RINGS else rings


def _turn(degrees: Column) -> Column:
    """An angle in degrees brought into [-180, 180)."""
    return F.pmod(degrees + 180.0, F.lit(360.0)) - 180.0


def ring_edges(vertices: DataFrame, rings: DataFrame) -> DataFrame:
    """(__ring, lon1, lon2, nx, ny, nz): the end longitudes of every edge and the
    normal of its plane.

    Vertex ``pos`` meets vertex ``pos + 1`` of the same ring by an equi-join,
    and the last vertex (``last`` in ``rings``) meets the first.
    """
    v = F.struct("x", "y", "z", F.degrees(F.atan2("y", "x")).alias("lon"))
    starts = vertices.select("__ring", "pos", v.alias("a"))
    ends = vertices.select("__ring", (F.col("pos") - 1).alias("pos"), v.alias("b"))
    closing = vertices.select("__ring", F.col("pos").alias("first"), v.alias("b")).join(rings, ["__ring", "first"])
    pairs = starts.join(ends.unionByName(closing.select("__ring", F.col("last").alias("pos"), "b")), ["__ring", "pos"])

    def minor(i: str, j: str) -> Column:
        return F.col(f"a.{i}") * F.col(f"b.{j}") - F.col(f"a.{j}") * F.col(f"b.{i}")

    return pairs.select(
        "__ring", F.col("a.lon").alias("lon1"), F.col("b.lon").alias("lon2"),
        minor("y", "z").alias("nx"), minor("z", "x").alias("ny"), minor("x", "y").alias("nz"))


def _meets(lon: Column, lat: Column) -> Column:
    """1 if the way north from (lon, lat) meets the edge of the same row, else 0."""
    a, b, lam = _turn(F.col("lon1") - lon), _turn(F.col("lon2") - lon), F.radians(lon)
    # The edge passes the meridian where its plane does; ends exactly on it count as east.
    height = F.atan(-(F.col("nx") * F.cos(lam) + F.col("ny") * F.sin(lam)) / F.nullif(F.col("nz"), F.lit(0.0)))
    over = ((a >= 0) != (b >= 0)) & (F.abs(a - b) < 180.0) & (height > F.radians(lat))
    return F.when(over, 1).otherwise(0)


def _strip(lon: Column, level: Column) -> Column:
    return F.floor((lon + 180.0) / 360.0 * F.pow(F.lit(4.0), level)).cast("long")


def strip_edges(edges: DataFrame, edges_per_strip: float) -> DataFrame:
    """Each edge once per strip of longitude that it spans, with ``level`` and ``strip``.

    A ring's strips are about as wide as ``edges_per_strip`` of its edges, so
    there are about ``1 + 1 / edges_per_strip`` rows per edge.
    """
    turn = _turn(F.col("lon2") - F.col("lon1"))
    wanted = F.log2(360.0 / F.greatest(F.avg(F.abs(turn)) * edges_per_strip, F.lit(1e-9))) / 2
    levels = edges.groupBy("__ring").agg(F.least(F.greatest(F.floor(wanted), F.lit(0)), F.lit(MAX_LEVEL)).cast("int").alias("level"))
    # A hair wider than the edge, so that rounding never parts it from a point beneath it.
    west = F.when(turn >= 0, F.col("lon1")).otherwise(F.col("lon2")) - 1e-9
    spanned = F.sequence(_strip(west, F.col("level")), _strip(west + F.abs(turn) + 2e-9, F.col("level")))
    count = F.pow(F.lit(4.0), F.col("level")).cast("long")
    return edges.join(levels, "__ring").select(
        *edges.columns, "level", F.explode(F.array_distinct(F.transform(spanned, lambda k: F.pmod(k, count)))).alias("strip"))


def _dot(a: str, b: str) -> Column:
    return sum(F.col(f"{a}{c}") * F.col(f"{b}{c}") for c in "xyz")


def ring_frames(vertices: DataFrame) -> DataFrame:
    """One small row per ring: its ``first`` and ``last`` position, ``n_edges``, the unit
    vectors ``m`` to its middle, ``e`` and ``n`` across, and ``reach``, the
    cosine of the angle to its furthest vertex."""
    sums = vertices.groupBy("__ring").agg(
        F.min("pos").alias("first"), F.max("pos").alias("last"), F.count(F.lit(1)).alias("n_edges"), *[F.sum(c).alias(c) for c in "xyz"])
    size = F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y") + F.col("z") * F.col("z"))
    middle = sums.select("__ring", "first", "last", "n_edges", "x", "y", "z", *[F.try_divide(F.col(c), size).alias(f"m{c}") for c in "xyz"])
    # Any direction that is not close to the middle's own will do for the first one across.
    flat = F.abs(F.col("mz")) < 0.9
    ex, ey, ez = F.when(flat, -F.col("my")).otherwise(0.0), F.when(flat, F.col("mx")).otherwise(-F.col("mz")), F.when(flat, 0.0).otherwise(F.col("my"))
    across = middle.withColumn("s", F.sqrt(ex * ex + ey * ey + ez * ez)).select(
        "*", (ex / F.col("s")).alias("ex"), (ey / F.col("s")).alias("ey"), (ez / F.col("s")).alias("ez"))
    turned = across.select(
        *[c for c in across.columns if c != "s"],
        *[(F.col(f"m{i}") * F.col(f"e{j}") - F.col(f"m{j}") * F.col(f"e{i}")).alias(f"n{k}") for i, j, k in ("yzx", "zxy", "xyz")])
    # Stored, since sums may round differently when computed again.
    frames = turned.checkpoint(eager=True)
    reach = vertices.join(_per_ring(frames.select("__ring", "mx", "my", "mz"), frames), "__ring").groupBy("__ring").agg(
        F.coalesce(F.min(_dot("", "m")), F.lit(-1.0)).alias("reach"))
    return frames.join(reach, "__ring").checkpoint(eager=True)


def _projected(df: DataFrame) -> DataFrame:
    """Add ``u, v``: where ``x, y, z`` appears in the plane of the ring's frame in the same row."""
    depth = _dot("", "m")
    return df.withColumn("u", _dot("", "e") / depth).withColumn("v", _dot("", "n") / depth)


def ring_candidates(located: DataFrame, frames: DataFrame) -> DataFrame:
    """(lon, lat, x, y, z, ring frame) for the points in the cubes around each ring.

    A ring is listed in the 27 cubes around its middle, at the finest level where
    they hold all of it, and a point in its own cube at every level in use.
    """
    chord = F.sqrt(F.greatest(2.0 - 2.0 * F.col("reach"), F.lit(1e-18)))
    level = F.least(F.greatest(F.floor(F.log2(2.0 / chord) / 2), F.lit(0)), F.lit(MAX_LEVEL)).cast("int")
    near = F.array(*[F.struct(*[F.lit(d).alias(f"d{c}") for c, d in zip("xyz", (i, j, k), strict=True)])
                     for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])

    def cube(prefix: str, shift: str | None) -> list[Column]:
        size = 2.0 / F.pow(F.lit(4.0), F.col("level"))
        return [(F.floor(F.col(f"{prefix}{c}") / size) + (F.col(f"{shift}{c}") if shift else 0)).alias(f"c{c}") for c in "xyz"]

    listed = frames.withColumn("level", level)
    levels = [row.level for row in listed.select("level").distinct().collect()]
    listed = listed.select("*", F.inline(near)).select(*frames.drop("x", "y", "z").columns, "level", *cube("m", "d"))
    placed = located.withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>"))).select("*", *cube("", None))
    return placed.join(_per_ring(listed, frames), ["level", "cx", "cy", "cz"]).where(_dot("", "m") >= F.col("reach") - 1e-9).drop("level", "cx", "cy", "cz")


def _inside_in_plane(located: DataFrame, vertices: DataFrame, frames: DataFrame) -> DataFrame:
    """(lon, lat, __ring) for the points inside rings of limited reach, by a grid per ring."""
    corner = _projected(vertices.join(_per_ring(frames.drop("x", "y", "z", "first", "last", "n_edges", "reach"), frames), "__ring")).select("__ring", "pos", "u", "v")
    ends = corner.select("__ring", (F.col("pos") - 1).alias("pos"), F.col("u").alias("u2"), F.col("v").alias("v2"))
    closing = corner.withColumnRenamed("pos", "first").join(frames.select("__ring", "first", "last"), ["__ring", "first"])
    ends = ends.unionByName(closing.select("__ring", F.col("last").alias("pos"), F.col("u").alias("u2"), F.col("v").alias("v2")))
    edges = corner.join(ends, ["__ring", "pos"]).select("__ring", F.col("u").alias("u1"), F.col("v").alias("v1"), "u2", "v2")
    # Few bytes of edges make very many rows below, so they are dealt over all tasks.
    edges = edges.repartition(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))).checkpoint(eager=True)

    # A margin keeps the grid's lines off the outermost vertices.
    boxes = edges.groupBy("__ring").agg(
        F.min("u1").alias("u0"), F.min("v1").alias("v0"), (F.max("u1") - F.min("u1")).alias("du"), (F.max("v1") - F.min("v1")).alias("dv"))
    boxes = boxes.select("__ring", *[(F.col(f"{c}0") - F.col(f"d{c}") * 0.0137 - 1e-12).alias(f"{c}0") for c in "uv"],
                         *[(F.col(f"d{c}") * 1.0291 + 3e-12).alias(f"d{c}") for c in "uv"])
    within = (F.col("u") > F.col("u0")) & (F.col("u") < F.col("u0") + F.col("du")) & (F.col("v") > F.col("v0")) & (F.col("v") < F.col("v0") + F.col("dv"))
    met = _projected(ring_candidates(located, frames)).select("__ring", "lon", "lat", "u", "v", "n_edges").join(_per_ring(boxes, frames), "__ring").where(within).checkpoint(eager=True)
    sides = F.least(F.max("n_edges"), F.ceil(CELLS_PER_ROOT * F.sqrt(F.count(F.lit(1)))))
    grids = met.groupBy("__ring", "u0", "v0", "du", "dv").agg(sides.alias("cells")).select(
        "__ring", "u0", "v0", "cells", (F.col("du") / F.col("cells")).alias("w"), (F.col("dv") / F.col("cells")).alias("h"))
    grids = _per_ring(grids, frames)

    def cell(value: Column, start: str, size: str) -> Column:
        return F.least(F.greatest(F.floor((value - F.col(start)) / F.col(size)), F.lit(0)), F.col("cells") - 1)

    def height(at: Column) -> Column:
        """Where the edge of the same row stands at ``u = at``."""
        share = F.try_divide(at - F.col("u1"), F.col("u2") - F.col("u1"))
        return F.col("v1") + (F.col("v2") - F.col("v1")) * F.least(F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))

    placed = met.select("__ring", "lon", "lat", "u", "v").join(grids, "__ring").select(
        "__ring", "lon", "lat", "u", "v", cell(F.col("u"), "u0", "w").alias("column"), cell(F.col("v"), "v0", "h").alias("row"))
    columns = edges.join(grids, "__ring").withColumn("column", F.explode(F.sequence(
        cell(F.least("u1", "u2"), "u0", "w"), cell(F.greatest("u1", "u2"), "u0", "w"))))
    left = F.col("u0") + F.col("column") * F.col("w")

    # Edges over a column's left border, by the row in which they pass it.
    passed = columns.where((F.col("u1") > left) != (F.col("u2") > left)).groupBy(
        "__ring", "column", cell(height(left), "v0", "h").alias("row")).agg(F.count(F.lit(1)).alias("n"))
    asked = placed.select("__ring", "column", "row").distinct().withColumn("n", F.lit(None).cast("long"))
    above = Window.partitionBy("__ring", "column").orderBy(F.desc("row")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    corners = passed.unionByName(asked).withColumn("over", F.coalesce(F.sum("n").over(above), F.lit(0))).where("n is null").drop("n")

    # An edge is listed in the cells that it may touch; a little too many do no harm.
    at_left, at_right, hair = height(left), height(left + F.col("w")), F.col("h") * 1e-6
    touched = columns.withColumn("row", F.explode(F.sequence(
        cell(F.least(at_left, at_right) - hair, "v0", "h"), cell(F.greatest(at_left, at_right) + hair, "v0", "h")))).select(
        "__ring", "column", "row", "u1", "v1", "u2", "v2", left.alias("left"), (F.col("v0") + F.col("row") * F.col("h")).alias("low"))
    upright = ((F.col("u1") > F.col("u")) != (F.col("u2") > F.col("u"))) & height(F.col("u")).between(F.col("low"), F.col("v"))
    share = (F.col("low") - F.col("v1")) / F.nullif(F.col("v2") - F.col("v1"), F.lit(0.0))
    level = ((F.col("v1") > F.col("low")) != (F.col("v2") > F.col("low"))) & (
        F.col("u1") + (F.col("u2") - F.col("u1")) * share).between(F.col("left"), F.col("u"))
    # The way to the corner leads down to the cell's lower border and then left.
    crossed = F.when(F.coalesce(upright, F.lit(False)), 1).otherwise(0) + F.when(F.coalesce(level, F.lit(False)), 1).otherwise(0)
    on_the_way = placed.join(touched, ["__ring", "column", "row"]).groupBy("__ring", "lon", "lat").agg(F.sum(crossed).alias("met"))
    return placed.join(corners, ["__ring", "column", "row"]).join(on_the_way, ["__ring", "lon", "lat"], "left").where(
        (F.col("over") + F.coalesce("met", F.lit(0))) % 2 == 1).select("lon", "lat", "__ring")


def _inside_on_sphere(located: DataFrame, vertices: DataFrame, frames: DataFrame, edges_per_strip: float) -> DataFrame:
    """(lon, lat, __ring) for the points inside rings of any reach, by strips of longitude."""
    edges = ring_edges(vertices, frames.select("__ring", "first", "last")).checkpoint(eager=True)
    far_lon = F.degrees(F.atan2(-F.col("y"), -F.col("x")))
    far_lat = F.degrees(F.atan2(-F.col("z"), F.hypot("x", "y")))
    poles = edges.join(frames.select("__ring", far_lon.alias("lon"), far_lat.alias("lat")), "__ring").groupBy("__ring").agg(
        F.sum(_meets(F.col("lon"), F.col("lat"))).alias("from_pole"))
    strips = strip_edges(edges, edges_per_strip).checkpoint(eager=True)
    levels = [row.level for row in strips.select("level").distinct().collect()]
    placed = located.select("lon", "lat", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")).alias("level"))
    placed = placed.withColumn("strip", F.pmod(_strip(F.col("lon"), F.col("level")), F.pow(F.lit(4.0), F.col("level")).cast("long")))
    met = placed.join(strips, ["level", "strip"]).groupBy("lon", "lat", "__ring").agg(
        F.sum(_meets(F.col("lon"), F.col("lat"))).alias("to_pole"))
    return met.join(poles, "__ring").where((F.col("to_pole") + F.col("from_pole")) % 2 == 1).select("lon", "lat", "__ring")


def points_in_ordered_rings(points: DataFrame, ring_points: DataFrame, ring_key: tuple[str, ...] = (),
                            order_col: str = "seq", edges_per_strip: float = 1.0, max_reach: float = MAX_REACH) -> DataFrame:
    """Pairs of a point (columns of ``points``, with ``lon, lat``) and a ring
    (``ring_key`` columns) such that the point lies inside the ring, where
    each ``ring_key`` group of ``ring_points`` (``lon, lat, order_col``) is a
    ring through its points in ``order_col`` order, closed on the first.

    Groups with fewer than three distinct points make no ring, and points with
    a longitude or latitude out of range lie in none.
    """
    ensure_checkpoint_dir(points.sparkSession)
    vertices = ring_vertices(ring_points, ring_key, order_col)
    frames = ring_frames(vertices)
    located = points.select("lon", "lat").where(in_range(F.col("lon"), F.col("lat"))).distinct()
    x, y, z = unit_vector(F.col("lon"), F.col("lat"))
    located = located.select("lon", "lat", x.alias("x"), y.alias("y"), z.alias("z"))
    narrow = F.col("reach") >= math.cos(math.radians(max_reach))
    inside = _inside_in_plane(located, vertices, frames.where(narrow))
    wide = frames.where(~narrow)
    if wide.take(1):
        inside = inside.unionByName(_inside_on_sphere(located, vertices.join(wide.select("__ring"), "__ring", "left_semi"), wide, edges_per_strip))
    if ring_key:
        keys = ring_points.select(_ring_id(ring_key).alias("__ring"), *ring_key).dropDuplicates(["__ring"])
        keyed = inside.join(keys, "__ring").select("lon", "lat", *ring_key)
    else:
        keyed = inside.select("lon", "lat")
    return points.join(keyed, ["lon", "lat"]).select(*points.columns, *ring_key)


def points_in_rings(points: DataFrame, rings: DataFrame, ring_key: tuple[str, ...] = (),
                    edges_per_strip: float = 1.0, max_reach: float = MAX_REACH) -> DataFrame:
    """:func:`points_in_ordered_rings` for rings given as rows with a closed
    ``ring`` array of ``[lon, lat]`` (as :func:`build_rings` makes them).

    Without ``ring_key`` each distinct ring is told apart by its own text.
    """
    keys = ring_key or ("__ring_text",)
    if not ring_key:
        rings = rings.withColumn("__ring_text", F.to_json("ring"))
    open_ring = F.slice("ring", 1, F.size("ring") - 1)
    vertices = rings.select(*keys, F.posexplode(open_ring).alias("__vpos", "__v")).select(
        *keys, "__vpos", F.col("__v")[0].alias("lon"), F.col("__v")[1].alias("lat"))
    inside = points_in_ordered_rings(points, vertices, tuple(keys), "__vpos", edges_per_strip, max_reach)
    return inside.select(*points.columns, *ring_key)
