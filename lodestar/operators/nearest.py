"""Exact nearest-neighbour and within-distance joins on the sphere.

Catalyst has no spatial join, so both are composed from equi-joins on grid
cells of 3-D unit vectors:

* Every point on the unit sphere falls in a cube cell ``floor(v / h)``.
  All points within straight-line (chord) distance ``h`` of a point lie in
  the 27 cells around its own, so joining each left point's 27 neighbour
  cells to the right side's cells finds every right point within ``h``.
* For the k nearest, cells come in levels, ``h = 2 * 4**-level``, from a few
  cells that hold the whole sphere down to about a centimetre, with the number of right
  points in each. A location starts from the 27 cells around it at a level
  where they are certain to hold its ``k`` nearest points, and then searches
  best first: cells that lie further away than ``k`` points surely do are
  ruled out, and those that are left and still hold many points are
  replaced by their parts. Points are read only once few are left, so a
  location outside a dense area meets its rim and not all of it.
* Identical locations are searched once: the left side is reduced to its
  distinct locations and the right side to the ``k`` smallest ids per
  location, so a location repeated by a third of all rows costs one search.
* Both sides of every join grow with the points, so rows are merged (the
  ``merge`` hint) and none of these tables is collected for a broadcast,
  however small Spark takes it to be.
* Each round's rows are checkpointed to the shared folder, which cuts the
  lineage and survives lost executors.

Candidates are ranked by haversine distance, ties by id, exactly as the
answer is defined; the chord only decides which cells to look at.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.geo import chord_for_distance, haversine_m, unit_vector
from lodestar.session import ensure_checkpoint_dir

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _with_vector(df: DataFrame) -> DataFrame:
    x, y, z = unit_vector(F.col("lon"), F.col("lat"))
    return df.withColumn("x", x).withColumn("y", y).withColumn("z", z)


def _cells(df: DataFrame, h: float, prefix: str) -> DataFrame:
    return (df.withColumn(f"{prefix}cx", F.floor(F.col(f"{prefix}x") / h))
              .withColumn(f"{prefix}cy", F.floor(F.col(f"{prefix}y") / h))
              .withColumn(f"{prefix}cz", F.floor(F.col(f"{prefix}z") / h)))


def _neighbour_cells(df: DataFrame, h: float) -> DataFrame:
    """One row per left point and each of the 27 cells around its own."""
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz"))
                        for a, b, c in _OFFSETS])
    celled = _cells(df, h, "")
    return celled.select("*", F.inline(offsets)).select(
        *df.columns,
        (F.col("cx") + F.col("dx")).alias("ncx"),
        (F.col("cy") + F.col("dy")).alias("ncy"),
        (F.col("cz") + F.col("dz")).alias("ncz"),
    )


LEVELS = 16  # cell edge 2 * 4**-level for level 0..15: the whole sphere down to about 1e-9 chord


def _level_size(level: Column) -> Column:
    return F.lit(2.0) / F.pow(F.lit(4.0), level.cast("double"))


def _level_cells(df: DataFrame, prefix: str, levels: Iterable[int] = range(LEVELS)) -> DataFrame:
    """``df`` once per level, with ``level`` and its cell at that level."""
    every = df.select("*", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")).alias("level"))
    h = _level_size(F.col("level"))
    return every.select(
        "*",
        F.floor(F.col(f"{prefix}x") / h).alias(f"{prefix}cx"),
        F.floor(F.col(f"{prefix}y") / h).alias(f"{prefix}cy"),
        F.floor(F.col(f"{prefix}z") / h).alias(f"{prefix}cz"),
    )


def _prepare_right(right: DataFrame, k: int) -> DataFrame:
    """Right points as (rid, rlon, rlat, rx, ry, rz), at most k per location."""
    w = Window.partitionBy("lon", "lat").orderBy("rid")
    kept = right.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= k).drop("__r")
    return _with_vector(kept).select(
        "rid", F.col("lon").alias("rlon"), F.col("lat").alias("rlat"),
        F.col("x").alias("rx"), F.col("y").alias("ry"), F.col("z").alias("rz"))


NEIGHBOURHOOD_LEVELS = 5  # levels 0..4 (cells of about 50 km and up): a fixed number of cells, whatever the data


def _neighbour_offsets() -> Column:
    return F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz"))
                     for a, b, c in _OFFSETS])


def _start_levels(locations: DataFrame, cell_counts: DataFrame, k: int) -> DataFrame:
    """(lon, lat, x, y, z, level): the finest level at which the location's
    own cell holds at least ``k`` right points, or (on the coarse levels) its
    27-cell neighbourhood does; 0, the whole sphere, if neither ever does.

    Either way ``k`` right points lie within ``2 sqrt(3) h < 4 h`` of the
    location, so the next coarser level settles it. The neighbourhood sums
    let a location in an empty region start near its nearest neighbours
    instead of searching the whole sphere; they are kept to the coarse
    levels, whose number of cells is bounded whatever the data.
    """
    own = _level_cells(locations, "").select(
        "lon", "lat", "level", F.col("cx").alias("rcx"), F.col("cy").alias("rcy"), F.col("cz").alias("rcz"))
    by_cell = cell_counts.where(F.col("n") >= k).select("level", "rcx", "rcy", "rcz")
    spread = cell_counts.where(F.col("level") < NEIGHBOURHOOD_LEVELS).select(
        "level", "rcx", "rcy", "rcz", "n", F.inline(_neighbour_offsets()))
    by_area = (spread.groupBy("level", (F.col("rcx") + F.col("dx")).alias("rcx"),
                              (F.col("rcy") + F.col("dy")).alias("rcy"), (F.col("rcz") + F.col("dz")).alias("rcz"))
               .agg(F.sum("n").alias("n")).where(F.col("n") >= k).select("level", "rcx", "rcy", "rcz"))
    full = by_cell.unionByName(by_area).distinct()
    best = own.join(full.hint("merge"), ["level", "rcx", "rcy", "rcz"]).groupBy("lon", "lat").agg(F.max("level").alias("start"))
    return locations.join(best.hint("merge"), ["lon", "lat"], "left").select(
        "lon", "lat", "x", "y", "z", F.coalesce(F.col("start"), F.lit(0)).alias("level"))


def _rule_out(frontier: DataFrame, k: int) -> DataFrame:
    """The cells of each location that may hold one of its ``k`` nearest points."""
    h = _level_size(F.col("level"))
    near, far = [], []
    for c in "xyz":
        low, high = F.col(f"rc{c}") * h, (F.col(f"rc{c}") + 1) * h
        near.append(F.greatest(low - F.col(c), F.col(c) - high, F.lit(0.0)))
        far.append(F.greatest(F.abs(F.col(c) - low), F.abs(F.col(c) - high)))
    bounded = frontier.select("*", sum(d * d for d in near).alias("__near"), sum(d * d for d in far).alias("__far"))
    by_far = Window.partitionBy("lon", "lat").orderBy("__far").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy("lon", "lat")
    reached = F.when(F.sum("n").over(by_far) >= k, F.col("__far"))
    return (bounded.withColumn("__reached", reached).withColumn("__limit", F.min("__reached").over(everything))
            .where(F.coalesce(F.col("__near") <= F.col("__limit") * (1 + 1e-9) + 1e-18, F.lit(True))).select(*frontier.columns))


def search_cells(locations: DataFrame, cell_counts: DataFrame, k: int) -> DataFrame:
    """(lon, lat, x, y, z, level, rcx, rcy, rcz, n): for every location, cells of any
    level that hold its ``k`` nearest right points, few points or one place each.

    ``cell_counts`` holds the number of right points per level and cell. The
    cells of a location shrink by a factor of four a round, so the number of
    rounds grows with the logarithm of the points in a dense area.
    """
    cell = ["level", "rcx", "rcy", "rcz"]
    start = _start_levels(locations, cell_counts, k).withColumn("level", F.greatest(F.col("level") - 1, F.lit(0)))
    h = _level_size(F.col("level"))
    around = start.select("*", F.inline(_neighbour_offsets())).select(
        "lon", "lat", "x", "y", "z", "level", *[(F.floor(F.col(c) / h) + F.col(f"d{c}")).alias(f"rc{c}") for c in "xyz"])
    frontier = _rule_out(around.join(cell_counts.hint("merge"), cell), k).checkpoint(eager=True)
    parts = cell_counts.select(
        (F.col("level") - 1).alias("level"), *[F.floor(F.col(c) / 4).alias(c) for c in cell[1:]],
        *[F.col(c).alias(f"part_{c}") for c in cell[1:]], F.col("n").alias("part_n"))
    full = (F.col("n") > 4 * k) & (F.col("level") < LEVELS - 1)
    while frontier.where(full).take(1):
        divided = frontier.where(full).drop("n").join(parts.hint("merge"), cell).select(
            "lon", "lat", "x", "y", "z", (F.col("level") + 1).alias("level"), *[F.col(f"part_{c}").alias(c) for c in [*cell[1:], "n"]])
        frontier = _rule_out(frontier.where(~full).unionByName(divided), k).checkpoint(eager=True)
    return frontier


def knn_locations(left_points: DataFrame, right_points: DataFrame, k: int = 1) -> DataFrame:
    """(lon, lat, rank, rid, distance_m): the ``k`` nearest right points of every
    distinct left location.

    ``left_points`` has columns ``lon, lat``; ``right_points`` has ``rid, lon,
    lat``. All coordinates must be valid. Locations with no right point at
    all give no rows.
    """
    ensure_checkpoint_dir(left_points.sparkSession)
    right = _prepare_right(right_points, k).checkpoint(eager=True)
    cell_counts = _level_cells(right, "r").groupBy("level", "rcx", "rcy", "rcz").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    cells = search_cells(_with_vector(left_points.select("lon", "lat").distinct()), cell_counts, k)
    levels = [row.level for row in cells.select("level").distinct().collect()]
    placed = _level_cells(right, "r", levels)
    distance = haversine_m(F.col("lon"), F.col("lat"), F.col("rlon"), F.col("rlat"))
    order = Window.partitionBy("lon", "lat").orderBy("distance_m", "rid")
    return (cells.join(placed.hint("merge"), ["level", "rcx", "rcy", "rcz"]).select("lon", "lat", "rid", distance.alias("distance_m"))
            .withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            .select("lon", "lat", "rank", "rid", "distance_m"))


def knn_join(left: DataFrame, left_id: str, right_points: DataFrame, k: int = 1) -> DataFrame:
    """(``left_id``, rank, rid, distance_m) for every row of ``left`` (columns
    ``left_id, lon, lat``, all valid), joined back from its location."""
    found = knn_locations(left.select("lon", "lat"), right_points, k)
    return left.select(left_id, "lon", "lat").join(found.hint("merge"), ["lon", "lat"]).select(
        left_id, "rank", "rid", "distance_m")


def within_distance(left: DataFrame, left_id: str, right_points: DataFrame, radius_m: float,
                    carried: tuple[str, ...] = ()) -> DataFrame:
    """(``left_id``, rid, distance_m) for every pair closer than ``radius_m``, and the
    right points' ``carried`` columns.

    One round of the cell join with ``h`` set to the radius's chord: every
    pair within the radius shares a neighbourhood, and the haversine filter
    removes the rest.
    """
    h = max(chord_for_distance(radius_m) * (1 + 1e-9), 1e-9)
    lft = _with_vector(left.select(left_id, "lon", "lat"))
    rgt = _with_vector(right_points).select(
        "rid", F.col("lon").alias("rlon"), F.col("lat").alias("rlat"),
        F.col("x").alias("rx"), F.col("y").alias("ry"), F.col("z").alias("rz"), *carried)
    probes = _neighbour_cells(lft, h)
    cells = _cells(rgt, h, "r")
    pairs = probes.join(cells, (probes.ncx == cells.rcx) & (probes.ncy == cells.rcy) & (probes.ncz == cells.rcz))
    dist = haversine_m(F.col("lon"), F.col("lat"), F.col("rlon"), F.col("rlat"))
    return pairs.select(left_id, "rid", dist.alias("distance_m"), *carried).where(F.col("distance_m") <= radius_m)


def nearest_to_point(points: DataFrame, lon: float, lat: float, k: int = 10) -> DataFrame:
    """The ``k`` points nearest to (lon, lat), ties by id, with their rank.

    ``orderBy`` + ``limit`` runs as a top-k: each task keeps k rows.
    """
    dist = haversine_m(F.lit(lon), F.lit(lat), F.col("lon"), F.col("lat"))
    top = points.withColumn("distance_m", dist).orderBy("distance_m", "id").limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy("distance_m", "id")).cast("int"))
