"""Jobs over the geographic tables: world cities, meteorites, county sites and
foreclosures."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.geo import in_range
from lodestar.operators.clusters import density_clusters
from lodestar.operators.nearest import knn_join, nearest_to_point, within_distance
from lodestar.operators.outline import outer_corners
from lodestar.operators.polygon import build_rings, points_in_ordered_rings, ring_sizes
from lodestar.session import job_dir
from lodestar.sources import places as pl
from lodestar.sources.tables import read_table


# ---------------------------------------------------------------- cities and meteorites

def cities(spark: SparkSession, base_dir: str) -> DataFrame:
    return pl.ingest_cities(read_table(spark, base_dir, "worldcities"))


def fallen_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """(rid, name, mass, lon, lat) of meteorites fallen since 1950 with a valid location."""
    fallen = pl.fallen_since(read_table(spark, base_dir, "meteorites"))
    return pl.meteorite_points(fallen).withColumnRenamed("id", "rid")


def worldcities_ingest_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed city table, one row per city, written as a table and read back."""
    out_dir = out_dir or job_dir(spark, "worldcities")
    path = os.path.join(out_dir, "cities")
    cities(spark, base_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("city_id", "city", "city_ascii", "lat", "lng", "country", "population")


def meteorites_fell_since_job(spark: SparkSession, base_dir: str, since: str = pl.FALLEN_SINCE) -> DataFrame:
    """Observed falls since a date, by text comparison of the year field."""
    return pl.fallen_since(read_table(spark, base_dir, "meteorites"), since)


def meteorites_geo_validate_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Location status of every meteorite; rows that are not valid are written aside."""
    out_dir = out_dir or job_dir(spark, "meteorites_geo_validate")
    checked = pl.meteorite_locations(read_table(spark, base_dir, "meteorites"))
    checked.where(F.col("status") != "valid").write.mode("errorifexists").parquet(
        os.path.join(out_dir, "quarantine"))
    return checked.select("id", "lon", "lat", "status")


def geo_cell_layout_job(spark: SparkSession, base_dir: str, cell_deg: float = 1.0,
                        out_dir: str | None = None) -> DataFrame:
    """Meteorites with grid cells, stored clustered by cell so regional reads skip files.

    Range partitioning on (cell_x, cell_y, id) keeps each file to a compact
    run of cells, and the id in the key splits a crowded cell over several
    files instead of one.
    """
    out_dir = out_dir or job_dir(spark, "geo_cell_layout")
    loc = pl.meteorite_locations(read_table(spark, base_dir, "meteorites"))
    valid = F.col("status") == "valid"
    laid = loc.select(
        "id",
        F.when(valid, F.col("lon")).alias("lon"),
        F.when(valid, F.col("lat")).alias("lat"),
        F.when(valid, F.floor(F.col("lon") / cell_deg)).cast("long").alias("cell_x"),
        F.when(valid, F.floor(F.col("lat") / cell_deg)).cast("long").alias("cell_y"),
    )
    path = os.path.join(out_dir, "meteorites_by_cell")
    (laid.repartitionByRange("cell_x", "cell_y", "id")
         .sortWithinPartitions("cell_x", "cell_y", "id")
         .write.mode("errorifexists").parquet(path))
    return spark.read.parquet(path)


def geo_near_point_job(spark: SparkSession, base_dir: str, lon: float = -73.97, lat: float = 40.78,
                       k: int = 10) -> DataFrame:
    """The k meteorites nearest to one point."""
    pts = pl.meteorite_points(read_table(spark, base_dir, "meteorites"))
    return nearest_to_point(pts, lon, lat, k).select("rank", "id", "name", "lon", "lat", "distance_m")


def nearest_fallen_meteorite_per_city_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every city, the nearest meteorite fallen since 1950 (NULL if none)."""
    all_cities = cities(spark, base_dir)
    right = fallen_points(spark, base_dir)
    found = knn_join(pl.city_points(all_cities), "city_id", right.select("rid", "lon", "lat"), k=1)
    named = found.join(right.select("rid", F.col("name").alias("meteorite_name")), "rid")
    return all_cities.join(named, "city_id", "left").select(
        "city_id", "city", "lat", "lng", F.col("rid").alias("meteorite_id"), "meteorite_name", "distance_m")


def nearest_city_per_meteorite_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every fallen meteorite with a valid location, the nearest city (NULL if none)."""
    all_cities = cities(spark, base_dir)
    right = pl.city_points(all_cities).select(F.col("city_id").alias("rid"), "lon", "lat")
    left = fallen_points(spark, base_dir).select(F.col("rid").alias("meteorite_id"), "lon", "lat")
    found = knn_join(left, "meteorite_id", right, k=1)
    return left.join(found.hint("merge"), "meteorite_id", "left").join(
        all_cities.select(F.col("city_id").alias("rid"), "city").hint("merge"), "rid", "left").select(
        "meteorite_id", F.col("rid").alias("city_id"), "city", "distance_m")


def nearest_meteorites_k_per_city_job(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """For every city in range, its k nearest fallen meteorites."""
    left = pl.city_points(cities(spark, base_dir)).select("city_id", "lon", "lat")
    found = knn_join(left, "city_id", fallen_points(spark, base_dir).select("rid", "lon", "lat"), k=k)
    return found.select("city_id", "rank", F.col("rid").alias("meteorite_id"), "distance_m")


def meteorites_within_radius_of_city_job(spark: SparkSession, base_dir: str,
                                         radius_m: float = 100_000.0) -> DataFrame:
    """Every (city, fallen meteorite) pair within ``radius_m``."""
    left = pl.city_points(cities(spark, base_dir)).select("city_id", "lon", "lat")
    pairs = within_distance(left, "city_id", fallen_points(spark, base_dir).select("rid", "lon", "lat"), radius_m)
    return pairs.select("city_id", F.col("rid").alias("meteorite_id"), "distance_m")


def meteorites_count_within_radius_per_city_job(spark: SparkSession, base_dir: str,
                                                radius_m: float = 100_000.0) -> DataFrame:
    """Per city with a valid location: how many fallen meteorites lie within
    ``radius_m`` and their total known mass in grams (0 when none).

    The pairs are reduced per city as they are produced (a partial
    aggregate in each task), so a city surrounded by very many meteorites
    sends one row per task, and no pair is stored.
    """
    left = pl.city_points(cities(spark, base_dir)).select("city_id", "city", "lon", "lat")
    right = fallen_points(spark, base_dir).select("rid", "mass", "lon", "lat")
    pairs = within_distance(left.select("city_id", "lon", "lat"), "city_id", right, radius_m, carried=("mass",))
    per_city = pairs.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("n_meteorites"), F.sum("mass").alias("total_mass"))
    return left.join(per_city, "city_id", "left").select(
        "city_id", "city",
        F.coalesce(F.col("n_meteorites"), F.lit(0)).cast("long").alias("n_meteorites"),
        F.coalesce(F.col("total_mass"), F.lit(0.0)).alias("total_mass"))


# ---------------------------------------------------------------- county sites and foreclosures

def large_sites(spark: SparkSession, base_dir: str, min_seats: int = 100) -> DataFrame:
    return pl.large_food_sites(read_table(spark, base_dir, "restaurants_durham"), min_seats)


def large_food_sites_job(spark: SparkSession, base_dir: str, min_seats: int = 100) -> DataFrame:
    """Food-service sites with at least ``min_seats`` seats."""
    return large_sites(spark, base_dir, min_seats).select(
        "seq", "Premise_Name", "Rpt_Area_Desc", "Seats", "geolocation", "Premise_Zip")


def site_points_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Large sites with a usable ``"lat, lon"`` location, as points."""
    return pl.site_points(large_sites(spark, base_dir)).select("seq", "lon", "lat")


def boundary_ring_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One closed ring through the large sites in record order."""
    return build_rings(pl.site_points(large_sites(spark, base_dir))).select("ring", "n_points")


def _foreclosures(spark: SparkSession, base_dir: str) -> DataFrame:
    return pl.foreclosure_points(read_table(spark, base_dir, "durham_foreclosures"))


def points_in_polygon_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Foreclosures inside the ring through the large sites."""
    sites = pl.site_points(large_sites(spark, base_dir))
    return points_in_ordered_rings(_foreclosures(spark, base_dir), sites, (), "seq").select("id", "lon", "lat")


def foreclosures_in_site_ring_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Foreclosures inside the ring, and all foreclosures, in one aggregate over
    the union of both row sets (no join needed)."""
    inside = points_in_polygon_job(spark, base_dir).select(F.lit(1).alias("i"), F.lit(0).alias("t"))
    every = read_table(spark, base_dir, "durham_foreclosures").select(F.lit(0).alias("i"), F.lit(1).alias("t"))
    both = inside.unionByName(every).agg(F.sum("i").alias("n_inside"), F.sum("t").alias("n_total"))
    return both.select(
        F.coalesce(F.col("n_inside"), F.lit(0)).cast("long").alias("n_inside"),
        F.coalesce(F.col("n_total"), F.lit(0)).cast("long").alias("n_total"))


def site_rings_by_zip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ring per zip code and the foreclosures inside each."""
    sites = pl.site_points(large_sites(spark, base_dir))
    rings = ring_sizes(sites, ("Premise_Zip",))
    inside = points_in_ordered_rings(_foreclosures(spark, base_dir), sites, ("Premise_Zip",), "seq")
    counts = inside.groupBy(F.col("Premise_Zip").alias("zip")).agg(F.count(F.lit(1)).alias("n_inside"))
    # Null-safe, so sites without a zip code keep their own ring and count.
    joined = rings.join(counts, rings["Premise_Zip"].eqNullSafe(counts["zip"]), "left")
    return joined.select(
        "Premise_Zip", "n_points", F.coalesce(F.col("n_inside"), F.lit(0)).cast("long").alias("n_inside"))



def nearest_site_per_foreclosure_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every foreclosure with a valid point, the nearest food-service site
    (ties by site ``seq``; NULL when there is no site)."""
    filings = pl.foreclosure_points(read_table(spark, base_dir, "durham_foreclosures"))
    filings = filings.where(in_range(F.col("lon"), F.col("lat")))
    sites = pl.site_points(pl.food_sites(read_table(spark, base_dir, "restaurants_durham")))
    sites = sites.where(in_range(F.col("lon"), F.col("lat")))
    found = knn_join(filings, "id", sites.select(F.col("seq").alias("rid"), "lon", "lat"), k=1)
    names = read_table(spark, base_dir, "restaurants_durham").select(F.col("seq").alias("rid"), "Premise_Name")
    return filings.select("id").join(found, "id", "left").join(names, "rid", "left").select(
        "id", F.col("rid").alias("site_seq"), "Premise_Name", "distance_m")


def foreclosure_clusters_job(spark: SparkSession, base_dir: str, radius_m: float = 300.0, min_points: int = 3) -> DataFrame:
    """Where foreclosures crowd together: each one's cluster, NULL for those that stand alone or have no usable point."""
    filings = read_table(spark, base_dir, "durham_foreclosures")
    points = pl.foreclosure_points(filings).where(in_range(F.col("lon"), F.col("lat")))
    found = density_clusters(points, radius_m, min_points)
    return filings.select("id").join(found, "id", "left").select("id", F.coalesce("is_core", F.lit(False)).alias("is_core"), "cluster_id")


def foreclosures_in_outer_boundary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outer boundary of the large sites, and how many foreclosures lie inside it."""
    valid = in_range(F.col("lon"), F.col("lat"))
    sites = pl.site_points(large_sites(spark, base_dir)).where(valid)
    path = os.path.join(job_dir(spark, "outer_boundary"), "corners")
    outer_corners(sites).write.mode("errorifexists").parquet(path)
    corners = spark.read.schema("pos long, lon double, lat double").parquet(path)
    inside = points_in_ordered_rings(_foreclosures(spark, base_dir).where(valid), corners, (), "pos")
    every = read_table(spark, base_dir, "durham_foreclosures")
    # All parts are united and summed up in one aggregate, so no join is needed.
    parts = [df.select(F.lit(kind).alias("kind"), F.lit(None).cast("struct<pos:bigint,lon:double,lat:double>").alias("corner"))
             for kind, df in (("site", sites), ("inside", inside), ("every", every))]
    united = corners.select(F.lit("corner").alias("kind"), F.struct("pos", "lon", "lat").alias("corner"))
    for part in parts:
        united = united.unionByName(part)
    summed = united.agg(
        F.array_sort(F.collect_list("corner")).alias("corners"),
        *[F.count_if(F.col("kind") == kind).alias(name) for kind, name in (("site", "n_sites"), ("inside", "n_inside"), ("every", "n_total"))])
    ring = F.transform("corners", lambda c: F.array(c["lon"], c["lat"]))
    return summed.select(
        F.when(F.size("corners") >= 3, F.concat(ring, F.slice(ring, 1, 1))).alias("boundary"), "n_sites", "n_inside", "n_total")
