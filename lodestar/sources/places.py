"""Typed views of the geographic tables: cities, meteorites and county sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.geo import (in_range, lat_lon_text, location_status, parse_decimal,
                                    parse_integer, point_lon_lat, unquote)

FALLEN_SINCE = "1950-01-01T00:00:00.000"


def ingest_cities(raw: DataFrame) -> DataFrame:
    """Quoted CSV city rows as a typed table, one row per ``city_id``.

    Text fields are unquoted but not trimmed; coordinates and population are
    unquoted, trimmed and parsed, NULL where empty or not a number. Repeated
    rows are identical, so keeping any one per ``city_id`` is exact.
    """
    typed = raw.select(
        "city_id",
        unquote(F.col("city")).alias("city"),
        unquote(F.col("city_ascii")).alias("city_ascii"),
        parse_decimal(unquote(F.col("lat"))).alias("lat"),
        parse_decimal(unquote(F.col("lng"))).alias("lng"),
        unquote(F.col("country")).alias("country"),
        parse_integer(unquote(F.col("population"))).alias("population"),
    )
    return typed.dropDuplicates(["city_id"])


def city_points(cities: DataFrame) -> DataFrame:
    """(city_id, city, lon, lat) of cities whose coordinates are both in range."""
    return cities.where(in_range(F.col("lng"), F.col("lat"))).select(
        "city_id", "city", F.col("lng").alias("lon"), "lat")


def meteorite_locations(meteorites: DataFrame) -> DataFrame:
    """(id, lon, lat, status) for every meteorite; lon and lat only when the
    location holds exactly two non-NULL coordinates."""
    lon, lat = point_lon_lat(F.col("geolocation"))
    return meteorites.select("id", lon.alias("lon"), lat.alias("lat")).withColumn(
        "status", location_status(F.col("lon"), F.col("lat")))


def fallen_since(meteorites: DataFrame, since: str = FALLEN_SINCE) -> DataFrame:
    """Observed falls (``fall`` exactly 'Fell') with ``year >= since`` as text."""
    return meteorites.where((F.col("fall") == "Fell") & (F.col("year") >= since))


def meteorite_points(meteorites: DataFrame) -> DataFrame:
    """(id, name, mass, lon, lat) of meteorites with a valid location."""
    lon, lat = point_lon_lat(F.col("geolocation"))
    located = meteorites.select("id", "name", "mass", lon.alias("lon"), lat.alias("lat"))
    return located.where(in_range(F.col("lon"), F.col("lat")))


def large_food_sites(sites: DataFrame, min_seats: int = 100) -> DataFrame:
    """Sites whose area is exactly 'Food Service' with at least ``min_seats`` seats."""
    return sites.where((F.col("Rpt_Area_Desc") == "Food Service") & (F.col("Seats") >= min_seats))


def food_sites(sites: DataFrame) -> DataFrame:
    """Sites whose area is exactly 'Food Service', whatever their seats."""
    return sites.where(F.col("Rpt_Area_Desc") == "Food Service")


def site_points(sites: DataFrame) -> DataFrame:
    """(seq, Premise_Zip, lon, lat) of sites whose ``"lat, lon"`` text parses."""
    lon, lat = lat_lon_text(F.col("geolocation"))
    return sites.select("seq", "Premise_Zip", lon.alias("lon"), lat.alias("lat")).where(F.col("lon").isNotNull())


def foreclosure_points(foreclosures: DataFrame) -> DataFrame:
    """(id, lon, lat) of foreclosures with a point of two non-NULL coordinates."""
    lon, lat = point_lon_lat(F.col("geometry"))
    return foreclosures.select("id", lon.alias("lon"), lat.alias("lat")).where(F.col("lon").isNotNull())
