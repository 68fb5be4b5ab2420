"""Column expressions for points on the sphere.

Distances are haversine great-circle distances on a sphere of radius
6,378,100 m. Neighbour searches work on 3-D unit vectors instead of
longitude and latitude, which removes special cases at the poles and the
antimeridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_378_100.0

# A decimal number as written in the county's "lat, lon" text.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def point_lon_lat(point: Column) -> tuple[Column, Column]:
    """(lon, lat) of a GeoJSON-style point; NULL unless it holds exactly two
    non-NULL coordinates."""
    coords = point["coordinates"]
    ok = point.isNotNull() & coords.isNotNull() & (F.size(coords) == 2)
    lon = F.when(ok, F.get(coords, 0))
    lat = F.when(ok, F.get(coords, 1))
    both = lon.isNotNull() & lat.isNotNull()
    return F.when(both, lon), F.when(both, lat)


def in_range(lon: Column, lat: Column) -> Column:
    """Both coordinates present and within [-180, 180] x [-90, 90]."""
    return F.coalesce(lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0), F.lit(False))


def location_status(lon: Column, lat: Column) -> Column:
    """'valid', 'out_of_range' or 'missing', as a spherical index would classify the point."""
    return (F.when(lon.isNull() | lat.isNull(), F.lit("missing"))
             .when(in_range(lon, lat), F.lit("valid"))
             .otherwise(F.lit("out_of_range")))


def unit_vector(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a point on the unit sphere."""
    phi, lam = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def chord_for_distance(distance_m: float) -> float:
    """Straight-line distance between unit-sphere points ``distance_m`` apart."""
    return 2.0 * math.sin(min(distance_m / EARTH_RADIUS_M, math.pi) / 2.0)


def unquote(text: Column) -> Column:
    """CSV unquoting: a value wrapped in double quotes loses them and each
    doubled quote inside becomes one; other values stay as they are."""
    quoted = text.startswith('"') & text.endswith('"') & (F.length(text) >= 2)
    inner = text.substr(F.lit(2), F.length(text) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(text)


INTEGER = r"^[+-]?[0-9]+$"


def parse_decimal(text: Column) -> Column:
    """Text trimmed of spaces and read as a decimal number; empty or
    non-numeric text (``N/A``) gives NULL."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL), t.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Text trimmed of spaces and read as a 64-bit integer, else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER), t.try_cast("bigint"))


def lat_lon_text(text: Column) -> tuple[Column, Column]:
    """(lon, lat) from ``"lat, lon"`` text; NULL unless it splits at ``", "``
    into exactly two decimal numbers."""
    parts = F.split(text, ", ", -1)
    ok = (F.coalesce(F.size(parts), F.lit(0)) == 2) \
        & F.get(parts, 0).rlike(DECIMAL) & F.get(parts, 1).rlike(DECIMAL)
    ok = F.coalesce(ok, F.lit(False))
    lat = F.when(ok, F.get(parts, 0).cast("double"))
    lon = F.when(ok, F.get(parts, 1).cast("double"))
    return lon, lat
