"""Spherical geometry: distances, search bounds and the Web Mercator projection."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.values import column, reused

EARTH_RADIUS_KM = 6371.0
MAX_MAP_LATITUDE = 85.0


@reused
def is_located(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Return true for valid coordinates. Feeds use (0, 0) and 999 as sentinels for unknown locations."""
    latitude = column(latitude)
    longitude = column(longitude)
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Bucket ``longitude`` and ``latitude`` into ``cell_x`` and ``cell_y`` indices on a regular grid."""
    axes = {"cell_x": "longitude", "cell_y": "latitude"}
    return [
        F.floor(F.col(source_col) * cells_per_degree).cast("int").alias(name)
        for name, source_col in axes.items()
    ]


@reused
def distance_km(
    lat_a: Column | str, lon_a: Column | str, lat_b: Column | str, lon_b: Column | str
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = F.sin(F.radians(column(lat_b) - column(lat_a)) / 2)
    lon_term = F.sin(F.radians(column(lon_b) - column(lon_a)) / 2)
    haversine = lat_term * lat_term + F.cos(F.radians(lat_a)) * F.cos(
        F.radians(lat_b)
    ) * (lon_term * lon_term)
    return F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2)) * (
        2 * EARTH_RADIUS_KM
    )


def max_latitude_delta(radius_km: float) -> float:
    """Return an upper bound on the latitude difference, in degrees, within ``radius_km``."""
    return math.degrees(radius_km / EARTH_RADIUS_KM) * (1 + 1e-6)


def max_longitude_delta(latitude: Column, radius_km: float) -> Column:
    """Return an upper bound on the longitude difference within ``radius_km``; 180 degrees if a pole is in range."""
    lat_delta = max_latitude_delta(radius_km)
    lon_delta = F.degrees(
        F.asin(math.sin(math.radians(lat_delta)) / F.cos(F.radians(latitude)))
    )
    return F.when(
        F.abs(latitude) + lat_delta < 90, F.nanvl(lon_delta, F.lit(90.0))
    ).otherwise(180.0)


def cartesian_coordinates(
    latitude: Column | str, longitude: Column | str
) -> dict[str, Column]:
    """Convert to Earth-centred Cartesian coordinates in km. Euclidean distance never exceeds great-circle distance."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_KM
    return {
        "x": xy_radius * F.cos(lon_rad),
        "y": xy_radius * F.sin(lon_rad),
        "z": F.sin(lat_rad) * EARTH_RADIUS_KM,
    }


def mercator_x(longitude: Column | str) -> Column:
    """Return the normalized Web Mercator x coordinate, from 0 at the map's left edge to 1 at the right."""
    return (column(longitude) + 180) / 360


def mercator_y(latitude: Column | str) -> Column:
    """Return the normalized Web Mercator y coordinate, from 0 at the map's top edge to 1 at the bottom."""
    lat_rad = F.radians(latitude)
    return (1 - F.ln(F.tan(lat_rad) + 1 / F.cos(lat_rad)) / math.pi) / 2
