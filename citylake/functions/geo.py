"""Geometry on a spherical Earth. Coordinates are in degrees and distances in kilometres."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
ECEF_COLUMNS = ("_x", "_y", "_z")


def haversine_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the haversine distance between two points, or null if any coordinate is null."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    hav_angle = F.abs(
        haversine(lat_b - lat_a) + cos_lat_product * haversine(lon_b - lon_a)
    )
    return F.atan2(F.sqrt(hav_angle), F.sqrt(F.abs(1 - hav_angle))) * (
        2 * EARTH_RADIUS_KM
    )


def to_ecef_km(latitude: Column | str, longitude: Column | str) -> dict[str, Column]:
    """Convert a point to Earth-centred, Earth-fixed coordinates, keyed by ``ECEF_COLUMNS``.

    These coordinates have no discontinuity at the poles or the antimeridian.
    """
    xy_radius = F.cos(F.radians(latitude)) * EARTH_RADIUS_KM
    return {
        "_x": xy_radius * F.cos(F.radians(longitude)),
        "_y": xy_radius * F.sin(F.radians(longitude)),
        "_z": F.sin(F.radians(latitude)) * EARTH_RADIUS_KM,
    }


def direction_dot_product(latitude: float, longitude: float) -> Column:
    """Return the dot product of a row's ``ECEF_COLUMNS`` and the given location's unit vector.

    A larger value means the row is closer to the location.
    """
    lat = math.radians(latitude)
    lon = math.radians(longitude)
    unit_vector = (
        math.cos(lat) * math.cos(lon),
        math.cos(lat) * math.sin(lon),
        math.sin(lat),
    )
    return F.expr(
        " + ".join(
            f"{axis} * {component!r}D"
            for axis, component in zip(ECEF_COLUMNS, unit_vector)
        )
    )
