"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipewatch.functions.columns import ColumnOrName
from swipewatch.functions.numbers import finite

EARTH_RADIUS_KM = 6371

Position = tuple[ColumnOrName, ColumnOrName]


def is_valid_position(position: Position) -> Column:
    """Return whether latitude and longitude are both finite numbers."""
    latitude, longitude = position
    return finite(latitude).isNotNull() & finite(longitude).isNotNull()


def great_circle_km(start: Position, end: Position) -> Column:
    """Return the haversine distance between (latitude, longitude) pairs in degrees, or null if either is invalid."""
    hav_lat, hav_lon = (
        _haversine(F.radians(to_deg) - F.radians(from_deg))
        for from_deg, to_deg in zip(start, end)
    )
    hav_central_angle = (
        hav_lat + F.cos(F.radians(start[0])) * F.cos(F.radians(end[0])) * hav_lon
    )
    # Rounding error can push the haversine of antipodal points just above 1, where asin is undefined.
    clamped = F.least(F.lit(1.0), F.greatest(F.lit(0.0), hav_central_angle))
    return F.when(
        is_valid_position(start) & is_valid_position(end),
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped)),
    )


def _haversine(angle: Column) -> Column:
    return F.pow(F.sin(angle / 2), 2)
