"""Great-circle distance expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.columns import ColumnOrName, as_column

# Radius used for flight distances: the Earth's radius (6,372.795 km) plus 10 km of altitude.
FLIGHT_RADIUS_KM = 6382.795


def coordinate(degrees: ColumnOrName) -> Column:
    """Replace NaN and infinite coordinates with null."""
    return F.when(F.abs(degrees) < math.inf, as_column(degrees))


def great_circle_km(
    from_latitude: ColumnOrName,
    from_longitude: ColumnOrName,
    to_latitude: ColumnOrName,
    to_longitude: ColumnOrName,
    radius_km: float = FLIGHT_RADIUS_KM,
) -> Column:
    """Return the distance in km between points given in degrees, or null if any coordinate is null.

    Uses the haversine formula, which is exactly 0 for identical points and numerically stable for
    nearby points.
    """

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.sin(F.radians(as_column(end) - as_column(start)) / 2) ** 2

    cos_lat_product = F.cos(F.radians(from_latitude)) * F.cos(F.radians(to_latitude))
    half_chord = F.sqrt(
        F.abs(
            haversine(from_latitude, to_latitude)
            + cos_lat_product * haversine(from_longitude, to_longitude)
        )
    )
    # Clamp the half chord: rounding error can push it slightly above 1 for antipodal points.
    return 2 * radius_km * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
