"""Coordinate checks and great-circle distance as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km (IUGG), the sphere all distances are measured on.
EARTH_RADIUS_KM = 6371.0088


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_coordinates(lat, lon) -> Column:
    """Both present, neither NaN, latitude in [-90, 90] and longitude in [-180, 180]."""
    lat, lon = _col(lat), _col(lon)
    return (
        lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
        & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    )


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance by the haversine formula; wraps at ±180° by construction."""
    lat1, lon1, lat2, lon2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    a = (F.pow(F.sin((lat2 - lat1) / 2), 2)
         + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2))
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def angular_radius_deg(max_km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """The search radius as an angle in degrees, with a small margin for rounding."""
    return math.degrees(max_km / radius_km) * (1 + 1e-9) + 1e-9
