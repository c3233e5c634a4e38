"""Planar projection of longitude/latitude degrees to metres and distances between points.

The projection is equirectangular around one fixed latitude, accurate enough across one city
and far cheaper than great-circle distance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres and the latitude (degrees) where the projection is true to scale.
EARTH_RADIUS_M = 6371000.0
PROJECTION_LATITUDE = 34.05


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project_x(lon: Column | str, lat0: float = PROJECTION_LATITUDE, radius: float = EARTH_RADIUS_M) -> Column:
    """x = R * rad(lon) * cos(rad(lat0)), in metres."""
    return F.lit(radius) * F.radians(_col(lon)) * F.lit(math.cos(math.radians(lat0)))


def project_y(lat: Column | str, radius: float = EARTH_RADIUS_M) -> Column:
    """y = R * rad(lat), in metres."""
    return F.lit(radius) * F.radians(_col(lat))


def planar_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Straight-line distance between two projected points (project first, subtract second)."""
    return F.sqrt(F.pow(x1 - x2, 2) + F.pow(y1 - y2, 2))


def usable_point(lat: Column | str, lon: Column | str) -> Column:
    """A point is usable when both coordinates are non-null, not NaN and not 0."""
    la, lo = _col(lat), _col(lon)
    return (
        la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo) & (la != 0) & (lo != 0)
    )


def usable_site(lat: Column | str, lon: Column | str) -> Column:
    """A site (station) is usable when both coordinates are non-null and not NaN."""
    la, lo = _col(lat), _col(lon)
    return la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo)
