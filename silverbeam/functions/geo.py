"""Great-circle distances and 3-D positions on a sphere of radius 6371 km."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector_km(lat, lon) -> tuple[Column, Column, Column]:
    """Cartesian position (x, y, z) in km of a point given in degrees.

    The straight-line (chord) distance between two positions never exceeds
    their great-circle distance, so a grid over these coordinates can bound a
    nearest-neighbour or radius search.
    """
    phi, lmb = F.radians(_c(lat)), F.radians(_c(lon))
    return (
        EARTH_RADIUS_KM * F.cos(phi) * F.cos(lmb),
        EARTH_RADIUS_KM * F.cos(phi) * F.sin(lmb),
        EARTH_RADIUS_KM * F.sin(phi),
    )
