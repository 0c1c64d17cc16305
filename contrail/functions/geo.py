"""Great-circle distance on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.schema import EARTH_RADIUS_KM


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km between two points given in degrees.

    The root is clamped to 1 so rounding never feeds asin a value above 1; the
    clamp is guarded so that a missing coordinate stays a missing distance.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    root = F.sqrt(a)
    clamped = F.when(root.isNull(), None).otherwise(F.least(root, F.lit(1.0)))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(clamped)
