"""Pairs of points within a great-circle radius, as an equi-join on grid cells.

Points are mapped to unit vectors and space is cut into cubes whose side is
the chord of the radius, padded slightly. Two points within the radius have
a chord at most that long, so their cubes differ by at most one step on each
axis. One side is exploded to its 27 neighbouring cubes and joined on the cube,
then the exact haversine test keeps the true pairs. The join is a hash equi-
join, never a nested loop, the poles and the 180th meridian need no special
case, and each ordered pair is produced once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.geo import haversine_km
from contrail.schema import EARTH_RADIUS_KM

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def cell_side(radius_km: float) -> float:
    """Cube side on the unit sphere: the chord of the radius, padded against rounding."""
    half_angle = min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2)
    return max(2 * math.sin(half_angle), 1e-12) * (1 + 1e-6)


def with_cells(points: DataFrame, side: float) -> DataFrame:
    """Points with the integer coordinates (cx, cy, cz) of their cube on the unit sphere."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return points.select(
        "key",
        "lat",
        "lon",
        F.floor(F.cos(lat) * F.cos(lon) / side).alias("cx"),
        F.floor(F.cos(lat) * F.sin(lon) / side).alias("cy"),
        F.floor(F.sin(lat) / side).alias("cz"),
    )


def pairs_within(points: DataFrame, radius_km: float) -> DataFrame:
    """Ordered pairs (key1, key2, distance_km) of different keys within radius_km.

    points has columns key, lat, lon in degrees; rows with a null coordinate
    match nothing.
    """
    side = cell_side(radius_km)
    cells = with_cells(points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()), side)
    offsets = F.array(*[F.array(F.lit(a), F.lit(b), F.lit(c)) for a, b, c in _OFFSETS])
    probe = cells.select(
        F.col("key").alias("key1"),
        F.col("lat").alias("lat1"),
        F.col("lon").alias("lon1"),
        F.explode(offsets).alias("o"),
        "cx",
        "cy",
        "cz",
    ).select(
        "key1",
        "lat1",
        "lon1",
        (F.col("cx") + F.col("o")[0]).alias("cx"),
        (F.col("cy") + F.col("o")[1]).alias("cy"),
        (F.col("cz") + F.col("o")[2]).alias("cz"),
    )
    build = cells.select(
        F.col("key").alias("key2"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "cx", "cy", "cz"
    )
    joined = probe.join(build, ["cx", "cy", "cz"], "inner")
    dist = haversine_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
    return (
        joined.where(F.col("key1") != F.col("key2"))
        .select("key1", "key2", dist.alias("distance_km"))
        .where(F.col("distance_km") <= radius_km)
    )
