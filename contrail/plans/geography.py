"""Airport geography: nearby airports, neighbour traffic, route distances, map and drill-down views.

Flights are counted per airport code before they meet the airport dimension,
so a join sees one row per code rather than one per flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.geo import haversine_km
from contrail.operators.distance_join import pairs_within
from contrail.schema import KM_PER_MILE


def _points(airports: DataFrame) -> DataFrame:
    return airports.select(
        F.col("airport_code").alias("key"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )


def nearby_airports(airports: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """All ordered pairs of different airports within radius_km, ordered by the two codes."""
    return (
        pairs_within(_points(airports), radius_km)
        .select(
            F.col("key1").alias("airport1"), F.col("key2").alias("airport2"), F.col("distance_km").alias("distance_in_km")
        )
        .orderBy("airport1", "airport2")
    )


_HAVERSINE_SQL = (
    "2 * 6371 * asin(CASE WHEN {a}.latitude IS NULL OR {a}.longitude IS NULL OR {b}.latitude IS NULL"
    " OR {b}.longitude IS NULL THEN NULL ELSE"
    " least(1.0, sqrt(power(sin((radians({b}.latitude) - radians({a}.latitude)) / 2), 2)"
    " + cos(radians({a}.latitude)) * cos(radians({b}.latitude))"
    " * power(sin((radians({b}.longitude) - radians({a}.longitude)) / 2), 2))) END)"
)

NEARBY_AIRPORTS_SQL = f"""
SELECT a1.airport_code AS airport1, a2.airport_code AS airport2, {_HAVERSINE_SQL.format(a='a1', b='a2')} AS distance_in_km
FROM airports a1, airports a2
WHERE a1.airport_code <> a2.airport_code
  AND a1.latitude IS NOT NULL AND a1.longitude IS NOT NULL
  AND a2.latitude IS NOT NULL AND a2.longitude IS NOT NULL
  AND {_HAVERSINE_SQL.format(a='a1', b='a2')} <= 100.0
ORDER BY 1, 2
"""


def departures_by_origin(flights: DataFrame) -> DataFrame:
    """Flight rows per origin code, as own_departures."""
    return flights.groupBy("origin_airport").agg(F.count(F.lit(1)).alias("own_departures"))


def nearby_airport_traffic(flights: DataFrame, airports: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """For each airport with coordinates: its departures, its neighbours and their departures."""
    own = departures_by_origin(flights)
    pairs = pairs_within(_points(airports), radius_km)
    neighbour = pairs.join(own, pairs["key2"] == own["origin_airport"], "left").groupBy("key1").agg(
        F.count(F.lit(1)).alias("neighbours"),
        F.coalesce(F.sum("own_departures"), F.lit(0)).cast("long").alias("neighbour_departures"),
    )
    located = airports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select("airport_code")
    return (
        located.join(own, located["airport_code"] == own["origin_airport"], "left")
        .join(neighbour, located["airport_code"] == neighbour["key1"], "left")
        .select(
            "airport_code",
            F.coalesce("own_departures", F.lit(0)).cast("long").alias("own_departures"),
            F.coalesce("neighbours", F.lit(0)).cast("long").alias("neighbours"),
            F.coalesce("neighbour_departures", F.lit(0)).cast("long").alias("neighbour_departures"),
        )
    )


NEARBY_AIRPORT_TRAFFIC_SQL = f"""
WITH own AS (SELECT origin_airport, count(*) AS n FROM flights GROUP BY 1),
located AS (SELECT * FROM airports WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT a1.airport_code AS k1, a2.airport_code AS k2 FROM located a1, located a2
  WHERE a1.airport_code <> a2.airport_code AND {_HAVERSINE_SQL.format(a='a1', b='a2')} <= 100.0)
SELECT l.airport_code, coalesce(o.n, 0) AS own_departures,
  (SELECT count(*) FROM pairs p WHERE p.k1 = l.airport_code) AS neighbours,
  CAST((SELECT coalesce(sum(o2.n), 0) FROM pairs p LEFT JOIN own o2 ON p.k2 = o2.origin_airport
        WHERE p.k1 = l.airport_code) AS BIGINT) AS neighbour_departures
FROM located l LEFT JOIN own o ON l.airport_code = o.origin_airport
"""


def route_distance_check(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per route: reported distance range beside the great-circle distance in miles."""
    routes = flights.groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("flights"),
        F.min("distance").alias("min_distance"),
        F.max("distance").alias("max_distance"),
    )
    o = airports.select(F.col("airport_code").alias("o_code"), F.col("latitude").alias("o_lat"), F.col("longitude").alias("o_lon"))
    d = airports.select(F.col("airport_code").alias("d_code"), F.col("latitude").alias("d_lat"), F.col("longitude").alias("d_lon"))
    joined = routes.join(o, routes["origin_airport"] == o["o_code"], "left").join(
        d, routes["destination_airport"] == d["d_code"], "left"
    )
    miles = haversine_km(F.col("o_lat"), F.col("o_lon"), F.col("d_lat"), F.col("d_lon")) / KM_PER_MILE
    return joined.select(
        "origin_airport", "destination_airport", "flights", "min_distance", "max_distance",
        miles.alias("great_circle_miles"),
    )


ROUTE_DISTANCE_CHECK_SQL = f"""
WITH r AS (SELECT origin_airport, destination_airport, count(*) AS flights, min(distance) AS min_distance,
                  max(distance) AS max_distance FROM flights GROUP BY 1, 2)
SELECT r.*, {_HAVERSINE_SQL.format(a='o', b='d')} / 1.609344 AS great_circle_miles
FROM r LEFT JOIN airports o ON r.origin_airport = o.airport_code
       LEFT JOIN airports d ON r.destination_airport = d.airport_code
"""


def airport_traffic(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights per origin airport identified by name and coordinates; unknown codes group as null."""
    per_code = departures_by_origin(flights)
    places = airports.select("airport_code", "airport", "latitude", "longitude")
    return (
        per_code.join(places, per_code["origin_airport"] == places["airport_code"], "left")
        .groupBy("airport", "latitude", "longitude")
        .agg(F.sum("own_departures").cast("long").alias("flights"))
    )


AIRPORT_TRAFFIC_SQL = """
SELECT a.airport, a.latitude, a.longitude, count(*) AS flights
FROM flights f LEFT JOIN airports a ON f.origin_airport = a.airport_code GROUP BY 1, 2, 3
"""


def geo_rollup(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights and cancellations by origin country, state and city, with every subtotal.

    level is the grouping id: 0 per city, 1 per state, 3 per country, 7 for the
    total; unknown origins sit at level 0 with a null place.
    """
    per_code = flights.groupBy("origin_airport").agg(
        F.count(F.lit(1)).alias("n"), F.sum("cancelled").alias("c")
    )
    places = airports.select("airport_code", "country", "state", "city")
    joined = per_code.join(places, per_code["origin_airport"] == places["airport_code"], "left")
    return joined.rollup("country", "state", "city").agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("n").cast("long").alias("flights"),
        F.sum("c").cast("long").alias("cancelled_flights"),
    ).select("country", "state", "city", "level", "flights", "cancelled_flights")


GEO_ROLLUP_SQL = """
SELECT a.country, a.state, a.city, CAST(grouping(a.country, a.state, a.city) AS INTEGER) AS level,
       count(*) AS flights, CAST(sum(f.cancelled) AS BIGINT) AS cancelled_flights
FROM flights f LEFT JOIN airports a ON f.origin_airport = a.airport_code
GROUP BY ROLLUP (a.country, a.state, a.city)
"""
