"""The route network of operated flights: connected parts, hops from a hub, PageRank, earliest arrivals.

Edges come from non-cancelled flights and are first reduced to one row per
directed route, so the iterations run on routes, never on flight rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.clock import clock_minutes
from contrail.operators.graph import betweenness, bfs_hops, connected_components, earliest_arrivals, pagerank
from contrail.operators.timetable import all_journeys
from contrail.schema import DEFAULT_DAY, DEFAULT_MONTH, DEFAULT_ORIGIN


def route_edges(flights: DataFrame) -> DataFrame:
    """(src, dst, weight): operated flights per directed route."""
    return (
        flights.where(F.col("cancelled") == 0)
        .groupBy(F.col("origin_airport").alias("src"), F.col("destination_airport").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def route_graph_components(flights: DataFrame) -> DataFrame:
    """Airports grouped into connected parts of the undirected route network."""
    comp = connected_components(route_edges(flights))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("airport"), "component", "component_size")


def hops_from_hub(flights: DataFrame, hub: str = DEFAULT_ORIGIN) -> DataFrame:
    """Fewest flight legs from the hub to each reachable airport; the hub has 0."""
    return bfs_hops(route_edges(flights), hub).select(F.col("node").alias("airport"), F.col("hops").cast("int"))


def airport_pagerank(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of airports over operated flight counts; dangling airports spread evenly."""
    return pagerank(route_edges(flights), damping=damping).select(F.col("node").alias("airport"), "rank")


def hub_criticality(flights: DataFrame) -> DataFrame:
    """Per airport, how many pairs of other airports have their shortest connection, by number of flights, through it."""
    return betweenness(route_edges(flights)).withColumnRenamed("node", "airport")


def _legs_of_day(flights: DataFrame, year: int, month: int, day: int) -> DataFrame:
    """(origin, destination, departure, arrival) of the day's operated flights once per id, in minutes since its midnight, as scheduled."""
    day_flights = flights.where(
        (F.col("cancelled") == 0) & (F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day)
    ).select("id", "origin_airport", "destination_airport", "scheduled_departure", "scheduled_arrival").distinct()
    dep_m, arr_m = clock_minutes("scheduled_departure"), clock_minutes("scheduled_arrival")
    return day_flights.select(
        F.col("origin_airport").alias("origin"),
        F.col("destination_airport").alias("destination"),
        dep_m.alias("departure"),
        (arr_m + F.when(arr_m < dep_m, F.lit(1440)).otherwise(F.lit(0))).alias("arrival"),
    )


def earliest_arrival_profiles(
    flights: DataFrame, year: int = 2015, month: int = DEFAULT_MONTH, day: int = DEFAULT_DAY, min_connection_minutes: int = 30
) -> DataFrame:
    """The day's timetable between all airports: every departure worth taking, and when it arrives, changes included.

    Left out are journeys that another one beats by leaving no earlier and arriving no later. Flights, times and
    changes are as in earliest_arrival_from_hub, but a journey may start anywhere. Columns: origin,
    destination, departure_at, arrival_at (wall-clock, no zone), legs (the fewest flights for these times).
    """
    midnight = F.make_timestamp_ntz(F.lit(year), F.lit(month), F.lit(day), F.lit(0), F.lit(0), F.lit(0))
    found = all_journeys(_legs_of_day(flights, year, month, day), min_connection_minutes)
    at = lambda c: F.timestamp_add("MINUTE", F.col(c), midnight).alias(f"{c}_at")
    return found.select("origin", "destination", at("departure"), at("arrival"), "legs")


def earliest_arrival_from_hub(
    flights: DataFrame,
    hub: str = DEFAULT_ORIGIN,
    year: int = 2015,
    month: int = DEFAULT_MONTH,
    day: int = DEFAULT_DAY,
    min_connection_minutes: int = 30,
) -> DataFrame:
    """Earliest scheduled arrival at each airport from the hub on one day.

    Uses the day's operated flights at their scheduled times (a flight crossing
    midnight arrives the next day); the journey starts at the hub at midnight
    and every change of aircraft needs min_connection_minutes. Columns:
    airport, earliest_arrival_at (wall-clock, no zone), legs (flights used on
    that earliest path). The hub is listed at midnight with 0 legs.
    """
    midnight = F.make_timestamp_ntz(F.lit(year), F.lit(month), F.lit(day), F.lit(0), F.lit(0), F.lit(0))
    at = lambda c: F.timestamp_add("MINUTE", F.col(c), midnight).alias(f"{c}_at")
    legs = _legs_of_day(flights, year, month, day).select("origin", "destination", at("departure"), at("arrival"))
    return earliest_arrivals(legs, hub, midnight, min_connection_minutes).select(
        F.col("node").alias("airport"), F.col("arrival_at").alias("earliest_arrival_at"), "legs"
    )
