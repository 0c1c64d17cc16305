"""One-stop connections at a hub: how many there are, how many break, and which routes they stand in for.

A connection pairs an arriving leg A and a departing leg B of one carrier on
one date at the hub, A not crossing midnight, B not returning to A's origin,
with a layover of MIN_LAYOVER..MAX_LAYOVER minutes by the schedule.

Pairs are counted, not listed: arrivals and departures are first reduced to
counts per (carrier, date, hub, far airport, clock minute), so repeated or hot
schedules cost one row per minute. Both sides are gathered by time buckets at least as
wide as the band (an arrival goes to the one or two buckets its band touches), paired
within a bucket, and the products of the counts are summed.

All legs of a hub in a month meet in one task, which removes copies, counts, pairs and
sums them. Only legs are shuffled, never pairs, and the number of tasks grows with the legs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.clock import schedule_minutes
from contrail.operators.latest import one_per_key
from contrail.operators.spread import tasks_for

MIN_LAYOVER, MAX_LAYOVER = 45, 240
DAY = ["airline", "year", "month", "day"]


def scheduled_legs(flights: DataFrame, columns: list[str]) -> DataFrame:
    """Flights with id, carrier, date, both airports, scheduled clock minutes dep and arr, and the given columns; copies stay."""
    keep = dict.fromkeys(["id", *DAY, "origin_airport", "destination_airport", "scheduled_departure", "scheduled_arrival", *columns])
    clock = {"dep": schedule_minutes("scheduled_departure"), "arr": schedule_minutes("scheduled_arrival")}
    return flights.select(*keep).withColumns(clock).drop("scheduled_departure", "scheduled_arrival")


def _at_hubs(legs: DataFrame, hub: str, far: str, far_name: str, tasks: int) -> DataFrame:
    """Legs once per id, with their hub as `via` and the other airport as far_name; those of a hub and month share a task."""
    return one_per_key(legs.withColumnsRenamed({hub: "via", far: far_name}).repartition(tasks, "via", "month"), "id")


def connection_counts(
    arriving: DataFrame,
    departing: DataFrame,
    tasks: int,
    arrival_values: dict[str, Column] | None = None,
    departure_values: dict[str, Column] | None = None,
    arrival_keys: list[str] | None = None,
    departure_keys: list[str] | None = None,
    min_layover: int = MIN_LAYOVER,
    max_layover: int = MAX_LAYOVER,
) -> DataFrame:
    """Counts n of alike connections: carrier, date, origin, via, destination, layover and the extra keys.

    The values are further aggregates over the alike arrivals or departures.
    Both inputs may hold copies of a leg, which count once.
    """
    width = max_layover - min_layover + 1
    bucket = 1 << (width - 1).bit_length()
    touched = F.array(*[F.floor((F.col("arr") + edge) / bucket) for edge in (min_layover, max_layover)])
    arrivals = (
        _at_hubs(arriving.where(F.col("arr") >= F.col("dep")), "destination_airport", "origin_airport", "origin", tasks)
        .groupBy(*DAY, "via", "origin", "arr", *(arrival_keys or []))
        .agg(F.count(F.lit(1)).alias("n_a"), *[c.alias(name) for name, c in (arrival_values or {}).items()])
        .withColumn("bucket", F.explode(F.array_distinct(touched)))
    )
    departures = (
        _at_hubs(departing, "origin_airport", "destination_airport", "destination", tasks)
        .groupBy(*DAY, "via", "destination", "dep", *(departure_keys or []))
        .agg(F.count(F.lit(1)).alias("n_b"), *[c.alias(name) for name, c in (departure_values or {}).items()])
        .withColumn("bucket", F.floor(F.col("dep") / bucket))
    )
    met = [*DAY, "via", "bucket"]
    sides = [side.select(*met, F.struct(*[c for c in side.columns if c not in met]).alias(name)) for side, name in ((arrivals, "a"), (departures, "b"))]
    # A join would be shuffled by all its keys, and then the pairs of a route and month would come from every task.
    gathered = sides[0].unionByName(sides[1], allowMissingColumns=True).dropna(subset=met).groupBy(*met).agg(F.collect_list("a").alias("a"), F.collect_list("b").alias("b"))
    pairs = gathered.withColumn("a", F.explode("a")).withColumn("b", F.explode("b")).select(*met, "a.*", "b.*").withColumn("layover", F.col("dep") - F.col("arr"))
    return pairs.where(F.col("layover").between(min_layover, max_layover) & (F.col("destination") != F.col("origin"))).withColumn(
        "n", F.col("n_a") * F.col("n_b")
    )


def flight_connections(
    flights: DataFrame, min_layover: int = MIN_LAYOVER, max_layover: int = MAX_LAYOVER
) -> DataFrame:
    """One-stop same-carrier connections per origin, hub, destination and month."""
    legs = scheduled_legs(flights.where(F.col("cancelled") == 0), [])
    pairs = connection_counts(legs, legs, tasks_for(flights), min_layover=min_layover, max_layover=max_layover)
    return pairs.groupBy("origin", "via", "destination", "month").agg(
        F.sum("n").cast("long").alias("connections"), F.min("layover").cast("int").alias("min_layover")
    )


def _pairs_sql(where: str, columns: str) -> str:
    return f"""
WITH legs AS (SELECT DISTINCT * FROM flights {where}),
l AS (SELECT *, scheduled_departure // 100 * 60 + scheduled_departure % 100 AS dep, scheduled_arrival // 100 * 60 + scheduled_arrival % 100 AS arr FROM legs),
pairs AS (SELECT a.origin_airport AS origin, a.destination_airport AS via, b.destination_airport AS destination, a.airline, a.month, b.dep - a.arr AS layover, {columns}
FROM l a JOIN l b ON a.airline = b.airline AND a.year = b.year AND a.month = b.month AND a.day = b.day
  AND a.destination_airport = b.origin_airport
WHERE a.id <> b.id AND b.destination_airport <> a.origin_airport AND a.arr >= a.dep
  AND b.dep - a.arr BETWEEN 45 AND 240)
"""


FLIGHT_CONNECTIONS_SQL = _pairs_sql("WHERE cancelled = 0", "a.id") + """
SELECT origin, via, destination, month, count(*) AS connections, CAST(min(layover) AS INTEGER) AS min_layover FROM pairs GROUP BY ALL
"""


def missed_connections(flights: DataFrame, min_actual_layover: int = 30) -> DataFrame:
    """Planned connections per hub, carrier and month, and those broken by a cancellation, a diversion or delays.

    Without a cancellation or diversion, a connection breaks when the delays
    leave less than min_actual_layover minutes at the hub. An unknown delay breaks none.
    """
    legs = scheduled_legs(flights, ["cancelled", "diverted", "arrival_delay", "departure_delay"])
    is_set = lambda c: F.coalesce(F.col(c) == 1, F.lit(False))
    arriving = legs.withColumn("lost_a", is_set("cancelled") | is_set("diverted")).withColumn("late_a", F.when(~F.col("lost_a"), F.col("arrival_delay")))
    departing = legs.withColumn("lost_b", is_set("cancelled")).withColumn("late_b", F.when(~F.col("lost_b"), F.col("departure_delay")))
    pairs = connection_counts(arriving, departing, tasks_for(flights), arrival_keys=["lost_a", "late_a"], departure_keys=["lost_b", "late_b"])
    lost = F.col("lost_a") | F.col("lost_b")
    short = F.coalesce(F.col("layover") - F.col("late_a") + F.col("late_b") < min_actual_layover, F.lit(False))
    counted = pairs.groupBy("via", "airline", "month").agg(
        F.sum("n").cast("long").alias("connections"),
        F.sum(F.when(lost, F.col("n")).otherwise(0)).cast("long").alias("broken_by_cancellation"),
        F.sum(F.when(~lost & short, F.col("n")).otherwise(0)).cast("long").alias("broken_by_delay"),
    )
    return counted.withColumn("broken_share", (F.col("broken_by_cancellation") + F.col("broken_by_delay")) / F.col("connections"))


MISSED_CONNECTIONS_SQL = _pairs_sql(
    "",
    "coalesce(a.cancelled = 1 OR a.diverted = 1 OR b.cancelled = 1, false) AS lost, coalesce(b.dep - a.arr - a.arrival_delay + b.departure_delay < 30, false) AS short",
) + """
SELECT via, airline, month, count(*) AS connections, count(*) FILTER (WHERE lost) AS broken_by_cancellation,
  count(*) FILTER (WHERE NOT lost AND short) AS broken_by_delay, count(*) FILTER (WHERE lost OR short) / count(*) AS broken_share
FROM pairs GROUP BY ALL
"""


def nonstop_route_candidates(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Directed pairs of known airports that carriers connect only with a stop: connections, hubs and the fastest trip.

    Only legs that begin or end at a known airport meet at the hubs. The fastest trip adds both scheduled
    flight times and the layover; connections without a flight time are left out of it.
    """
    legs = scheduled_legs(flights.where(F.col("cancelled") == 0), ["scheduled_time"])
    known = airports.select("airport_code").distinct()
    pairs = connection_counts(
        legs.join(known, F.col("origin_airport") == F.col("airport_code"), "left_semi"),
        legs.join(known, F.col("destination_airport") == F.col("airport_code"), "left_semi"),
        tasks_for(flights),
        {"fastest_a": F.min("scheduled_time")},
        {"fastest_b": F.min("scheduled_time")},
    )
    per_hub = pairs.groupBy("origin", "destination", "via").agg(
        F.sum("n").alias("n"), F.min(F.col("fastest_a") + F.col("layover") + F.col("fastest_b")).alias("minutes")
    )
    flown = flights.select(F.col("origin_airport").alias("origin"), F.col("destination_airport").alias("destination")).distinct()
    return per_hub.groupBy("origin", "destination").agg(
        F.sum("n").cast("long").alias("connections"),
        F.count(F.lit(1)).alias("hubs"),
        F.min("minutes").cast("int").alias("fastest_minutes"),
    ).join(flown, ["origin", "destination"], "left_anti")


NONSTOP_ROUTE_CANDIDATES_SQL = _pairs_sql("WHERE cancelled = 0", "a.scheduled_time + b.dep - a.arr + b.scheduled_time AS minutes") + """
SELECT origin, destination, count(*) AS connections, count(DISTINCT via) AS hubs, CAST(min(minutes) AS INTEGER) AS fastest_minutes
FROM pairs p WHERE origin IN (SELECT airport_code FROM airports) AND destination IN (SELECT airport_code FROM airports)
  AND NOT EXISTS (SELECT 1 FROM flights f WHERE f.origin_airport = p.origin AND f.destination_airport = p.destination)
GROUP BY 1, 2
"""
