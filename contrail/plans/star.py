"""Star-wide views: the enriched fact, carrier shares, parameter domains, cubes and breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.labels import haul_class
from contrail.schema import DELAY_CAUSES


def enrich_flights(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame, cancellation: DataFrame
) -> DataFrame:
    """Every flight with carrier name, origin and destination details and the reason text.

    Four left joins to the dimensions, one output row per fact row. The
    dimensions are small tables, so the planner broadcasts them by their size.
    """

    def place(prefix: str) -> DataFrame:
        return airports.select(
            F.col("airport_code").alias(f"{prefix}_code"),
            F.col("airport").alias(f"{prefix}_name"),
            F.col("city").alias(f"{prefix}_city"),
            F.col("state").alias(f"{prefix}_state"),
            F.col("country").alias(f"{prefix}_country"),
            F.col("latitude").alias(f"{prefix}_latitude"),
            F.col("longitude").alias(f"{prefix}_longitude"),
        )

    names = airlines.select(F.col("iata_code"), F.col("airline").alias("airline_name"))
    reasons = cancellation.select(
        F.col("cancellation_reason").alias("reason_code"), "cancellation_description"
    )
    o, d = place("origin"), place("destination")
    out = (
        flights.join(names, flights["airline"] == names["iata_code"], "left")
        .join(o, flights["origin_airport"] == o["origin_code"], "left")
        .join(d, flights["destination_airport"] == d["destination_code"], "left")
        .join(reasons, flights["cancellation_reason"] == reasons["reason_code"], "left")
    )
    extra = ["airline_name"]
    for prefix in ("origin", "destination"):
        extra += [f"{prefix}_{c}" for c in ("name", "city", "state", "country", "latitude", "longitude")]
    extra.append("cancellation_description")
    return out.select(*flights.columns, *extra)


ENRICH_FLIGHTS_SQL = """
SELECT f.*, a.airline AS airline_name,
  o.airport AS origin_name, o.city AS origin_city, o.state AS origin_state, o.country AS origin_country,
  o.latitude AS origin_latitude, o.longitude AS origin_longitude,
  d.airport AS destination_name, d.city AS destination_city, d.state AS destination_state,
  d.country AS destination_country, d.latitude AS destination_latitude, d.longitude AS destination_longitude,
  c.cancellation_description
FROM flights f
LEFT JOIN airlines a ON f.airline = a.iata_code
LEFT JOIN airports o ON f.origin_airport = o.airport_code
LEFT JOIN airports d ON f.destination_airport = d.airport_code
LEFT JOIN cancellation c ON f.cancellation_reason = c.cancellation_reason
"""


def airline_share(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Flights per carrier name and their percentage of all flights (0..100).

    Counted per code first; the total is a scalar subquery over those counts.
    """
    per_code = flights.groupBy("airline").agg(F.count(F.lit(1)).alias("n"))
    names = airlines.select("iata_code", F.col("airline").alias("airline_name"))
    per_name = (
        per_code.join(names, per_code["airline"] == names["iata_code"], "left")
        .groupBy("airline_name")
        .agg(F.sum("n").cast("long").alias("flights"))
    )
    total = per_code.agg(F.sum("n")).scalar()
    return per_name.withColumn("pct_of_total", F.col("flights") * 100.0 / total)


AIRLINE_SHARE_SQL = """
SELECT a.airline AS airline_name, count(*) AS flights, count(*) * 100.0 / (SELECT count(*) FROM flights) AS pct_of_total
FROM flights f LEFT JOIN airlines a ON f.airline = a.iata_code GROUP BY 1
"""

PARAMETER_COLUMNS = [
    ("origin", "origin_airport"),
    ("destination", "destination_airport"),
    ("airline", "airline"),
    ("month", "month"),
    ("day", "day"),
]


def parameter_domains(flights: DataFrame) -> DataFrame:
    """Allowed values of the five dashboard parameters, as text, from the data."""
    values = flights.select(*[F.col(c).cast("string").alias(p) for p, c in PARAMETER_COLUMNS])
    return (
        values.unpivot([], [p for p, _ in PARAMETER_COLUMNS], "parameter", "value")
        .where(F.col("value").isNotNull())
        .distinct()
    )


PARAMETER_DOMAINS_SQL = " UNION ".join(
    f"SELECT DISTINCT '{p}' AS parameter, CAST({c} AS VARCHAR) AS value FROM flights WHERE {c} IS NOT NULL"
    for p, c in PARAMETER_COLUMNS
)


def delay_cube(flights: DataFrame) -> DataFrame:
    """Flights and mean arrival delay over every combination of carrier, origin and month.

    level = 4 if the carrier is rolled up, + 2 for the origin, + 1 for the month.
    """
    # Rows are summed per full combination first, so only these sums are multiplied by the cube.
    summed = flights.groupBy("airline", "origin_airport", "month").agg(
        F.count(F.lit(1)).alias("n"), F.count("arrival_delay").alias("measured"), F.sum("arrival_delay").alias("delay")
    )
    return summed.cube("airline", "origin_airport", "month").agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("n").alias("flights"),
        F.try_divide(F.sum("delay"), F.sum("measured")).alias("avg_arrival_delay"),
    ).select("airline", "origin_airport", "month", "level", "flights", "avg_arrival_delay")


DELAY_CUBE_SQL = """
SELECT airline, origin_airport, month, CAST(grouping(airline, origin_airport, month) AS INTEGER) AS level,
       count(*) AS flights, avg(arrival_delay) AS avg_arrival_delay
FROM flights GROUP BY CUBE (airline, origin_airport, month)
"""


def delay_by_haul(flights: DataFrame) -> DataFrame:
    """Mean delays and cancellation rate for short, medium and long hauls."""
    return (
        flights.where(F.col("distance").isNotNull())
        .groupBy(haul_class("distance").alias("haul"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            (F.sum("cancelled") / F.count(F.lit(1))).alias("cancel_rate"),
            F.avg("departure_delay").alias("avg_departure_delay"),
            F.avg("arrival_delay").alias("avg_arrival_delay"),
        )
    )


DELAY_BY_HAUL_SQL = """
SELECT CASE WHEN distance < 500 THEN 'Short Haul' WHEN distance > 1500 THEN 'Long Haul' ELSE 'Medium Haul' END AS haul,
       count(*) AS flights, sum(cancelled) / count(*) AS cancel_rate,
       avg(departure_delay) AS avg_departure_delay, avg(arrival_delay) AS avg_arrival_delay
FROM flights WHERE distance IS NOT NULL GROUP BY 1
"""


def delay_cause_totals(flights: DataFrame) -> DataFrame:
    """Total minutes and flights with a positive value for each of the five causes, per carrier and month."""
    wide = flights.groupBy("airline", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(f"t_{c}") for c in DELAY_CAUSES],
        *[F.count_if(F.coalesce(F.col(c) > 0, F.lit(False))).alias(f"n_{c}") for c in DELAY_CAUSES],
    )
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("cause"), F.col(f"t_{c}").alias("total_minutes"), F.col(f"n_{c}").alias("flights_with_cause"))
            for c in DELAY_CAUSES
        ]
    )
    return wide.select("airline", "month", F.inline(pairs))


DELAY_CAUSE_TOTALS_SQL = " UNION ALL ".join(
    f"SELECT airline, month, '{c}' AS cause, CAST(coalesce(sum({c}), 0) AS BIGINT) AS total_minutes, "
    f"count(*) FILTER (WHERE {c} > 0) AS flights_with_cause FROM flights GROUP BY 1, 2"
    for c in DELAY_CAUSES
)


def taxi_time_by_airport(flights: DataFrame) -> DataFrame:
    """Per airport code: departures and mean taxi-out, arrivals and mean taxi-in.

    Both sides are reduced per code before the full outer join, so the join
    sees one row per code on each side.
    """
    out = flights.groupBy(F.col("origin_airport").alias("airport")).agg(
        F.count(F.lit(1)).alias("departures"), F.avg("taxi_out").alias("avg_taxi_out")
    )
    inn = flights.groupBy(F.col("destination_airport").alias("airport")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.avg("taxi_in").alias("avg_taxi_in")
    )
    return out.join(inn, "airport", "full").select(
        "airport",
        F.coalesce("departures", F.lit(0)).cast("long").alias("departures"),
        "avg_taxi_out",
        F.coalesce("arrivals", F.lit(0)).cast("long").alias("arrivals"),
        "avg_taxi_in",
    )


TAXI_TIME_BY_AIRPORT_SQL = """
WITH o AS (SELECT origin_airport AS airport, count(*) AS departures, avg(taxi_out) AS avg_taxi_out FROM flights GROUP BY 1),
     i AS (SELECT destination_airport AS airport, count(*) AS arrivals, avg(taxi_in) AS avg_taxi_in FROM flights GROUP BY 1)
SELECT coalesce(o.airport, i.airport) AS airport, coalesce(departures, 0) AS departures, avg_taxi_out,
       coalesce(arrivals, 0) AS arrivals, avg_taxi_in
FROM o FULL OUTER JOIN i ON o.airport = i.airport
"""


def exact_distinct_tails(flights: DataFrame) -> DataFrame:
    """Exact distinct non-null tail numbers and flights per carrier and month.

    Tails are first reduced to distinct (carrier, month, tail) rows, so the
    count never holds a group's values in one task.
    """
    per_tail = flights.groupBy("airline", "month", "tail_number").agg(F.count(F.lit(1)).alias("n"))
    return per_tail.groupBy("airline", "month").agg(
        F.count("tail_number").alias("tails"), F.sum("n").cast("long").alias("flights")
    )


EXACT_DISTINCT_TAILS_SQL = """
SELECT airline, month, count(DISTINCT tail_number) AS tails, count(*) AS flights FROM flights GROUP BY 1, 2
"""


def delay_cause_share(flights: DataFrame) -> DataFrame:
    """Each carrier's delay minutes by cause and the cause's share of the carrier's cause minutes.

    Five rows per carrier with cause minutes; share is null when the carrier
    has no cause minutes at all. Shares of a carrier add up to 1.
    """
    totals = flights.groupBy("airline").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in DELAY_CAUSES]
    )
    all_minutes = sum((F.col(c) for c in DELAY_CAUSES[1:]), F.col(DELAY_CAUSES[0]))
    long_form = totals.withColumn("_all", all_minutes).select(
        "airline",
        "_all",
        F.inline(F.array(*[F.struct(F.lit(c).alias("cause"), F.col(c).alias("minutes")) for c in DELAY_CAUSES])),
    )
    return long_form.select(
        "airline", "cause", "minutes", F.when(F.col("_all") > 0, F.col("minutes") / F.col("_all")).alias("share")
    )


DELAY_CAUSE_SHARE_SQL = " UNION ALL ".join(
    f"SELECT airline, '{c}' AS cause, CAST(coalesce(sum({c}), 0) AS BIGINT) AS minutes, "
    f"CASE WHEN coalesce(sum(air_system_delay), 0) + coalesce(sum(security_delay), 0) + coalesce(sum(airline_delay), 0) "
    f"+ coalesce(sum(late_aircraft_delay), 0) + coalesce(sum(weather_delay), 0) > 0 THEN coalesce(sum({c}), 0) / "
    f"(coalesce(sum(air_system_delay), 0) + coalesce(sum(security_delay), 0) + coalesce(sum(airline_delay), 0) "
    f"+ coalesce(sum(late_aircraft_delay), 0) + coalesce(sum(weather_delay), 0)) END AS share FROM flights GROUP BY airline"
    for c in DELAY_CAUSES
)

ON_TIME_GRACE_MINUTES = 15


def carrier_on_time_rate(flights: DataFrame, grace_minutes: int = ON_TIME_GRACE_MINUTES) -> DataFrame:
    """Per carrier and month: flights, measured arrivals, arrivals within the grace and the on-time rate.

    A measured arrival (non-null arrival delay) is on time when it is less
    than grace_minutes late; cancelled and diverted flights have no arrival
    delay and are counted only in flights. The rate is null without measured
    arrivals.
    """
    arr = F.col("arrival_delay")
    return (
        flights.groupBy("airline", "month")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count(arr).alias("measured"),
            F.count_if(F.coalesce(arr < grace_minutes, F.lit(False))).alias("on_time"),
        )
        .withColumn("on_time_rate", F.when(F.col("measured") > 0, F.col("on_time") / F.col("measured")))
    )


CARRIER_ON_TIME_RATE_SQL = """
SELECT airline, month, count(*) AS flights, count(arrival_delay) AS measured,
  count(*) FILTER (WHERE arrival_delay < 15) AS on_time,
  CASE WHEN count(arrival_delay) > 0 THEN (count(*) FILTER (WHERE arrival_delay < 15)) / count(arrival_delay) END AS on_time_rate
FROM flights GROUP BY 1, 2
"""
