"""Cancellation queries: per city, per carrier and reason, reason shares and disrupted days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.schema import DEFAULT_AIRLINE, DEFAULT_MONTH, REASON_LABELS

REASON_COLUMNS = [("A", "carrier"), ("B", "weather"), ("C", "national_air_system"), ("D", "security")]


def _is_reason(code: str):
    return F.coalesce(F.col("cancellation_reason") == code, F.lit(False))


def city_cancellations(
    flights: DataFrame, airports: DataFrame, airline: str = DEFAULT_AIRLINE, month: int = DEFAULT_MONTH
) -> DataFrame:
    """For one carrier and month: cancellations per origin city with a count per reason.

    Counts are taken per origin code before the airport join, so only one row
    per code meets the dimension. Unknown origins form their own null group;
    only places with at least one cancellation are kept.
    """
    per_code = (
        flights.where((F.col("airline") == airline) & (F.col("month") == month))
        .groupBy("origin_airport")
        .agg(
            F.sum("cancelled").alias("cancelled_flights"),
            *[F.count_if(_is_reason(code)).alias(name) for code, name in REASON_COLUMNS],
        )
    )
    places = airports.select(F.col("airport_code"), "country", "state", "city")
    joined = per_code.join(places, per_code["origin_airport"] == places["airport_code"], "left")
    return (
        joined.groupBy("country", "state", "city")
        .agg(
            F.sum("cancelled_flights").cast("long").alias("cancelled_flights"),
            *[F.sum(name).cast("long").alias(name) for _, name in REASON_COLUMNS],
        )
        .where(F.col("cancelled_flights") >= 1)
    )


CITY_CANCELLATIONS_SQL = """
SELECT a.country, a.state, a.city, CAST(sum(f.cancelled) AS BIGINT) AS cancelled_flights,
  count(*) FILTER (WHERE f.cancellation_reason = 'A') AS carrier,
  count(*) FILTER (WHERE f.cancellation_reason = 'B') AS weather,
  count(*) FILTER (WHERE f.cancellation_reason = 'C') AS national_air_system,
  count(*) FILTER (WHERE f.cancellation_reason = 'D') AS security
FROM flights f LEFT JOIN airports a ON f.origin_airport = a.airport_code
WHERE f.airline = 'AA' AND f.month = 1
GROUP BY 1, 2, 3 HAVING sum(f.cancelled) >= 1
"""


def airline_cancellation_reasons(flights: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """Cancellations per carrier and reason label in one month, zero rows included.

    The month test sits inside each count, so every carrier in the table gets
    all four reasons. The reason code is tested, not the cancelled flag.
    """
    counts = flights.groupBy("airline").agg(
        *[
            F.count_if(F.coalesce((F.col("month") == month) & (F.col("cancellation_reason") == code), F.lit(False)))
            .alias(label)
            for code, label in REASON_LABELS
        ]
    )
    return counts.unpivot("airline", [label for _, label in REASON_LABELS], "reason", "flights")


AIRLINE_CANCELLATION_REASONS_SQL = " UNION ALL ".join(
    f"SELECT airline, '{label}' AS reason, count(*) FILTER (WHERE month = 1 AND cancellation_reason = '{code}') "
    "AS flights FROM flights GROUP BY airline"
    for code, label in REASON_LABELS
)


def cancellation_reason_share(flights: DataFrame) -> DataFrame:
    """Per month, cancellations by reason code and each reason's share of the month."""
    counts = (
        flights.where(F.col("cancelled") == 1)
        .groupBy("month", "cancellation_reason")
        .agg(F.count(F.lit(1)).alias("cancelled_flights"))
    )
    month_total = F.sum("cancelled_flights").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("cancelled_flights") / month_total)


CANCELLATION_REASON_SHARE_SQL = """
SELECT month, cancellation_reason, count(*) AS cancelled_flights,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM flights WHERE cancelled = 1 GROUP BY 1, 2
"""


def disrupted_airport_days(flights: DataFrame, min_departures: int = 5, threshold: float = 0.2) -> DataFrame:
    """Airport-days with at least min_departures and a cancelled share of at least threshold."""
    days = flights.groupBy("origin_airport", "year", "month", "day").agg(
        F.count(F.lit(1)).alias("departures"),
        F.sum("cancelled").cast("long").alias("cancelled_flights"),
        F.count_if(_is_reason("B")).alias("weather_cancellations"),
    )
    return (
        days.withColumn("cancel_share", F.col("cancelled_flights") / F.col("departures"))
        .where((F.col("departures") >= min_departures) & (F.col("cancel_share") >= threshold))
        .select(
            "origin_airport", "year", "month", "day", "departures", "cancelled_flights", "cancel_share",
            "weather_cancellations",
        )
    )


DISRUPTED_AIRPORT_DAYS_SQL = """
SELECT origin_airport, year, month, day, count(*) AS departures, CAST(sum(cancelled) AS BIGINT) AS cancelled_flights,
       sum(cancelled) / count(*) AS cancel_share,
       count(*) FILTER (WHERE cancellation_reason = 'B') AS weather_cancellations
FROM flights GROUP BY 1, 2, 3, 4
HAVING count(*) >= 5 AND sum(cancelled) / count(*) >= 0.2
"""
