"""Delay queries: above-average flights, monthly and weekday means, en-route growth.

Means ignore nulls and are null for a group without values. Every fact row
counts, repeated rows included, and codes are grouped by their exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.schema import DEFAULT_AIRLINE, DEFAULT_MONTH, DEFAULT_ORIGIN



def dep() -> Column:
    """The departure delay column."""
    return F.col("departure_delay")


def arr() -> Column:
    """The arrival delay column."""
    return F.col("arrival_delay")


def above_average_delays(flights: DataFrame, k: int = 10, compare_as_text: bool = False) -> DataFrame:
    """Top k flights whose departure and arrival delays both exceed their table-wide means.

    The two means come from one aggregate used as scalar subqueries, which
    Spark merges into a single pass, so the fact is scanned twice in all.
    With compare_as_text the ranking compares the delays' decimal text
    character by character, reproducing a ranking over string columns.
    """
    means = flights.agg(F.avg("departure_delay").alias("m_dep"), F.avg("arrival_delay").alias("m_arr"))
    kept = flights.select("airline", "flight_number", "departure_delay", "arrival_delay").where(
        (dep() > means.select("m_dep").scalar()) & (arr() > means.select("m_arr").scalar())
    )
    if compare_as_text:
        order = [dep().cast("string").desc(), arr().cast("string").desc()]
    else:
        order = [dep().desc(), arr().desc()]
    order += [F.col("airline").asc_nulls_last(), F.col("flight_number").asc_nulls_last()]
    return kept.orderBy(*order).limit(k)


ABOVE_AVERAGE_DELAYS_SQL = """
WITH m AS (SELECT avg(departure_delay) AS m_dep, avg(arrival_delay) AS m_arr FROM flights)
SELECT airline, flight_number, departure_delay, arrival_delay
FROM flights, m
WHERE departure_delay > m_dep AND arrival_delay > m_arr
ORDER BY departure_delay DESC, arrival_delay DESC, airline NULLS LAST, flight_number NULLS LAST
LIMIT 10
"""

ABOVE_AVERAGE_DELAYS_AS_TEXT_SQL = """
WITH m AS (SELECT avg(departure_delay) AS m_dep, avg(arrival_delay) AS m_arr FROM flights)
SELECT airline, flight_number, departure_delay, arrival_delay
FROM flights, m
WHERE departure_delay > m_dep AND arrival_delay > m_arr
ORDER BY CAST(departure_delay AS VARCHAR) COLLATE "C" DESC, CAST(arrival_delay AS VARCHAR) COLLATE "C" DESC,
         airline NULLS LAST, flight_number NULLS LAST
LIMIT 10
"""


def monthly_airline_delays(flights: DataFrame) -> DataFrame:
    """Mean departure and arrival delay per year, month and carrier code, ordered by those keys."""
    return (
        flights.groupBy("year", "month", "airline")
        .agg(
            F.avg("departure_delay").alias("avg_departure_delay"),
            F.avg("arrival_delay").alias("avg_arrival_delay"),
        )
        .orderBy("year", "month", "airline")
    )


MONTHLY_AIRLINE_DELAYS_SQL = """
SELECT year, month, airline, avg(departure_delay) AS avg_departure_delay,
       avg(arrival_delay) AS avg_arrival_delay
FROM flights GROUP BY year, month, airline ORDER BY year, month, airline
"""


def delay_grew_en_route(flights: DataFrame, airlines: DataFrame, compare_as_text: bool = False) -> DataFrame:
    """Flights that arrived later than they departed, with the carrier name, largest growth first.

    Rows whose carrier is not in the dimension are dropped (inner join). With
    compare_as_text the filter compares the delays' decimal text instead of
    their values; the order is by the numeric growth either way.
    """
    if compare_as_text:
        grew = arr().cast("string") > dep().cast("string")
    else:
        grew = arr() > dep()
    names = airlines.select(F.col("iata_code"), F.col("airline").alias("airline_name"))
    return (
        flights.select("airline", "flight_number", "arrival_delay", "departure_delay")
        .where(grew)
        .join(names, F.col("airline") == F.col("iata_code"), "inner")
        .orderBy((arr() - dep()).desc())
        .select("airline_name", "flight_number", "arrival_delay", "departure_delay")
    )


DELAY_GREW_EN_ROUTE_SQL = """
SELECT a.airline AS airline_name, f.flight_number, f.arrival_delay, f.departure_delay
FROM flights f JOIN airlines a ON f.airline = a.iata_code
WHERE f.arrival_delay > f.departure_delay
"""

DELAY_GREW_EN_ROUTE_AS_TEXT_SQL = """
SELECT a.airline AS airline_name, f.flight_number, f.arrival_delay, f.departure_delay
FROM flights f JOIN airlines a ON f.airline = a.iata_code
WHERE CAST(f.arrival_delay AS VARCHAR) COLLATE "C" > CAST(f.departure_delay AS VARCHAR) COLLATE "C"
"""


def early_departures(flights: DataFrame, airlines: DataFrame, k: int = 10) -> DataFrame:
    """The k early departures with the smallest scheduled_departure minus departure_delay.

    The rank subtracts minutes from the stored HHMM value, as the original
    analysis wrote it, so it mostly ranks by time of day.
    """
    names = airlines.select("iata_code", F.col("airline").alias("airline_name"))
    return (
        flights.select("airline", "flight_number", "scheduled_departure", "departure_delay")
        .where(dep() < 0)
        .join(names, F.col("airline") == F.col("iata_code"), "inner")
        .orderBy(
            (F.col("scheduled_departure") - dep()).asc(),
            F.col("airline_name").asc_nulls_last(),
            F.col("flight_number").asc_nulls_last(),
            F.col("scheduled_departure").asc_nulls_last(),
            dep().asc_nulls_last(),
        )
        .limit(k)
        .select("airline_name", "flight_number", "scheduled_departure", "departure_delay")
    )


EARLY_DEPARTURES_SQL = """
SELECT a.airline AS airline_name, f.flight_number, f.scheduled_departure, f.departure_delay
FROM flights f JOIN airlines a ON f.airline = a.iata_code
WHERE f.departure_delay < 0
ORDER BY f.scheduled_departure - f.departure_delay, airline_name NULLS LAST, f.flight_number NULLS LAST,
         f.scheduled_departure NULLS LAST, f.departure_delay NULLS LAST
LIMIT 10
"""

# Shortest HHMM difference per carrier name and flight number, over the named views
# `flight` and `airlines`. Codes are reduced first, then joined to names.
SHORTEST_TURNAROUND_VIEW_SQL = """
WITH per_code AS (
  SELECT airline, flight_number, MIN(arrival_time - departure_time) AS t
  FROM flight
  WHERE departure_time IS NOT NULL AND arrival_time IS NOT NULL
  GROUP BY airline, flight_number
)
SELECT COALESCE(a.airline, p.airline) AS airline_name, p.flight_number,
       MIN(p.t) AS shortest_turnaround_time
FROM per_code p LEFT JOIN airlines a ON p.airline = a.iata_code
GROUP BY COALESCE(a.airline, p.airline), p.flight_number
ORDER BY shortest_turnaround_time, airline_name NULLS LAST, flight_number NULLS LAST
LIMIT {k}
"""


# The same with clock minutes: the difference modulo a day, so an overnight flight counts
# its real duration.
SHORTEST_TURNAROUND_MINUTES_VIEW_SQL = SHORTEST_TURNAROUND_VIEW_SQL.replace(
    "MIN(arrival_time - departure_time)",
    "MIN(pmod((arrival_time DIV 100 * 60 + arrival_time % 100) - (departure_time DIV 100 * 60 + departure_time % 100), 1440))",
)


def shortest_turnaround(
    spark, flights: DataFrame, airlines: DataFrame, k: int = 10, clock_minutes: bool = False
) -> DataFrame:
    """The k carrier flight numbers with the smallest arrival_time minus departure_time.

    The difference is taken on the stored HHMM integers, so overnight flights
    give large negatives; with clock_minutes the times are turned into minutes
    and the difference is taken modulo a day. The tables are exposed as the
    views `flight` and `airlines` and the answer is SQL; a code without a name
    keeps its code.
    """
    from contrail.sources.sql import register_views

    register_views({"flights": flights, "airlines": airlines})
    sql = SHORTEST_TURNAROUND_MINUTES_VIEW_SQL if clock_minutes else SHORTEST_TURNAROUND_VIEW_SQL
    return spark.sql(sql.format(k=int(k)))


SHORTEST_TURNAROUND_SQL = """
WITH per_code AS (
  SELECT airline, flight_number, MIN(arrival_time - departure_time) AS t
  FROM flights WHERE departure_time IS NOT NULL AND arrival_time IS NOT NULL
  GROUP BY airline, flight_number
)
SELECT COALESCE(a.airline, p.airline) AS airline_name, p.flight_number,
       CAST(MIN(p.t) AS INTEGER) AS shortest_turnaround_time
FROM per_code p LEFT JOIN airlines a ON p.airline = a.iata_code
GROUP BY ALL
ORDER BY shortest_turnaround_time, airline_name NULLS LAST, flight_number NULLS LAST
LIMIT 10
"""


def weekday_arrival_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per day of week on typed flights, ordered by day of week."""
    return (
        flights.groupBy("day_of_week")
        .agg(F.avg("arrival_delay").alias("avg_delay"))
        .orderBy("day_of_week")
    )


WEEKDAY_ARRIVAL_DELAY_SQL = """
SELECT day_of_week, avg(arrival_delay) AS avg_delay FROM flights GROUP BY 1 ORDER BY 1
"""

CAUSES_BY_DAY = ["airline_delay", "late_aircraft_delay", "security_delay", "weather_delay"]


def daily_delay_causes(
    flights: DataFrame,
    airline: str = DEFAULT_AIRLINE,
    origin: str = DEFAULT_ORIGIN,
    month: int = DEFAULT_MONTH,
) -> DataFrame:
    """For one carrier, origin and month: mean minutes of four delay causes per day.

    air_system_delay is left out, as on the dashboard sheet. A day whose
    values are all null keeps its row with a null mean.
    """
    per_day = (
        flights.where(
            (F.col("airline") == airline) & (F.col("origin_airport") == origin) & (F.col("month") == month)
        )
        .groupBy("day")
        .agg(*[F.avg(c).alias(c) for c in CAUSES_BY_DAY])
    )
    return (
        per_day.unpivot("day", CAUSES_BY_DAY, "cause", "avg_minutes")
        .orderBy("day", "cause")
    )


DAILY_DELAY_CAUSES_SQL = " UNION ALL ".join(
    f"SELECT day, '{c}' AS cause, avg({c}) AS avg_minutes FROM flights "
    "WHERE airline = 'AA' AND origin_airport = 'JFK' AND month = 1 GROUP BY day"
    for c in CAUSES_BY_DAY
)


def monthly_taxi_times(flights: DataFrame) -> DataFrame:
    """Mean taxi-in and taxi-out minutes per carrier and month, years merged."""
    return flights.groupBy("airline", "month").agg(
        F.avg("taxi_in").alias("avg_taxi_in"), F.avg("taxi_out").alias("avg_taxi_out")
    )


MONTHLY_TAXI_TIMES_SQL = """
SELECT airline, month, avg(taxi_in) AS avg_taxi_in, avg(taxi_out) AS avg_taxi_out
FROM flights GROUP BY 1, 2
"""


def delay_histogram(flights: DataFrame, bin_minutes: int = 15) -> DataFrame:
    """Arrival delays per carrier in bins of bin_minutes; bin_start = width * floor(delay / width)."""
    return (
        flights.where(arr().isNotNull())
        .groupBy("airline", (F.floor(arr() / bin_minutes) * bin_minutes).cast("int").alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )


DELAY_HISTOGRAM_SQL = """
SELECT airline, CAST(15 * floor(arrival_delay / 15) AS INTEGER) AS bin_start, count(*) AS flights
FROM flights WHERE arrival_delay IS NOT NULL GROUP BY 1, 2
"""


def nearest_rank(n, percent: int):
    """ceil(percent / 100 * n) in integer arithmetic, free of floating-point rounding."""
    return F.floor((n * percent + 99) / 100)


def delay_percentiles(flights: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of arrival delay per carrier.

    The values are first counted per (carrier, delay); the percentile is then
    read off the running count of that small histogram. A carrier with a huge
    share of the rows therefore costs no more than its number of distinct
    delay values, and nothing is collected per group.
    """
    from pyspark.sql import Window

    hist = flights.where(arr().isNotNull()).groupBy("airline", "arrival_delay").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("airline").orderBy("arrival_delay").rowsBetween(Window.unboundedPreceding, 0)
    run = hist.withColumn("cum", F.sum("c").over(w)).withColumn(
        "n", F.sum("c").over(Window.partitionBy("airline"))
    )
    r50, r90 = nearest_rank(F.col("n"), 50), nearest_rank(F.col("n"), 90)
    return run.groupBy("airline").agg(
        F.first("n").alias("n"),
        F.min(F.when(F.col("cum") >= r50, F.col("arrival_delay"))).alias("p50_arrival_delay"),
        F.min(F.when(F.col("cum") >= r90, F.col("arrival_delay"))).alias("p90_arrival_delay"),
    )


DELAY_PERCENTILES_SQL = """
WITH v AS (
  SELECT airline, arrival_delay,
         row_number() OVER (PARTITION BY airline ORDER BY arrival_delay) AS rn,
         count(*) OVER (PARTITION BY airline) AS n
  FROM flights WHERE arrival_delay IS NOT NULL
)
SELECT airline, max(n) AS n,
       min(arrival_delay) FILTER (WHERE rn >= (n * 50 + 99) // 100) AS p50_arrival_delay,
       min(arrival_delay) FILTER (WHERE rn >= (n * 90 + 99) // 100) AS p90_arrival_delay
FROM v GROUP BY airline
"""
