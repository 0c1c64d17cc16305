"""Route queries: dashboard counts for a route-day, route scorecards and route rankings.

A route-day is equality on origin, destination, month and day in any year;
the selection adds the carrier. Counts of a predicate treat a null as false,
so an empty selection gives 0 rather than null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.schema import DEFAULT_AIRLINE, DEFAULT_DAY, DEFAULT_DESTINATION, DEFAULT_MONTH, DEFAULT_ORIGIN



def dep() -> Column:
    """The departure delay column."""
    return F.col("departure_delay")


def arr() -> Column:
    """The arrival delay column."""
    return F.col("arrival_delay")



def scorecard_counts() -> list[tuple[str, Column]]:
    """The seven dashboard counts and the predicate each one counts."""
    return [
        ("cancelled_flights", F.col("cancelled") == 1),
        ("diverted_flights", F.col("diverted") == 1),
        ("late_arrivals", arr() > 0),
        ("late_departures", dep() > 0),
        ("early_arrivals", arr() < 0),
        ("early_departures", dep() < 0),
        ("on_time_flights", (dep() == 0) & (arr() == 0)),
    ]
SCORECARD_KEYS = ["origin_airport", "destination_airport", "month", "day", "airline"]


def scorecard_aggregates() -> list[Column]:
    """The seven dashboard counts as aggregate columns; a null predicate counts as false."""
    return [F.count_if(F.coalesce(pred, F.lit(False))).alias(name) for name, pred in scorecard_counts()]


def route_day(
    flights: DataFrame, origin: str, destination: str, month: int, day: int, year: int | None = None
) -> DataFrame:
    """Rows of one route on one month and day, in any year unless year is given."""
    cond = (
        (F.col("origin_airport") == origin)
        & (F.col("destination_airport") == destination)
        & (F.col("month") == month)
        & (F.col("day") == day)
    )
    if year is not None:
        cond = cond & (F.col("year") == year)
    return flights.where(cond)


def selection(
    flights: DataFrame,
    origin: str = DEFAULT_ORIGIN,
    destination: str = DEFAULT_DESTINATION,
    airline: str = DEFAULT_AIRLINE,
    month: int = DEFAULT_MONTH,
    day: int = DEFAULT_DAY,
    year: int | None = None,
) -> DataFrame:
    """Rows of one carrier on one route-day. The filter reaches the Parquet scan."""
    return route_day(flights, origin, destination, month, day, year).where(F.col("airline") == airline)


def route_kpis(flights: DataFrame, **sel) -> DataFrame:
    """All seven dashboard counts of a selection in one pass: one row, zeros when empty."""
    return selection(flights, **sel).agg(*scorecard_aggregates())


def _kpi(name: str):
    def kpi(flights: DataFrame, **sel) -> DataFrame:
        return route_kpis(flights, **sel).select(name)

    kpi.__name__ = f"kpi_{name}"
    kpi.__doc__ = f"The dashboard count `{name}` for one carrier on one route-day (0 when empty)."
    return kpi


kpi_cancelled = _kpi("cancelled_flights")
kpi_diverted = _kpi("diverted_flights")
kpi_late_arrivals = _kpi("late_arrivals")
kpi_late_departures = _kpi("late_departures")
kpi_early_arrivals = _kpi("early_arrivals")
kpi_early_departures = _kpi("early_departures")
kpi_on_time = _kpi("on_time_flights")

_SEL_SQL = (
    "origin_airport = 'JFK' AND destination_airport = 'LAX' AND airline = 'AA' AND month = 1 AND day = 15"
)
KPI_SQL = {
    "cancelled_flights": f"SELECT count(*) FILTER (WHERE cancelled = 1) AS cancelled_flights FROM flights WHERE {_SEL_SQL}",
    "diverted_flights": f"SELECT count(*) FILTER (WHERE diverted = 1) AS diverted_flights FROM flights WHERE {_SEL_SQL}",
    "late_arrivals": f"SELECT count(*) FILTER (WHERE arrival_delay > 0) AS late_arrivals FROM flights WHERE {_SEL_SQL}",
    "late_departures": f"SELECT count(*) FILTER (WHERE departure_delay > 0) AS late_departures FROM flights WHERE {_SEL_SQL}",
    "early_arrivals": f"SELECT count(*) FILTER (WHERE arrival_delay < 0) AS early_arrivals FROM flights WHERE {_SEL_SQL}",
    "early_departures": f"SELECT count(*) FILTER (WHERE departure_delay < 0) AS early_departures FROM flights WHERE {_SEL_SQL}",
    "on_time_flights": f"SELECT count(*) FILTER (WHERE departure_delay = 0 AND arrival_delay = 0) AS on_time_flights FROM flights WHERE {_SEL_SQL}",
}


def route_scorecard(flights: DataFrame) -> DataFrame:
    """The seven dashboard counts for every carrier, route, month and day at once.

    One aggregate with map-side partial counts, so a hot route-day is combined
    before the shuffle. For any selection its row equals the route_kpis answer.
    """
    return flights.groupBy(*SCORECARD_KEYS).agg(*scorecard_aggregates())


ROUTE_SCORECARD_SQL = """
SELECT origin_airport, destination_airport, month, day, airline,
  count(*) FILTER (WHERE cancelled = 1) AS cancelled_flights,
  count(*) FILTER (WHERE diverted = 1) AS diverted_flights,
  count(*) FILTER (WHERE arrival_delay > 0) AS late_arrivals,
  count(*) FILTER (WHERE departure_delay > 0) AS late_departures,
  count(*) FILTER (WHERE arrival_delay < 0) AS early_arrivals,
  count(*) FILTER (WHERE departure_delay < 0) AS early_departures,
  count(*) FILTER (WHERE departure_delay = 0 AND arrival_delay = 0) AS on_time_flights
FROM flights GROUP BY 1, 2, 3, 4, 5
"""

# Flights of a route (and month) counted per carrier name, keeping only flights whose
# airports and carrier are all in their dimensions. :origin, :destination and :month are
# bound parameters; {flights}, {airports} and {airlines} are the tables.
ROUTE_FLAG_COUNT_TEMPLATE = """
SELECT a.airline AS airline_name, COUNT(*) AS flights
FROM {{flights}} f
JOIN {{airlines}} a ON f.airline = a.iata_code
WHERE f.{flag} = 1
  AND f.origin_airport = :origin AND f.destination_airport = :destination {month_test}
  AND f.origin_airport IN (SELECT airport_code FROM {{airports}})
  AND f.destination_airport IN (SELECT airport_code FROM {{airports}})
GROUP BY a.airline
"""


def route_cancellations(
    spark: SparkSession,
    flights: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
    origin: str = DEFAULT_ORIGIN,
    destination: str = DEFAULT_DESTINATION,
    month: int = DEFAULT_MONTH,
) -> DataFrame:
    """Cancelled flights on one route in one month per carrier name, known keys only.

    The route and month are bound parameters of the SQL text, never spliced in.
    """
    sql = ROUTE_FLAG_COUNT_TEMPLATE.format(flag="cancelled", month_test="AND f.month = :month")
    return spark.sql(
        sql,
        args={"origin": origin, "destination": destination, "month": month},
        flights=flights,
        airports=airports,
        airlines=airlines,
    )


def route_diversions(
    spark: SparkSession,
    flights: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
    origin: str = DEFAULT_ORIGIN,
    destination: str = DEFAULT_DESTINATION,
) -> DataFrame:
    """Diverted flights on one route over all months per carrier name, known keys only."""
    sql = ROUTE_FLAG_COUNT_TEMPLATE.format(flag="diverted", month_test="")
    return spark.sql(
        sql,
        args={"origin": origin, "destination": destination},
        flights=flights,
        airports=airports,
        airlines=airlines,
    )


def _route_flag_oracle(flag: str, month_test: str) -> str:
    return f"""
SELECT a.airline AS airline_name, count(*) AS flights
FROM flights f JOIN airlines a ON f.airline = a.iata_code
WHERE f.{flag} = 1 AND f.origin_airport = 'JFK' AND f.destination_airport = 'LAX' {month_test}
  AND f.origin_airport IN (SELECT airport_code FROM airports)
  AND f.destination_airport IN (SELECT airport_code FROM airports)
GROUP BY a.airline
"""


ROUTE_CANCELLATIONS_SQL = _route_flag_oracle("cancelled", "AND f.month = 1")
ROUTE_DIVERSIONS_SQL = _route_flag_oracle("diverted", "")


def route_air_time(
    flights: DataFrame,
    origin: str = DEFAULT_ORIGIN,
    destination: str = DEFAULT_DESTINATION,
    month: int = DEFAULT_MONTH,
    day: int = DEFAULT_DAY,
) -> DataFrame:
    """Mean air time per carrier on one route-day, fastest first, a null mean last."""
    return (
        route_day(flights, origin, destination, month, day)
        .groupBy("airline")
        .agg(F.avg("air_time").alias("avg_air_time"))
        .orderBy(F.col("avg_air_time").asc_nulls_last(), F.col("airline").asc_nulls_last())
    )


ROUTE_AIR_TIME_SQL = """
SELECT airline, avg(air_time) AS avg_air_time FROM flights
WHERE origin_airport = 'JFK' AND destination_airport = 'LAX' AND month = 1 AND day = 15
GROUP BY airline ORDER BY avg_air_time NULLS LAST, airline
"""


def route_airlines(
    flights: DataFrame,
    origin: str = DEFAULT_ORIGIN,
    destination: str = DEFAULT_DESTINATION,
    month: int = DEFAULT_MONTH,
    day: int = DEFAULT_DAY,
) -> DataFrame:
    """Distinct carriers with at least one scheduled flight on one route-day."""
    return route_day(flights, origin, destination, month, day).select("airline").distinct()


ROUTE_AIRLINES_SQL = """
SELECT DISTINCT airline FROM flights
WHERE origin_airport = 'JFK' AND destination_airport = 'LAX' AND month = 1 AND day = 15
"""


def route_monthly_performance(flights: DataFrame) -> DataFrame:
    """Per route and month: flights, cancellations, diversions, late arrivals and mean delays."""
    return flights.groupBy("origin_airport", "destination_airport", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("cancelled").cast("long").alias("cancelled_flights"),
        F.sum("diverted").cast("long").alias("diverted_flights"),
        F.count_if(F.coalesce(arr() > 0, F.lit(False))).alias("late_arrivals"),
        F.avg("departure_delay").alias("avg_departure_delay"),
        F.avg("arrival_delay").alias("avg_arrival_delay"),
    )


ROUTE_MONTHLY_PERFORMANCE_SQL = """
SELECT origin_airport, destination_airport, month, count(*) AS flights,
  CAST(sum(cancelled) AS BIGINT) AS cancelled_flights, CAST(sum(diverted) AS BIGINT) AS diverted_flights,
  count(*) FILTER (WHERE arrival_delay > 0) AS late_arrivals,
  avg(departure_delay) AS avg_departure_delay, avg(arrival_delay) AS avg_arrival_delay
FROM flights GROUP BY 1, 2, 3
"""


def route_popularity(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest directed routes by scheduled flights, ranked 1..k.

    Routes are counted with partial aggregation; the ranking then runs on the
    per-route counts, never on the fact rows.
    """
    counts = flights.groupBy("origin_airport", "destination_airport").agg(F.count(F.lit(1)).alias("flights"))
    top = counts.orderBy(F.col("flights").desc(), "origin_airport", "destination_airport").limit(k)
    w = Window.orderBy(F.col("flights").desc(), "origin_airport", "destination_airport")
    return top.withColumn("route_rank", F.row_number().over(w))


ROUTE_POPULARITY_SQL = """
SELECT origin_airport, destination_airport, flights,
       CAST(row_number() OVER (ORDER BY flights DESC, origin_airport, destination_airport) AS INTEGER) AS route_rank
FROM (SELECT origin_airport, destination_airport, count(*) AS flights FROM flights GROUP BY 1, 2)
ORDER BY route_rank LIMIT 10
"""


def route_competition(flights: DataFrame) -> DataFrame:
    """Carriers per directed route and the Herfindahl index of their flight shares (0..10000)."""
    per_carrier = flights.groupBy("origin_airport", "destination_airport", "airline").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_carrier.groupBy("origin_airport", "destination_airport").agg(
        F.sum("n").alias("flights"),
        F.count(F.lit(1)).alias("carriers"),
        (F.sum(F.col("n") * F.col("n")) * 10000.0 / F.pow(F.sum("n"), 2)).alias("hhi"),
    )


ROUTE_COMPETITION_SQL = """
WITH c AS (SELECT origin_airport, destination_airport, airline, count(*) AS n FROM flights GROUP BY 1, 2, 3)
SELECT origin_airport, destination_airport, CAST(sum(n) AS BIGINT) AS flights, count(*) AS carriers,
       sum(power(100.0 * n / t, 2)) AS hhi
FROM (SELECT *, sum(n) OVER (PARTITION BY origin_airport, destination_airport) AS t FROM c)
GROUP BY 1, 2
"""


def schedule_padding(flights: DataFrame) -> DataFrame:
    """Mean scheduled minus actual elapsed time per carrier and route, over measured rows."""
    measured = flights.where(F.col("scheduled_time").isNotNull() & F.col("elapsed_time").isNotNull())
    return measured.groupBy("airline", "origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("measured"),
        F.avg(F.col("scheduled_time") - F.col("elapsed_time")).alias("avg_padding"),
    )


SCHEDULE_PADDING_SQL = """
SELECT airline, origin_airport, destination_airport, count(*) AS measured,
       avg(scheduled_time - elapsed_time) AS avg_padding
FROM flights WHERE scheduled_time IS NOT NULL AND elapsed_time IS NOT NULL GROUP BY 1, 2, 3
"""


def carrier_airport_share(flights: DataFrame) -> DataFrame:
    """Each carrier's share of departures at each origin airport, ranked within the airport.

    The window runs over the per-(airport, carrier) counts, at most one row per
    carrier for each airport, however many flights the airport has.
    """
    counts = flights.groupBy("origin_airport", "airline").agg(F.count(F.lit(1)).alias("departures"))
    at_airport = Window.partitionBy("origin_airport")
    ranked = Window.partitionBy("origin_airport").orderBy(F.col("departures").desc(), F.col("airline").asc())
    return counts.select(
        "origin_airport",
        "airline",
        "departures",
        (F.col("departures") * 100.0 / F.sum("departures").over(at_airport)).alias("pct_of_airport"),
        F.row_number().over(ranked).alias("carrier_rank"),
    )


CARRIER_AIRPORT_SHARE_SQL = """
WITH c AS (SELECT origin_airport, airline, count(*) AS departures FROM flights GROUP BY 1, 2)
SELECT origin_airport, airline, departures,
  departures * 100.0 / sum(departures) OVER (PARTITION BY origin_airport) AS pct_of_airport,
  CAST(row_number() OVER (PARTITION BY origin_airport ORDER BY departures DESC, airline) AS INTEGER) AS carrier_rank
FROM c
"""


def airport_delay_rank(flights: DataFrame) -> DataFrame:
    """Origin airports ranked by mean departure delay within each month (ties share a rank)."""
    per_airport = (
        flights.where(dep().isNotNull())
        .groupBy("month", "origin_airport")
        .agg(F.avg("departure_delay").alias("avg_departure_delay"), F.count(F.lit(1)).alias("departures"))
    )
    w = Window.partitionBy("month").orderBy(F.col("avg_departure_delay").desc())
    return per_airport.withColumn("delay_rank", F.rank().over(w))


AIRPORT_DELAY_RANK_SQL = """
WITH a AS (SELECT month, origin_airport, avg(departure_delay) AS avg_departure_delay, count(*) AS departures
           FROM flights WHERE departure_delay IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY avg_departure_delay DESC) AS INTEGER) AS delay_rank FROM a
"""


def hour_of(hhmm: str) -> Column:
    """Hour of an HHMM column, 2400 as hour 0."""
    from contrail.functions.clock import departure_hour

    return departure_hour(hhmm)


def hourly_departure_profile(flights: DataFrame) -> DataFrame:
    """Flights, cancellations and mean departure delay by scheduled departure hour."""
    return flights.groupBy(hour_of("scheduled_departure").alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("cancelled").cast("long").alias("cancelled_flights"),
        F.avg("departure_delay").alias("avg_departure_delay"),
    )


HOURLY_DEPARTURE_PROFILE_SQL = """
SELECT CAST((scheduled_departure // 100) % 24 AS INTEGER) AS hour, count(*) AS flights,
       CAST(sum(cancelled) AS BIGINT) AS cancelled_flights, avg(departure_delay) AS avg_departure_delay
FROM flights GROUP BY 1
"""


def weekday_hour_delay(flights: DataFrame) -> DataFrame:
    """Flights and mean arrival delay for each day of week and scheduled departure hour."""
    return flights.groupBy("day_of_week", hour_of("scheduled_departure").alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg("arrival_delay").alias("avg_arrival_delay")
    )


WEEKDAY_HOUR_DELAY_SQL = """
SELECT day_of_week, CAST((scheduled_departure // 100) % 24 AS INTEGER) AS hour, count(*) AS flights,
       avg(arrival_delay) AS avg_arrival_delay
FROM flights GROUP BY 1, 2
"""


def carrier_punctuality(flights: DataFrame) -> DataFrame:
    """Per carrier and month, the share of measured arrivals that were late by any positive delay."""
    return (
        flights.groupBy("airline", "month")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count("arrival_delay").alias("measured"),
            F.count_if(F.coalesce(arr() > 0, F.lit(False))).alias("late_arrivals"),
        )
        .withColumn(
            "late_share",
            F.when(F.col("measured") > 0, F.col("late_arrivals") / F.col("measured")),
        )
    )


CARRIER_PUNCTUALITY_SQL = """
SELECT airline, month, count(*) AS flights, count(arrival_delay) AS measured,
  count(*) FILTER (WHERE arrival_delay > 0) AS late_arrivals,
  CASE WHEN count(arrival_delay) > 0 THEN (count(*) FILTER (WHERE arrival_delay > 0)) / count(arrival_delay) END AS late_share
FROM flights GROUP BY 1, 2
"""


def monthly_volume_trend(flights: DataFrame) -> DataFrame:
    """Flights and mean arrival delay per month, share of the year and change from the previous month.

    Windows run over the per-month rows only (at most twelve per year).
    """
    months = flights.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("arrival_delay").alias("avg_arrival_delay")
    )
    by_year = Window.partitionBy("year")
    ordered = Window.partitionBy("year").orderBy("month")
    prev_month = F.lag("month").over(ordered)
    prev_flights = F.lag("flights").over(ordered)
    return months.select(
        "year",
        "month",
        "flights",
        (F.col("flights") / F.sum("flights").over(by_year)).alias("share_of_year"),
        "avg_arrival_delay",
        F.when(prev_month == F.col("month") - 1, F.col("flights") - prev_flights).alias("change_from_previous"),
    )


MONTHLY_VOLUME_TREND_SQL = """
WITH m AS (SELECT year, month, count(*) AS flights, avg(arrival_delay) AS avg_arrival_delay FROM flights GROUP BY 1, 2)
SELECT a.year, a.month, a.flights, a.flights / sum(a.flights) OVER (PARTITION BY a.year) AS share_of_year,
       a.avg_arrival_delay, a.flights - b.flights AS change_from_previous
FROM m a LEFT JOIN m b ON a.year = b.year AND b.month = a.month - 1
"""


def route_delay_trend(flights: DataFrame) -> DataFrame:
    """Per directed route and week: flights, mean arrival delay and its change from the week before.

    week_start is the Monday of the flight date's week. The change is null
    when the route had no flights in the previous week. The window runs over
    one route's weeks only, at most 53 rows a year.
    """
    from contrail.functions.clock import flight_date

    week = F.date_trunc("week", flight_date()).cast("date")
    weeks = flights.groupBy("origin_airport", "destination_airport", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg("arrival_delay").alias("avg_arrival_delay")
    )
    w = Window.partitionBy("origin_airport", "destination_airport").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev_delay = F.lag("avg_arrival_delay").over(w)
    return weeks.withColumn(
        "change_from_previous_week",
        F.when(F.date_add(prev_week, 7) == F.col("week_start"), F.col("avg_arrival_delay") - prev_delay),
    )


ROUTE_DELAY_TREND_SQL = """
WITH w AS (
  SELECT origin_airport, destination_airport, CAST(date_trunc('week', make_date(year, month, day)) AS DATE) AS week_start,
         count(*) AS flights, avg(arrival_delay) AS avg_arrival_delay
  FROM flights GROUP BY 1, 2, 3)
SELECT a.*, a.avg_arrival_delay - b.avg_arrival_delay AS change_from_previous_week
FROM w a LEFT JOIN w b ON a.origin_airport = b.origin_airport AND a.destination_airport = b.destination_airport
  AND b.week_start = a.week_start - INTERVAL 7 DAY
"""
