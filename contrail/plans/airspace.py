"""When take-offs and landings are densest at each airport."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.clock import clock_minutes, flight_date
from contrail.operators.latest import one_per_key

DAY = 1440


def airport_peak_load(flights: DataFrame, minutes: int = 60) -> DataFrame:
    """Per airport: its take-offs and landings, the most within `minutes`, and when that stretch first starts.

    Flights count once per id; a movement without a known time doesn't count. Movements are first
    counted per airport and minute. Each day of an airport is then a window of its own, which also holds the
    next day's first minutes, so a busy airport is split over many tasks and no stretch across midnight is missed.
    """
    columns = ["id", "year", "month", "day", "scheduled_departure", "departure_delay", "taxi_out", "air_time", "origin_airport", "destination_airport"]
    legs = one_per_key(flights.select(*columns), "id")
    scheduled = F.datediff(flight_date(), F.lit("1970-01-01").cast("date")) * DAY + clock_minutes("scheduled_departure")
    off = scheduled + F.col("departure_delay") + F.col("taxi_out")
    moves = F.array(
        F.struct(F.col("origin_airport").alias("airport"), off.alias("minute")),
        F.struct(F.col("destination_airport").alias("airport"), (off + F.col("air_time")).alias("minute")),
    )
    counted = (
        legs.select(F.inline(moves)).where(F.col("airport").isNotNull() & F.col("minute").isNotNull())
        .groupBy("airport", "minute").agg(F.count(F.lit(1)).alias("n"))
    )
    own = F.floor(F.col("minute") / DAY)
    days = F.array_distinct(F.array(own, F.floor((F.col("minute") - (minutes - 1)) / DAY)))
    ahead = Window.partitionBy("airport", "window_day").orderBy("minute").rangeBetween(0, minutes - 1)
    within = counted.withColumn("window_day", F.explode(days)).withColumn("load", F.sum("n").over(ahead)).where(F.col("window_day") == own)
    peak = F.max(F.struct("load", (-F.col("minute")).alias("before")))
    return within.groupBy("airport").agg(F.sum("n").alias("movements"), peak.alias("peak")).select(
        "airport", "movements", F.col("peak.load").alias("peak_movements"),
        F.timestamp_add("MINUTE", -F.col("peak.before"), F.lit("1970-01-01").cast("timestamp_ntz")).alias("peak_start"),
    )


AIRPORT_PEAK_LOAD_SQL = """
WITH l AS (SELECT DISTINCT * FROM flights),
o AS (SELECT *, make_timestamp(year, month, day, 0, 0, 0)
        + to_minutes((scheduled_departure // 100 * 60 + scheduled_departure % 100) % 1440 + departure_delay + taxi_out) AS off FROM l),
m AS (SELECT origin_airport AS airport, off AS t FROM o WHERE off IS NOT NULL
      UNION ALL SELECT destination_airport, off + to_minutes(air_time) FROM o WHERE off IS NOT NULL AND air_time IS NOT NULL),
w AS (SELECT airport, t, count(*) OVER (PARTITION BY airport ORDER BY t RANGE BETWEEN CURRENT ROW AND INTERVAL 59 MINUTES FOLLOWING) AS n FROM m)
SELECT airport, count(*) AS movements, max(n) AS peak_movements, arg_min(t, (-n, t)) AS peak_start FROM w GROUP BY airport
"""
