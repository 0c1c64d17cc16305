"""How certain it is that one carrier is more punctual than another.

Flights of one date share its weather, so dates are what chance deals. A draw takes as
many dates as there are, each at random from all of them. Which ones follows from a hash of the draw and
the place in it, so every run draws the same dates, however the flights are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.clock import flight_date
from contrail.operators.latest import one_per_key

# The share of draws is within 0.03 of that of all possible draws, with a certainty of over 99.9%.
DRAWS = 4000


def carrier_rank_certainty(flights: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Per ordered pair of carriers: both mean arrival delays, and the share of draws in which the first one's is lower.

    Equal means count one half. Draws without a flight of either carrier don't count; certainty is null if none is left.
    """
    measured = flights.where(F.col("arrival_delay").isNotNull()).select("id", "airline", flight_date().alias("date"), "arrival_delay")
    daily = one_per_key(measured, "id").groupBy("airline", "date").agg(F.count(F.lit(1)).alias("n"), F.sum("arrival_delay").alias("minutes")).checkpoint()
    # One row per date, numbered in order.
    dates = daily.select("date").distinct().withColumn("place", F.row_number().over(Window.orderBy("date")) - 1)
    count = dates.count()
    picks = daily.sparkSession.range(draws * count).select(
        F.floor(F.col("id") / max(1, count)).alias("draw"), F.pmod(F.xxhash64("id"), F.lit(max(1, count))).cast("int").alias("place")
    )
    times = picks.groupBy("draw", "place").agg(F.count(F.lit(1)).alias("times"))
    drawn = times.join(dates.join(daily, "date").select("place", "airline", "n", "minutes"), "place").groupBy("draw", "airline").agg(
        F.sum(F.col("n") * F.col("times")).alias("n"), F.sum(F.col("minutes") * F.col("times")).alias("minutes")
    )
    other = drawn.select("draw", F.col("airline").alias("other_airline"), F.col("n").alias("other_n"), F.col("minutes").alias("other_minutes"))
    # The means are compared as fractions of whole numbers.
    one, two = F.col("minutes") * F.col("other_n"), F.col("other_minutes") * F.col("n")
    ahead = drawn.join(other, "draw").where(F.col("airline") != F.col("other_airline")).groupBy("airline", "other_airline").agg(
        F.avg(F.when(one < two, 1.0).when(one == two, 0.5).otherwise(0.0)).alias("certainty")
    )
    means = daily.groupBy("airline").agg((F.sum("minutes") / F.sum("n")).alias("avg_arrival_delay"))
    others = means.select(F.col("airline").alias("other_airline"), F.col("avg_arrival_delay").alias("other_avg_arrival_delay"))
    pairs = means.join(others, F.col("airline") != F.col("other_airline"))
    return pairs.join(ahead, ["airline", "other_airline"], "left").select("airline", "other_airline", "avg_arrival_delay", "other_avg_arrival_delay", "certainty")
