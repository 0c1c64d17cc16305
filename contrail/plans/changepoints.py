"""When a route's usual arrival delay shifted, and by how much.

Flights are summed per route and week first, so a route is a short series of weeks however many flights it has.
Its best cutting into periods is found by dynamic programming over the weeks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.clock import flight_date
from contrail.operators.latest import one_per_key

ROUTE = ["origin_airport", "destination_airport"]
LEAST_FLIGHTS = 30


def best_periods(flights: np.ndarray, minutes: np.ndarray, squares: np.ndarray, least: int = LEAST_FLIGHTS) -> list[int]:
    """The weeks at which periods start in the cutting with the lowest cost; the first is week 0.

    The arguments are each week's number of delays, their sum and their sum of squares. The cost is the squared distance of
    all delays from their period's mean, plus 2 ln(n) times the variance of all n delays for each period. A period has
    at least `least` flights. Equal costs go to the cutting with fewer periods.
    """
    n, total, square = (np.r_[0, np.cumsum(x)].astype(float) for x in (flights, minutes, squares))
    weeks = len(flights)
    if n[-1] < 2 * least:
        return [0]
    spread = square[-1] - total[-1] ** 2 / n[-1]
    penalty = 2 * math.log(n[-1]) * spread / n[-1]
    rounding = 1e-9 * square[-1]
    cost, periods, start = np.full(weeks + 1, np.inf), np.zeros(weeks + 1, dtype=int), np.zeros(weeks + 1, dtype=int)
    cost[0] = 0
    for end in range(1, weeks + 1):
        first = np.flatnonzero((n[end] - n[:end] >= least) & np.isfinite(cost[:end]))
        if len(first):
            whole = cost[first] + square[end] - square[first] - (total[end] - total[first]) ** 2 / (n[end] - n[first]) + penalty
            close = first[whole <= whole.min() + rounding]
            start[end] = close[np.argmin(periods[close])]
            cost[end], periods[end] = whole[first == start[end]][0], periods[start[end]] + 1
    found, end = [], weeks
    while end:
        end = int(start[end])
        found.append(end)
    return found[::-1]


def route_delay_changepoints(flights: DataFrame) -> DataFrame:
    """Per route, the periods in which its arrival delay stayed about the same, each with its change from the one before.

    Periods start on Mondays and hold at least 30 flights; a route with fewer than 60 has one.
    """
    week = F.date_trunc("week", flight_date()).cast("date")
    measured = flights.where(F.col("arrival_delay").isNotNull()).select("id", *ROUTE, week.alias("week"), F.col("arrival_delay").cast("long").alias("delay"))
    weekly = one_per_key(measured, "id").groupBy(*ROUTE, "week").agg(
        F.count(F.lit(1)).alias("flights"), F.sum("delay").alias("minutes"), F.sum(F.col("delay") * F.col("delay")).alias("squares")
    )
    series = weekly.groupBy(*ROUTE).agg(F.array_sort(F.collect_list(F.struct("week", "flights", "minutes", "squares"))).alias("weeks"))

    @F.arrow_udf("array<int>")
    def starts(flights: pa.Array, minutes: pa.Array, squares: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (flights, minutes, squares)))
        return pa.array([best_periods(*map(np.array, row)) for row in rows], pa.list_(pa.int32()))

    # Most routes have too few flights to be cut; they stay out of Python.
    of = lambda weeks, name: F.aggregate(weeks, F.lit(0).cast("long"), lambda sum, w: sum + w[name])
    enough = series.withColumn("cuttable", of(F.col("weeks"), "flights") >= 2 * LEAST_FLIGHTS)
    cut = enough.where("cuttable").withColumn("starts", starts("weeks.flights", "weeks.minutes", "weeks.squares"))
    placed = cut.unionByName(enough.where(~F.col("cuttable")).withColumn("starts", F.array(F.lit(0))))
    length = lambda start, i: F.coalesce(F.get("starts", i + 1), F.size("weeks")) - start
    spans = F.transform("starts", lambda start, i: F.slice("weeks", start + 1, length(start, i)))
    periods = F.transform(spans, lambda span: F.struct(F.get(span, F.lit(0))["week"].alias("first_week"), of(span, "flights").alias("flights"), of(span, "minutes").alias("minutes")))
    rows = placed.select(*ROUTE, periods.alias("periods")).select("*", F.posexplode("periods").alias("at", "p"))
    mean = lambda period: period["minutes"] / period["flights"]
    return rows.select(
        *ROUTE, (F.col("at") + 1).alias("period"), "p.first_week", "p.flights", mean(F.col("p")).alias("avg_arrival_delay"),
        F.when(F.col("at") > 0, mean(F.col("p")) - mean(F.get("periods", F.col("at") - 1))).alias("change"),
    )
