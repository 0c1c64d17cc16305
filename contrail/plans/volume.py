"""Forecast of each carrier's flights per day, by exponential smoothing with a weekly season."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.clock import flight_date
from contrail.operators.latest import one_per_key

FIRST_DAY, DAYS = date(2015, 12, 4), 28
WEEK = 7
# How fast the level and the weekly season follow new days; every pair is tried.
LEVEL_RATES, SEASON_RATES = (0.003, 0.01, 0.03, 0.1, 0.3), (0.0, 0.01, 0.03, 0.1, 0.3)
# Past forecasts that are held against what came, a week apart.
TRIALS = 6


def forecast(counts: np.ndarray, days: int = DAYS) -> np.ndarray:
    """The next `days` values of a daily series, none below 0.

    The series is smoothed with every pair of rates at once. The pair whose forecasts from earlier weeks came nearest to
    the days that followed makes the forecast. A series too short to try that keeps the slowest rates.
    """
    level_rate, season_rate = np.array(list(product(LEVEL_RATES, SEASON_RATES))).T
    level, season = np.zeros(len(level_rate)), np.zeros((len(level_rate), WEEK))
    end = len(counts)
    errors = np.zeros(len(level_rate))
    ahead = lambda at: np.maximum(level[:, None] + season[:, np.arange(at, at + days) % WEEK], 0)
    for at, count in enumerate(counts):
        if at >= 4 * WEEK and at >= end - days - WEEK * (TRIALS - 1) and (end - at - days) % WEEK == 0 and at + days <= end:
            errors += np.abs(ahead(at) - counts[at:at + days]).mean(axis=1)
        day = at % WEEK
        # While the series is young, every day weighs the same.
        level += np.maximum(level_rate, 1 / (at + 1)) * (count - season[:, day] - level)
        if at >= WEEK:
            season[:, day] += np.maximum(season_rate, 1 / (at // WEEK + 8)) * (season_rate > 0) * (count - level - season[:, day])
    return ahead(end)[np.argmin(errors)]


def daily_volume_forecast(flights: DataFrame, first_day: date = FIRST_DAY, days: int = DAYS) -> DataFrame:
    """(airline, flight_date, predicted_flights) for `days` days from first_day on, learned from the days before only.

    Cancelled flights count, each flight once. Days without flights count as 0 from the first day of the table on.
    """
    known = one_per_key(flights.select("id", "airline", flight_date().alias("flight_date")).where(F.col("flight_date") < F.lit(first_day)), "id")
    daily = known.groupBy("airline", "flight_date").agg(F.count(F.lit(1)).alias("n"))
    start = daily.agg(F.min("flight_date")).first()[0] or first_day
    series = daily.groupBy("airline").agg(F.collect_list(F.struct(F.datediff("flight_date", F.lit(start)).alias("day"), "n")).alias("days"))

    @F.arrow_udf("array<double>")
    def predicted(at: pa.Array, n: pa.Array) -> pa.Array:
        found = []
        for places, values in zip(at.to_pylist(), n.to_pylist()):
            counts = np.zeros((first_day - start).days)
            counts[places] = values
            found.append(forecast(counts, days).tolist())
        return pa.array(found, pa.list_(pa.float64()))

    rows = series.select("airline", F.posexplode(predicted("days.day", "days.n")).alias("at", "predicted_flights"))
    return rows.select("airline", F.date_add(F.lit(first_day), F.col("at")).alias("flight_date"), "predicted_flights")
