"""Shifts, forecasts and certainties over series of days, against brute force and planted cases."""

import math
import random
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.plans import changepoints, punctuality, volume
from contrail.sources.parquet import read_table


def plain_periods(weeks, least):
    """The best cutting by trying all of them."""
    delays = [d for week in weeks for d in week]
    n, mean = len(delays), sum(delays) / len(delays)
    penalty = 2 * math.log(n) * sum((d - mean) ** 2 for d in delays) / n
    best = None
    for cuts in range(len(weeks)):
        for starts in combinations(range(1, len(weeks)), cuts):
            spans = [[d for week in weeks[a:b] for d in week] for a, b in zip((0, *starts), (*starts, len(weeks)))]
            if len(spans) > 1 and min(map(len, spans)) < least:
                continue
            cost = sum(sum((d - sum(s) / len(s)) ** 2 for d in s) for s in spans) + penalty * len(spans)
            if best is None or cost < best[0] - 1e-6:
                best = cost, [0, *starts]
    return best[1]


def sums(weeks):
    return np.array([len(w) for w in weeks]), np.array([sum(w) for w in weeks]), np.array([sum(d * d for d in w) for w in weeks])


def test_periods_equal_brute_force():
    rng = random.Random(7)
    cut = 0
    for _ in range(150):
        level, weeks = 0, []
        for _ in range(rng.randrange(1, 10)):
            level += rng.choice([0, 0, 0, 40, -40])
            weeks.append([level + rng.randrange(-12, 13) for _ in range(rng.randrange(1, 9))])
        if sum(map(len, weeks)) < 8:
            continue
        want = plain_periods(weeks, 4)
        assert changepoints.best_periods(*sums(weeks), least=4) == want
        cut += len(want) > 1
    assert cut > 20
    assert changepoints.best_periods(*sums([[5] * 20] * 6), least=4) == [0]  # no spread: all cuttings cost the same


def _flights(spark, rows):
    """A flight per (route or carrier, day of 2015, arrival delay)."""
    start = date(2015, 1, 1)
    made = [(i, name, *(start + timedelta(day)).timetuple()[:3], delay) for i, (name, day, delay) in enumerate(rows)]
    frame = spark.createDataFrame(made + made[:5], "id long, airline string, year int, month int, day int, arrival_delay int")
    return frame.withColumns({"origin_airport": F.col("airline"), "destination_airport": F.lit("X"), "cancelled": F.lit(0)})


def test_planted_shifts_are_found(spark):
    rng = random.Random(1)
    rows = [("A", day, (5 if day < 130 else 60) + rng.randrange(-9, 10)) for day in range(0, 300) for _ in range(2)]
    rows += [("B", day, rng.randrange(-9, 10)) for day in range(0, 300, 2)] + [("C", 3, 7), ("C", 200, 99), ("C", 9, None)]
    got = {(r.origin_airport, r.period): r for r in changepoints.route_delay_changepoints(_flights(spark, rows)).collect()}
    assert sorted(got) == [("A", 1), ("A", 2), ("B", 1), ("C", 1)]
    shift = got["A", 2]
    assert abs((shift.first_week - date(2015, 5, 11)).days) <= 7 and shift.first_week.weekday() == 0 and abs(shift.change - 55) < 3
    assert got["A", 1].change is None and got["A", 1].flights + shift.flights == 600
    assert (got["C", 1].flights, got["C", 1].avg_arrival_delay) == (2, 53.0)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_week(spark, data_root, scale):
    flights = read_table(spark, f"{data_root}/{scale}", "flights")
    day = F.make_date("year", "month", "day")
    actual = {(r.airline, r.d): r.n for r in flights.select("id", "airline", day.alias("d")).distinct().groupBy("airline", "d").agg(F.count("*").alias("n")).collect()}
    rows = volume.daily_volume_forecast(flights).collect()
    assert len(rows) == 28 * len({a for a, d in actual if d < volume.FIRST_DAY})
    assert all(r.predicted_flights >= 0 for r in rows)
    error = sum(abs(r.predicted_flights - actual.get((r.airline, r.flight_date), 0)) for r in rows)
    last_week = lambda r: volume.FIRST_DAY - timedelta(7) + timedelta((r.flight_date - volume.FIRST_DAY).days % 7)
    plain = sum(abs(actual.get((r.airline, last_week(r)), 0) - actual.get((r.airline, r.flight_date), 0)) for r in rows)
    assert error < 0.85 * plain
    # Nothing is learned from the days that are forecast.
    again = volume.daily_volume_forecast(flights.where(day < F.lit(volume.FIRST_DAY))).collect()
    assert sorted(again) == sorted(rows)


def test_weekly_season_is_forecast():
    week = np.array([50, 20, 30, 40, 50, 80, 10])
    rng = np.random.default_rng(0)
    found = volume.forecast(np.tile(week, 30) + rng.integers(-3, 4, 210))
    assert np.abs(found - np.tile(week, 4)).max() < 6
    assert len(volume.forecast(np.array([3.0]))) == 28 and len(volume.forecast(np.array([]))) == 28


def test_certainty_of_ranks(spark):
    rng = random.Random(2)
    days = {day: rng.gauss(0, 10) for day in range(120)}
    rows = [(name, day, round(base + weather + rng.gauss(0, 3))) for day, weather in days.items() for name, base in (("A", 0), ("B", 1), ("D", 0)) for _ in range(3)]
    rows += [("C", 5, -50), ("E", 7, 0), ("E", 8, None)]
    flights = _flights(spark, rows)
    got = {(r.airline, r.other_airline): r for r in punctuality.carrier_rank_certainty(flights).collect()}
    assert len(got) == 20
    for (a, b), r in got.items():
        assert r.certainty + got[b, a].certainty == pytest.approx(1)
    assert got["A", "B"].certainty > 0.99  # they share their weather, so one minute is enough
    assert got["C", "A"].certainty == 1
    # The share of draws, worked out with other random numbers.
    random_days = np.random.default_rng(3).integers(0, 120, (4000, 120))
    total = {name: np.array([sum(d for n, day, d in rows if n == name and day == at) for at in range(120)]) for name in "AD"}
    share = np.mean((total["A"][random_days].sum(axis=1) < total["D"][random_days].sum(axis=1)) + 0.5 * (total["A"][random_days].sum(axis=1) == total["D"][random_days].sum(axis=1)))
    assert abs(got["A", "D"].certainty - share) < 0.05
    again = {(r.airline, r.other_airline): r.certainty for r in punctuality.carrier_rank_certainty(flights.repartition(7)).collect()}
    assert again == {pair: r.certainty for pair, r in got.items()}
