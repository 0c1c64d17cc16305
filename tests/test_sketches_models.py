"""Approximate aggregates within their error bounds; models against baselines on held-out rows."""

import math
import os
from collections import Counter, defaultdict

import pytest

from contrail.plans import models, sketches
from contrail.sources.parquet import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def flights(request, spark, data_root):
    return read_table(spark, os.path.join(data_root, request.param), "flights")


def test_approx_percentiles_within_rank_error(flights):
    values = defaultdict(list)
    for r in flights.where("arrival_delay IS NOT NULL").select("airline", "arrival_delay").collect():
        values[r.airline].append(r.arrival_delay)
    got = sketches.approx_delay_percentiles(flights).collect()
    assert {r.airline for r in got} == set(values)
    for r in got:
        v = sorted(values[r.airline])
        n = len(v)
        assert r.n == n
        for q, est in ((0.5, r.p50_approx), (0.9, r.p90_approx)):
            rank = math.ceil(q * n)
            below = sum(1 for x in v if x < est)
            at_most = sum(1 for x in v if x <= est)
            assert below <= rank + 0.01 * n and at_most >= rank - 0.01 * n


def test_approx_distinct_tails_within_five_percent(flights):
    exact = defaultdict(set)
    groups = set()
    for r in flights.select("airline", "month", "tail_number").collect():
        groups.add((r.airline, r.month))
        if r.tail_number is not None:
            exact[(r.airline, r.month)].add(r.tail_number)
    got = {(r.airline, r.month): r.approx_tails for r in sketches.approx_distinct_tails(flights).collect()}
    assert set(got) == groups
    for key, est in got.items():
        true = len(exact[key])
        assert abs(est - true) <= 0.05 * true


def test_heavy_hitters_meet_bounds(flights):
    rows = flights.select("origin_airport", "destination_airport").collect()
    counts = Counter((r.origin_airport, r.destination_airport) for r in rows)
    n = len(rows)
    got = {(r.origin_airport, r.destination_airport): r.est_flights for r in sketches.heavy_hitter_routes(flights).collect()}
    for route, c in counts.items():
        if c >= 0.002 * n:
            assert route in got
        if c < 0.0018 * n:
            assert route not in got
    for route, est in got.items():
        assert abs(est - counts[route]) <= 0.0002 * n


def test_clusters_are_a_lloyd_fixed_point(flights):
    rows = models.airport_delay_clusters(flights).collect()
    assert rows
    k = len({r.cluster for r in rows})
    distinct = {(r.avg_departure_delay, r.cancel_pct) for r in rows}
    assert k == min(4, len(distinct))
    centres = {}
    for c in range(k):
        members = [r for r in rows if r.cluster == c]
        assert members
        cx = sum(r.avg_departure_delay for r in members) / len(members)
        cy = sum(r.cancel_pct for r in members) / len(members)
        assert members[0].center_delay == pytest.approx(cx, rel=1e-9, abs=1e-9)
        assert members[0].center_cancel_pct == pytest.approx(cy, rel=1e-9, abs=1e-9)
        centres[c] = (cx, cy)
    for r in rows:
        d = [(r.avg_departure_delay - cx) ** 2 + (r.cancel_pct - cy) ** 2 for cx, cy in (centres[c] for c in range(k))]
        assert d[r.cluster] <= min(d) + 1e-9


def test_delay_prediction_beats_median(flights):
    pred = models.predict_arrival_delay(flights)
    legs = flights.dropDuplicates(["id"])
    truth = legs.where("id % 5 = 0 AND cancelled = 0 AND diverted = 0").select("id", "arrival_delay")
    scored = truth.join(pred, "id", "left").collect()
    assert all(r.predicted_arrival_delay is not None for r in scored)
    assert len(scored) == pred.count()
    train = [
        r.arrival_delay
        for r in legs.where("id % 5 <> 0 AND cancelled = 0 AND diverted = 0 AND arrival_delay IS NOT NULL")
        .select("arrival_delay")
        .collect()
    ]
    median = sorted(train)[len(train) // 2]
    measured = [r for r in scored if r.arrival_delay is not None]
    mae = sum(abs(r.arrival_delay - r.predicted_arrival_delay) for r in measured) / len(measured)
    base = sum(abs(r.arrival_delay - median) for r in measured) / len(measured)
    assert mae < base


def test_cancellation_auc(flights):
    pred = models.predict_cancellation(flights)
    legs = flights.dropDuplicates(["id"]).where("id % 5 = 0").select("id", "cancelled")
    rows = legs.join(pred, "id").collect()
    assert len(rows) == legs.count()
    assert all(0.0 <= r.cancel_probability <= 1.0 for r in rows)
    pos = [r.cancel_probability for r in rows if r.cancelled == 1]
    neg = [r.cancel_probability for r in rows if r.cancelled == 0]
    if len(pos) < 20:
        pytest.skip("too few cancellations to measure")
    neg_sorted = sorted(neg)
    import bisect

    wins = sum(bisect.bisect_left(neg_sorted, p) + 0.5 * (bisect.bisect_right(neg_sorted, p) - bisect.bisect_left(neg_sorted, p)) for p in pos)
    auc = wins / (len(pos) * len(neg))
    assert auc >= 0.6
