"""Route-network queries against plain Python versions of the same algorithms."""

import os
import random
from collections import defaultdict, deque
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.operators.graph import betweenness, bfs_hops
from contrail.operators.timetable import all_journeys
from contrail.plans import network
from contrail.sources.parquet import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def flights(request, spark, data_root):
    return read_table(spark, os.path.join(data_root, request.param), "flights")


def _edges(flights):
    return [(r.src, r.dst, r.weight) for r in network.route_edges(flights).collect()]


def test_components_match_union_find(flights):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v, _ in _edges(flights):
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    want = {x: (min(m), len(m)) for m in members.values() for x in m}
    got = {r.airport: (r.component, r.component_size) for r in network.route_graph_components(flights).collect()}
    assert got == want


def test_hops_match_bfs(flights):
    adj = defaultdict(set)
    nodes = set()
    for u, v, _ in _edges(flights):
        adj[u].add(v)
        nodes |= {u, v}
    want = {}
    if "JFK" in nodes:
        want = {"JFK": 0}
        q = deque(["JFK"])
        while q:
            u = q.popleft()
            for v in adj[u]:
                if v not in want:
                    want[v] = want[u] + 1
                    q.append(v)
    got = {r.airport: r.hops for r in network.hops_from_hub(flights).collect()}
    assert got == want


def test_pagerank_matches_dense_solution(flights):
    edges = _edges(flights)
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, c in edges:
        w[idx[u], idx[v]] += c
    out = w.sum(axis=1)
    x = np.full(n, 1.0 / n)
    for _ in range(3000):
        flow = (w[out > 0] / out[out > 0, None]).T @ x[out > 0]
        x = 0.15 / n + 0.85 * (flow + x[out == 0].sum() / n)
    got = {r.airport: r.rank for r in network.airport_pagerank(flights).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    for node in nodes:
        assert got[node] == pytest.approx(x[idx[node]], rel=1e-6, abs=1e-12)


def test_earliest_arrival_matches_label_setting(flights):
    rows = (
        flights.where("cancelled = 0 AND year = 2015 AND month = 1 AND day = 15")
        .dropDuplicates(["id"])
        .select("origin_airport", "destination_airport", "scheduled_departure", "scheduled_arrival")
        .collect()
    )
    base = datetime(2015, 1, 15)

    def minutes(hhmm):
        return (hhmm // 100 * 60 + hhmm % 100) % 1440

    legs = []
    for r in rows:
        d, a = minutes(r.scheduled_departure), minutes(r.scheduled_arrival)
        legs.append((r.origin_airport, r.destination_airport, base + timedelta(minutes=d),
                     base + timedelta(minutes=a + (1440 if a < d else 0))))
    best = {"JFK": base}
    changed = True
    while changed:
        changed = False
        for o, dst, dep, arr in legs:
            if o in best:
                ready = best[o] if o == "JFK" else best[o] + timedelta(minutes=30)
                if dep >= ready and (dst not in best or arr < best[dst]):
                    best[dst] = arr
                    changed = True
    got = {r.airport: r.earliest_arrival_at for r in network.earliest_arrival_from_hub(flights).collect()}
    assert got == best


def test_betweenness_equals_brute_force(spark):
    rng = random.Random(5)
    nodes = [f"n{i}" for i in range(14)]
    edges = {(a, b) for a in nodes for b in nodes if a != b and rng.random() < 0.16} | {("x", "y"), ("lonely", "lonely")}
    reached = {}
    for s in {n for e in edges for n in e}:  # all shortest paths from s, step by step
        paths, found = {s: [[s]]}, {s: [[s]]}
        while paths:
            steps = {}
            for end, some in paths.items():
                for a, b in edges:
                    if a == end and b not in found:
                        steps.setdefault(b, []).extend([*p, b] for p in some)
            found |= steps
            paths = steps
        reached[s] = found
    want = {n: 0.0 for n in reached}
    for s, found in reached.items():
        for t, paths in found.items():
            for p in paths:
                for v in p[1:-1]:
                    want[v] += 1 / len(paths)
    frame = spark.createDataFrame([*edges, *list(edges)[:9]], "src string, dst string")
    for per_task in (3, 100):
        got = {r.node: r.betweenness for r in betweenness(frame, per_task).collect()}
        assert got == pytest.approx(want)
    assert sum(want.values()) == pytest.approx(sum(len(p[0]) - 2 for f in reached.values() for t, p in f.items() if len(p[0]) > 1))


def test_journeys_equal_a_search_from_every_start(spark):
    rng = random.Random(6)
    stops = "ABCDEF"
    legs = [(rng.choice(stops), rng.choice(stops), t := rng.randrange(0, 600, 5), t + rng.randrange(0, 200, 5)) for _ in range(90)]
    journeys = {}  # (origin, destination, departure, arrival) -> fewest legs, by following every chain
    reached = [(o, d, dep, arr, 1) for o, d, dep, arr in legs]
    while reached:
        o, d, dep, arr, n = reached.pop()
        if journeys.get((o, d, dep, arr), 99) > n:
            journeys[o, d, dep, arr] = n
            reached += [(o, d2, dep, arr2, n + 1) for o2, d2, dep2, arr2 in legs if o2 == d and dep2 >= arr + 30]
    best = {
        (*j, n) for j, n in journeys.items()
        if j[0] != j[1] and not any(k[:2] == j[:2] and k[2] >= j[2] and k[3] <= j[3] and k != j for k in journeys)
    }
    frame = spark.createDataFrame([*legs, legs[0]], "origin string, destination string, departure int, arrival int")
    assert any(n > 1 for *_, n in best)
    for per_task in (2, 64):
        got = [tuple(r) for r in all_journeys(frame, 30, per_task).collect()]
        assert len(got) == len(best) and set(got) == best


def test_profiles_agree_with_the_search_from_one_hub(spark, data_root):
    flights = read_table(spark, f"{data_root}/sf0.1", "flights")
    profiles = network.earliest_arrival_profiles(flights).where("origin = 'JFK'").groupBy("destination").agg(F.min("arrival_at").alias("at"))
    hub = {r.airport: r.earliest_arrival_at for r in network.earliest_arrival_from_hub(flights).collect() if r.airport != "JFK"}
    assert {r.destination: r.at for r in profiles.collect()} == hub


def test_a_hub_that_only_leads_to_itself_has_no_hops(spark):
    edges = spark.createDataFrame([("A", "A"), ("B", "C")], "src string, dst string")
    assert [tuple(r) for r in bfs_hops(edges, "A").collect()] == [("A", 0)]
    assert bfs_hops(edges, "X").count() == 0
