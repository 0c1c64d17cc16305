"""Connection counts: copies count once, and pairs are never shuffled."""

from contrail.plans.connections import flight_connections

COLUMNS = "id long, airline string, year int, month int, day int, origin_airport string, destination_airport string, scheduled_departure int, scheduled_arrival int, cancelled int"


def _flights(spark):
    legs = [(k, "AA", 2015, 1, 1 + k % 2, f"A{k % 3}", "HUB", 800, 900 + k % 4, 0) for k in range(24)]
    legs += [(100 + k, "AA", 2015, 1, 1 + k % 2, "HUB", f"A{k % 5}", 1000 + k % 4, 1200, 0) for k in range(20)]
    return spark.createDataFrame(legs + legs[::3] + [(200, None, 2015, 1, 1, "A0", "HUB", 800, 900, 0), (201, None, 2015, 1, 1, "HUB", "A1", 1000, 1100, 0)], COLUMNS), legs


def test_connections_match_all_pairs(spark):
    flights, legs = _flights(spark)
    want = {}
    for a in legs:
        for b in legs:
            layover = b[7] // 100 * 60 + b[7] % 100 - a[8] // 100 * 60 - a[8] % 100
            if a[4] == b[4] and a[6] == b[5] and a[5] != b[6] and 45 <= layover <= 240:
                n, least = want.get((a[5], b[6]), (0, layover))
                want[a[5], b[6]] = n + 1, min(least, layover)
    assert want and {(r.origin, r.destination): (r.connections, r.min_layover) for r in flight_connections(flights).collect()} == want


def test_only_legs_are_shuffled(spark):
    plan = flight_connections(_flights(spark)[0])._jdf.queryExecution().executedPlan().toString()
    last_pairing = plan.index("Generate explode(b")
    assert "Exchange" not in plan[:last_pairing]
