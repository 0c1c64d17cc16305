"""Physical plan checks: no nested-loop or cartesian joins, no Python in batch plans, filters at the scan."""

import os

import pytest

from contrail import jobs
from contrail.plans import quality, revisions, routes
from contrail.sources.parquet import read_table

# Jobs that run iterations or write files before returning are left out; the
# predecessor operator's Arrow pass is its one deliberate Python step.
BATCH_JOBS = [
    "above_average_delays", "monthly_airline_delays", "delay_grew_en_route", "early_departures", "shortest_turnaround",
    "route_scorecard", "route_cancellations", "route_air_time", "route_popularity", "route_competition",
    "carrier_airport_share", "city_cancellations", "airline_cancellation_reasons", "nearby_airports",
    "nearby_airport_traffic", "route_distance_check", "airport_traffic", "geo_rollup", "enrich_flights", "airline_share",
    "delay_cube", "taxi_time_by_airport", "read_flight_lines", "parse_error_report", "quarantine_flight_lines",
    "upsert_flight_revisions", "flights_as_of", "validate_flights", "orphan_keys_report", "validate_airports",
    "aircraft_daily_legs", "flight_connections", "flight_timestamps", "approx_delay_percentiles",
    "approx_distinct_tails", "heavy_hitter_routes", "predict_arrival_delay", "predict_cancellation",
    "delay_percentiles", "exact_distinct_tails", "route_delay_trend", "tail_utilisation",
    "suggested_key_repairs",
]


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_nested_loops_or_python(spark, tables, name):
    plan = _plan(getattr(jobs, name)(spark, tables))
    for node in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert node not in plan, f"{name} plans {node}"


def test_selection_filters_reach_the_scan(spark, tables):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        routes.route_kpis(read_table(spark, tables, "flights")).explain("formatted")
    plan = out.getvalue()
    for pushed in ("EqualTo(origin_airport,JFK)", "EqualTo(destination_airport,LAX)", "EqualTo(airline,AA)", "EqualTo(day,15)"):
        assert pushed in plan


def test_dimensions_are_broadcast(spark, tables):
    plan = _plan(jobs.enrich_flights(spark, tables))
    assert plan.count("BroadcastHashJoin") == 4 and "SortMergeJoin" not in plan


def test_repartitioning_changes_no_result(spark, tables):
    flights = read_table(spark, tables, "flights")
    a = sorted(routes.route_scorecard(flights).collect())
    b = sorted(routes.route_scorecard(flights.repartition(13, "tail_number")).collect())
    assert a == b


def test_large_table_is_neither_sorted_nor_shuffled_whole(spark, tables):
    flights, feed, airlines, airports = [read_table(spark, tables, t) for t in ("flights", "flight_revisions", "airlines", "airports")]
    assert "Sort" not in _plan(revisions.untouched_flights(flights, feed))
    plan = _plan(quality.validate_flights(flights, airlines, airports))
    assert "hashpartitioning(id" in plan and "Sort" not in plan and plan.count("hashpartitioning") == 1
