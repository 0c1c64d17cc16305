"""The airports behind numeric October ids: agreement with the reported distances, and the table written with their codes."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.plans.cancellations import city_cancellations
from contrail.plans.geography import route_distance_check
from contrail.sources.parquet import read_table
from contrail.sources.tables import read_versioned


def test_restored_airports_agree_with_the_distances(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.1")
    flights, airports = read_table(spark, tables, "flights"), read_table(spark, tables, "airports")
    found = jobs.restore_october_airports(spark, tables, root=scratch).collect()
    codes = [r.airport_code for r in found if r.airport_code]
    assert len(codes) == len(set(codes))
    connected = [r for r in found if r.partners >= 10]
    assert len(connected) >= 50 and sum(r.airport_code is not None for r in connected) >= 0.9 * len(connected)

    written = read_versioned(spark, scratch, "flights")
    assert written.count() == flights.count()
    assert written.where("month <> 10").exceptAll(flights.where("month <> 10")).isEmpty()
    checked = route_distance_check(written.where("month = 10"), airports).where("great_circle_miles is not null and min_distance is not null")
    near = (F.abs(F.col("min_distance") - F.col("great_circle_miles")) <= 2) | (F.greatest("min_distance", "great_circle_miles") <= 31)
    worst = checked.groupBy("origin_airport").agg(F.avg(F.when(near, 1).otherwise(0)).alias("fit")).agg(F.min("fit")).first()[0]
    assert worst >= 0.9

    # Other jobs run on what was stored, and October has its cities there.
    cities = lambda folder, fmt: {r.city for r in city_cancellations(jobs._t(spark, folder, "flights", fmt), jobs._t(spark, folder, "airports", fmt), month=10, airline="DL").collect()}
    assert len(cities(scratch, "versions")) > 5 >= len(cities(tables, "parquet"))
    report = jobs.full_year_airport_report(spark, "/no/such/folder", root=scratch).collect()
    assert sum(r.departures for r in report) == flights.count()
    october = {r[0] for r in flights.where("month = 10").select("origin_airport").distinct().collect()}
    assert sorted(r.october_id for r in report if r.october_id) == sorted(i for i in october if i.isdigit())
    known = {r.airport_id: r.airport_code for r in found}
    assert all(r.airport == (known[r.october_id] or r.october_id) for r in report if r.october_id)
    one = next(r for r in report if r.airport == "JFK")
    rows = written.where("origin_airport = 'JFK'").select("month", "cancelled", "departure_delay").collect()
    delays = [r.departure_delay for r in rows if r.departure_delay is not None]
    assert (one.departures, one.cancelled_flights, one.busiest_month) == (len(rows), sum(r.cancelled for r in rows), Counter(sorted(r.month for r in rows)).most_common(1)[0][0])
    assert one.avg_departure_delay == pytest.approx(sum(delays) / len(delays)) and one.city


def test_tables_without_october_ids(spark, data_root):
    tables = os.path.join(data_root, "odd")
    flights, airports = read_table(spark, tables, "flights"), read_table(spark, tables, "airports")
    from contrail.plans.airport_ids import restore_october_airports

    assert restore_october_airports(flights.where("month <> 10"), airports).isEmpty()
    assert restore_october_airports(flights, airports.limit(0)).where("airport_code is not null").isEmpty()
