"""Jobs that write something leave it where the caller said; and values at the edge of their format."""

import os

from contrail import jobs
from contrail.functions.parse import parse_int
from contrail.plans.connections import flight_connections
from contrail.schema import FLIGHTS
from contrail.sources.tables import read_versioned


def test_written_tables_and_reports(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    flights = spark.read.parquet(os.path.join(tables, "flights.parquet"))
    kept = jobs.dedupe_flights(spark, tables, root=scratch + "/dedupe")
    assert kept.count() == read_versioned(spark, scratch + "/dedupe", "flights").count() == flights.select("id").distinct().count()
    jobs.validate_flights(spark, tables, root=scratch + "/valid")
    parts = [read_versioned(spark, scratch + "/valid", p).count() for p in ("clean", "quarantine")]
    assert sum(parts) == flights.count() and all(parts)
    bad = jobs.quarantine_flight_lines(spark, tables, root=scratch + "/lines").count()
    lines = spark.read.parquet(os.path.join(tables, "flight_lines.parquet")).count()
    assert bad + read_versioned(spark, scratch + "/lines", "flights").count() == lines
    result = jobs.weekday_delay(spark, tables, report_path=scratch + "/report")
    text = [r[0] for r in spark.read.text(scratch + "/report").collect()]
    assert len(text) == result.count() and all(t.startswith("Day of Week: ") for t in text)


def test_departure_at_the_end_of_the_day_connects(spark):
    def leg(id, origin, destination, departure, arrival):
        values = dict(id=id, airline="AA", year=2015, month=1, day=2, origin_airport=origin, destination_airport=destination,
                      scheduled_departure=departure, scheduled_arrival=arrival, cancelled=0)
        return tuple(values.get(f.name) for f in FLIGHTS.fields)

    flights = spark.createDataFrame([leg(1, "AAA", "HUB", 2000, 2200), leg(2, "HUB", "BBB", 2400, 130)], FLIGHTS)
    assert [(r.origin, r.destination, r.min_layover) for r in flight_connections(flights).collect()] == [("AAA", "BBB", 120)]


def test_line_breaks_are_not_part_of_a_number(spark):
    texts = spark.createDataFrame([("5",), ("5\r",), ("5\n",), ("-7",)], "t string")
    assert [r[0] for r in texts.select(parse_int("t")).collect()] == [5, None, None, -7]
