"""Ten hand-written flights that pin nulls, clock boundaries, unknown keys and text comparisons.

The rows are made up for the test. They are read through the CSV reader, and
their text is also used as raw on-time lines.
"""

import pytest
from pyspark.sql import functions as F

from contrail.plans import cancellations, delays, geography, raw_lines, routes, star
from contrail.sources.csv import read_csv

FLIGHTS_CSV = """YEAR,MONTH,DAY,DAY_OF_WEEK,AIRLINE,FLIGHT_NUMBER,TAIL_NUMBER,ORIGIN_AIRPORT,DESTINATION_AIRPORT,SCHEDULED_DEPARTURE,DEPARTURE_TIME,DEPARTURE_DELAY,TAXI_OUT,WHEELS_OFF,SCHEDULED_TIME,ELAPSED_TIME,AIR_TIME,DISTANCE,WHEELS_ON,TAXI_IN,SCHEDULED_ARRIVAL,ARRIVAL_TIME,ARRIVAL_DELAY,DIVERTED,CANCELLED,CANCELLATION_REASON,AIR_SYSTEM_DELAY,SECURITY_DELAY,AIRLINE_DELAY,LATE_AIRCRAFT_DELAY,WEATHER_DELAY
2015,1,15,4,AA,1,N1,JFK,LAX,0900,0900,0,20,0920,350,350,320,2475,1140,10,1150,1150,0,0,0,,,,,,
2015,1,15,4,AA,2,N2,JFK,LAX,1000,1139,99,30,1209,350,351,311,2475,1420,10,1250,1430,100,0,0,,1,0,60,30,9
2015,1,15,4,AA,3,N3,JFK,LAX,0005,2356,-9,10,0006,350,357,341,2475,0247,6,0255,0253,-2,0,0,,,,,,
2015,1,15,4,AA,4,,JFK,LAX,1200,,,,,350,,,2475,,,1450,,,0,1,B,,,,,
2015,1,15,4,DL,5,N5,JFK,LAX,1300,1305,5,15,1320,350,,,2475,,,1550,,,1,0,,,,,,
2015,2,2,1,DL,6,N6,JFK,LAX,1300,1257,-3,12,1309,350,,,2475,,,1550,,,1,0,,,,,,
2015,2,2,1,DL,7,N7,LGA,LAX,2000,2320,200,25,2345,200,190,160,1500,0225,5,2320,0230,190,0,0,,0,0,190,0,0
2015,1,16,5,AA,8,N8,JFK,LGA,0800,0810,10,14,0824,100,99,80,500,0944,5,0940,0949,9,0,0,,,,,,
2015,1,16,5,ZZ,9,N9,LAX,JFK,0700,0656,-4,11,0707,90,95,80,499,0827,4,0830,0831,1,0,0,,,,,,
2015,1,17,6,AA,10,,10397,LAX,0600,,,,,220,,,1501,,,0940,,,0,1,A,,,,,
"""
AIRLINES_CSV = "IATA_CODE,AIRLINE\nAA,Alpha Air\nDL,Dune Lines\nXX,Idle Air\n"
AIRPORTS_CSV = """IATA_CODE,AIRPORT,CITY,STATE,COUNTRY,LATITUDE,LONGITUDE
JFK,Kennedy,New York,NY,USA,40.64,-73.78
LGA,LaGuardia,New York,NY,USA,40.78,-73.87
LAX,Los Angeles,Los Angeles,CA,USA,33.94,-118.41
NUL,No Coordinates,Nowhere,FL,USA,,
XDE,Dateline East,East,AK,USA,52.0,179.8
XDW,Dateline West,West,AK,USA,52.0,-179.8
"""
CANCELLATION_CSV = "CANCELLATION_REASON,CANCELLATION_DESCRIPTION\nA,Airline/Carrier\nB,Weather\nC,National Air System\nD,Security\n"


@pytest.fixture(scope="module")
def star_dir(tmp_path_factory):
    d = tmp_path_factory.mktemp("golden")
    for name, text in [("flights", FLIGHTS_CSV), ("airlines", AIRLINES_CSV), ("airports", AIRPORTS_CSV), ("cancellation", CANCELLATION_CSV)]:
        (d / f"{name}.csv").write_text(text)
    return str(d) + "/"


@pytest.fixture(scope="module")
def t(spark, star_dir):
    return {name: read_csv(spark, star_dir, name) for name in ("flights", "airlines", "airports", "cancellation")}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("golden.csv", i + 1, line) for i, line in enumerate(FLIGHTS_CSV.strip("\n").split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_number bigint, line string")


def rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, 4) if isinstance(v, float) else v for v in r))
    return out


def test_csv_reader_types_and_values(t):
    f = t["flights"]
    assert f.count() == 10
    assert dict(f.dtypes)["scheduled_departure"] == "int"
    assert rows(f.where("flight_number = 3").select("scheduled_departure", "wheels_off")) == [(5, 6)]
    assert t["airports"].columns[0] == "airport_code"


def test_above_average(t):
    assert rows(delays.above_average_delays(t["flights"])) == [("DL", 7, 200, 190), ("AA", 2, 99, 100)]
    assert rows(delays.above_average_delays(t["flights"], compare_as_text=True)) == [("AA", 2, 99, 100), ("DL", 7, 200, 190)]


def test_monthly_airline_delays(t):
    assert rows(delays.monthly_airline_delays(t["flights"])) == [
        (2015, 1, "AA", 25.0, 26.75), (2015, 1, "DL", 5.0, None), (2015, 1, "ZZ", -4.0, 1.0), (2015, 2, "DL", 98.5, 190.0)
    ]


def test_delay_grew_en_route(t):
    assert rows(delays.delay_grew_en_route(t["flights"], t["airlines"])) == [("Alpha Air", 3, -2, -9), ("Alpha Air", 2, 100, 99)]
    assert rows(delays.delay_grew_en_route(t["flights"], t["airlines"], compare_as_text=True)) == [("Alpha Air", 8, 9, 10)]


def test_early_departures_and_turnaround(spark, t):
    assert rows(delays.early_departures(t["flights"], t["airlines"])) == [("Alpha Air", 3, 5, -9), ("Dune Lines", 6, 1300, -3)]
    assert rows(delays.shortest_turnaround(spark, t["flights"], t["airlines"])) == [
        ("Alpha Air", 3, -2103), ("Dune Lines", 7, -2090), ("Alpha Air", 8, 139), ("ZZ", 9, 175), ("Alpha Air", 1, 250), ("Alpha Air", 2, 291)
    ]


def test_nearby_airports(t):
    assert rows(geography.nearby_airports(t["airports"])) == [
        ("JFK", "LGA", 17.3172), ("LGA", "JFK", 17.3172), ("XDE", "XDW", 27.3833), ("XDW", "XDE", 27.3833)
    ]


def test_raw_line_jobs(lines):
    assert rows(raw_lines.airline_departure_delay(lines).select("airline", "avg_departure_delay")) == [
        ("AA", 25.0), ("DL", 67.3333), ("ZZ", -4.0)
    ]
    assert rows(raw_lines.weekday_delay(lines)) == [(1, 18.5), (4, 18.75), (5, 12.5)]
    assert sorted(rows(raw_lines.haul_statistics(lines))) == [
        ("Long Haul", 7, 16351, 2475, 2335.8571), ("Medium Haul", 2, 2000, 1500, 1000.0), ("Short Haul", 1, 499, 499, 499.0)
    ]
    assert sorted(rows(raw_lines.weekday_totals(lines))) == [(1, 37, 2), (4, 75, 4), (5, 25, 2)]


def test_weekday_arrival_delay(t):
    # Weekday 6 has only a cancelled flight: its row stays, with a null mean.
    assert rows(delays.weekday_arrival_delay(t["flights"])) == [(1, 190.0), (4, 32.6667), (5, 5.0), (6, None)]


def test_route_counts(spark, t):
    f, ap, al = t["flights"], t["airports"], t["airlines"]
    assert rows(routes.route_cancellations(spark, f, ap, al)) == [("Alpha Air", 1)]
    assert rows(routes.route_diversions(spark, f, ap, al)) == [("Dune Lines", 2)]
    assert rows(routes.route_kpis(f)) == [(1, 0, 1, 1, 1, 1, 1)]
    assert rows(routes.kpi_on_time(f, day=3)) == [(0,)]
    assert rows(routes.route_air_time(f)) == [("AA", 324.0), ("DL", None)]
    assert sorted(rows(routes.route_airlines(f))) == [("AA",), ("DL",)]


def test_daily_causes_and_cancellations(t):
    f = t["flights"]
    wide = (
        delays.daily_delay_causes(f)
        .groupBy("day")
        .pivot("cause", delays.CAUSES_BY_DAY)
        .agg(F.first("avg_minutes"))
        .orderBy("day")
    )
    assert rows(wide) == [(15, 60.0, 30.0, 0.0, 9.0), (16, None, None, None, None)]
    assert sorted(rows(cancellations.city_cancellations(f, t["airports"])), key=str) == sorted(
        [("USA", "NY", "New York", 1, 0, 1, 0, 0), (None, None, None, 1, 1, 0, 0, 0)], key=str
    )
    reasons = cancellations.airline_cancellation_reasons(f)
    assert reasons.count() == 12
    assert sorted(rows(reasons.where("flights > 0"))) == [("AA", "Airline/Carrier", 1), ("AA", "Weather", 1)]


def test_taxi_traffic_share_rollup(t):
    f = t["flights"]
    assert sorted(rows(delays.monthly_taxi_times(f)), key=str) == sorted(
        [("AA", 1, 7.75, 18.5), ("DL", 1, None, 15.0), ("DL", 2, 5.0, 18.5), ("ZZ", 1, 4.0, 11.0)], key=str
    )
    assert sorted(rows(geography.airport_traffic(f, t["airports"])), key=str) == sorted(
        [("Kennedy", 40.64, -73.78, 7), ("LaGuardia", 40.78, -73.87, 1), ("Los Angeles", 33.94, -118.41, 1), (None, None, None, 1)], key=str
    )
    share = rows(star.airline_share(f, t["airlines"]))
    assert sorted(share, key=str) == sorted([("Alpha Air", 6, 60.0), ("Dune Lines", 3, 30.0), (None, 1, 10.0)], key=str)
    geo = rows(geography.geo_rollup(f, t["airports"]))
    assert len(geo) == 9
    assert (None, None, None, 7, 10, 2) in geo
    assert (None, None, None, 0, 1, 1) in geo


def test_enrich_keeps_every_row(t):
    wide = star.enrich_flights(t["flights"], t["airlines"], t["airports"], t["cancellation"])
    assert wide.count() == 10
    assert rows(wide.where("flight_number = 4").select("airline_name", "origin_city", "cancellation_description")) == [
        ("Alpha Air", "New York", "Weather")
    ]


def test_turnaround_in_clock_minutes(spark, t):
    got = rows(delays.shortest_turnaround(spark, t["flights"], t["airlines"], k=3, clock_minutes=True))
    # Flight 3 leaves 23:56 and lands 02:53: 177 minutes, not a negative HHMM difference.
    assert got[:2] == [("ZZ", 9, 95), ("Alpha Air", 8, 99)]
    assert ("Alpha Air", 3, 177) in rows(delays.shortest_turnaround(spark, t["flights"], t["airlines"], k=10, clock_minutes=True))


def test_year_filter_and_carrier_name_override(spark, t, lines):
    assert rows(routes.route_kpis(t["flights"], year=2016)) == [(0, 0, 0, 0, 0, 0, 0)]
    assert rows(routes.route_kpis(t["flights"], year=2015)) == [(1, 0, 1, 1, 1, 1, 1)]
    named = rows(raw_lines.airline_departure_delay(lines, t["airlines"]).select("airline", "airline_name"))
    assert named == [("AA", "Alpha Air"), ("DL", "Dune Lines"), ("ZZ", "ZZ")]
    assert rows(raw_lines.airline_departure_delay(lines).select("airline_name")) == [("American Airlines",), ("Delta Airlines",), ("ZZ",)]


def test_flight_date_is_null_for_impossible_dates(spark):
    from contrail.functions.clock import clock_minutes, flight_date

    df = spark.createDataFrame([(2015, 2, 30, 2400), (2015, 2, 28, 5)], "year int, month int, day int, hhmm int")
    got = [(r[0], r[1]) for r in df.select(flight_date(), clock_minutes("hhmm")).collect()]
    assert got[0] == (None, 0)
    assert str(got[1][0]) == "2015-02-28" and got[1][1] == 5
