"""One made-up on-time line, changed in one way per case, through the raw-line jobs.

Each case says whether the carrier delay job, the weekday jobs and the haul
job keep the record, what they read from it, and which parse checks it fails.
"""

import pytest

from contrail.plans import raw_lines

HEADER = "YEAR,MONTH,DAY,DAY_OF_WEEK,AIRLINE,FLIGHT_NUMBER,TAIL_NUMBER,ORIGIN_AIRPORT,DESTINATION_AIRPORT,SCHEDULED_DEPARTURE,DEPARTURE_TIME,DEPARTURE_DELAY,TAXI_OUT,WHEELS_OFF,SCHEDULED_TIME,ELAPSED_TIME,AIR_TIME,DISTANCE,WHEELS_ON,TAXI_IN,SCHEDULED_ARRIVAL,ARRIVAL_TIME,ARRIVAL_DELAY,DIVERTED,CANCELLED,CANCELLATION_REASON,AIR_SYSTEM_DELAY,SECURITY_DELAY,AIRLINE_DELAY,LATE_AIRCRAFT_DELAY,WEATHER_DELAY"
LINE = "2015,1,15,4,AA,1,N1,JFK,LAX,0900,0900,0,20,0920,350,350,320,2475,1140,10,1150,1150,0,0,0,,,,,,"


def with_field(pos, value):
    fields = LINE.split(",")
    fields[pos] = value
    return ",".join(fields)


# (case, line, carrier delay or None, (weekday mean, truncated total) or None, (haul, distance sum, max) or None,
#  failed checks)
CASES = [
    ("second header", HEADER, None, None, None, set()),
    ("cut to 23 fields", ",".join(LINE.split(",")[:23]), None, None, None, set()),
    ("fields 23-30 emptied", ",".join(LINE.split(",")[:23]) + ",,,,,,,,", None, None, None, set()),
    ("cut to 24 fields", ",".join(LINE.split(",")[:24]), 0.0, (20.0, 20), ("Long Haul", 2475, 2475), set()),
    ("empty delay", with_field(11, ""), None, (20.0, 20), ("Long Haul", 2475, 2475), set()),
    ("delay abc", with_field(11, "abc"), None, (20.0, 20), ("Long Haul", 2475, 2475), {"bad_delay", ("bad_delay_value", "AA", "abc")}),
    ("delay 5.0", with_field(11, "5.0"), None, (20.0, 20), ("Long Haul", 2475, 2475), {"bad_delay", ("bad_delay_value", "AA", "5.0")}),
    ("delay space 5", with_field(11, " 5"), None, (20.0, 20), ("Long Haul", 2475, 2475), {"bad_delay", ("bad_delay_value", "AA", " 5")}),
    ("delay +5", with_field(11, "+5"), 5.0, (20.0, 20), ("Long Haul", 2475, 2475), set()),
    ("empty taxi-out", with_field(12, ""), 0.0, None, ("Long Haul", 2475, 2475), {"invalid_weekday_record"}),
    ("weekday x", with_field(3, "x"), 0.0, None, ("Long Haul", 2475, 2475), {"invalid_weekday_record"}),
    ("taxi-out 7.9", with_field(12, "7.9"), 0.0, (7.9, 7), ("Long Haul", 2475, 2475), set()),
    ("distance -5", with_field(17, "-5"), 0.0, (20.0, 20), ("Short Haul", 0, 0), set()),
    ("empty distance", with_field(17, ""), 0.0, (20.0, 20), None, set()),
]


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_dirty_line(spark, case):
    _, line, delay, weekday, haul, failed = case
    lines = spark.createDataFrame([("f.csv", 1, HEADER), ("f.csv", 2, line)], "file_name string, line_number bigint, line string")

    got_delay = [r.avg_departure_delay for r in raw_lines.airline_departure_delay(lines).collect()]
    assert got_delay == ([] if delay is None else [delay])

    mean = [(r.day_of_week, r.avg_delay) for r in raw_lines.weekday_delay(lines).collect()]
    total = [(r.day_of_week, r.total_delay, r.total_flights) for r in raw_lines.weekday_totals(lines).collect()]
    assert mean == ([] if weekday is None else [(4, weekday[0])])
    assert total == ([] if weekday is None else [(4, weekday[1], 1)])

    hauls = [(r.haul, r.total_flights, r.total_distance, r.max_distance) for r in raw_lines.haul_statistics(lines).collect()]
    assert hauls == ([] if haul is None else [(haul[0], 1, haul[1], haul[2])])

    report = {(r.check_name, r.airline, r.raw_value): r.records for r in raw_lines.parse_error_report(lines).collect()}
    want = {("bad_delay", None, None): 0, ("invalid_weekday_record", None, None): 0}
    for f in failed:
        key = (f, None, None) if isinstance(f, str) else f
        want[key] = 1
    assert report == want
