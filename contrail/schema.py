"""Schemas, column lists and fixed labels of the on-time star."""

from __future__ import annotations

from pyspark.sql import types as T

# The 31 on-time columns in file order, with their Spark types.
ON_TIME_COLUMNS: list[tuple[str, T.DataType]] = [
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
    ("day_of_week", T.IntegerType()),
    ("airline", T.StringType()),
    ("flight_number", T.IntegerType()),
    ("tail_number", T.StringType()),
    ("origin_airport", T.StringType()),
    ("destination_airport", T.StringType()),
    ("scheduled_departure", T.IntegerType()),
    ("departure_time", T.IntegerType()),
    ("departure_delay", T.IntegerType()),
    ("taxi_out", T.IntegerType()),
    ("wheels_off", T.IntegerType()),
    ("scheduled_time", T.IntegerType()),
    ("elapsed_time", T.IntegerType()),
    ("air_time", T.IntegerType()),
    ("distance", T.IntegerType()),
    ("wheels_on", T.IntegerType()),
    ("taxi_in", T.IntegerType()),
    ("scheduled_arrival", T.IntegerType()),
    ("arrival_time", T.IntegerType()),
    ("arrival_delay", T.IntegerType()),
    ("diverted", T.IntegerType()),
    ("cancelled", T.IntegerType()),
    ("cancellation_reason", T.StringType()),
    ("air_system_delay", T.IntegerType()),
    ("security_delay", T.IntegerType()),
    ("airline_delay", T.IntegerType()),
    ("late_aircraft_delay", T.IntegerType()),
    ("weather_delay", T.IntegerType()),
]

ON_TIME_NAMES: list[str] = [name for name, _ in ON_TIME_COLUMNS]

# Positions of the string columns in a raw on-time record; all others are numbers.
STRING_POSITIONS = frozenset({4, 6, 7, 8, 25})
# Position of taxi_out, the one numeric field read as a decimal number.
TAXI_OUT_POSITION = 12

HHMM_COLUMNS = [
    "scheduled_departure",
    "departure_time",
    "wheels_off",
    "wheels_on",
    "scheduled_arrival",
    "arrival_time",
]

# Minutes of arrival delay by cause.
DELAY_CAUSES = [
    "air_system_delay",
    "security_delay",
    "airline_delay",
    "late_aircraft_delay",
    "weather_delay",
]

FLIGHTS = T.StructType(
    [T.StructField("id", T.LongType(), False)]
    + [T.StructField(n, t, True) for n, t in ON_TIME_COLUMNS]
)
FLIGHTS_CSV = T.StructType([T.StructField(n, t, True) for n, t in ON_TIME_COLUMNS])

AIRLINES = T.StructType(
    [
        T.StructField("iata_code", T.StringType(), False),
        T.StructField("airline", T.StringType(), True),
    ]
)
AIRPORTS = T.StructType(
    [
        T.StructField("airport_code", T.StringType(), False),
        T.StructField("airport", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
    ]
)
CANCELLATION = T.StructType(
    [
        T.StructField("cancellation_reason", T.StringType(), False),
        T.StructField("cancellation_description", T.StringType(), True),
    ]
)

REVISION_KEY_COLUMNS: list[tuple[str, T.DataType]] = [
    ("revision_id", T.LongType()),
    ("id", T.LongType()),
    ("op", T.StringType()),
    ("loaded_at", T.TimestampType()),
]
FLIGHT_REVISIONS = T.StructType(
    [T.StructField(n, t, True) for n, t in REVISION_KEY_COLUMNS]
    + [T.StructField(n, t, True) for n, t in ON_TIME_COLUMNS]
)

STAR_SCHEMAS = {
    "flights": FLIGHTS_CSV,
    "airlines": AIRLINES,
    "airports": AIRPORTS,
    "cancellation": CANCELLATION,
}

# Cancellation reason codes and their labels, in code order.
REASON_LABELS: list[tuple[str, str]] = [
    ("A", "Airline/Carrier"),
    ("B", "Weather"),
    ("C", "National Air System"),
    ("D", "Security"),
]

# Built-in carrier names used by the raw-line delay report; any other code is its own name.
CARRIER_NAMES: list[tuple[str, str]] = [
    ("AA", "American Airlines"),
    ("AS", "Alaska Airlines"),
    ("B6", "JetBlue Airways"),
    ("DL", "Delta Airlines"),
    ("EV", "ExpressJet Airlines"),
    ("F9", "Frontier Airlines"),
    ("HA", "Hawaiian Airlines"),
    ("MQ", "Mesa Airlines"),
    ("NK", "Spirit Airlines"),
    ("OO", "SkyWest Airlines"),
    ("UA", "United Airlines"),
    ("US", "US Airways Inc."),
    ("VX", "Virgin America"),
    ("WN", "Southwest Airlines"),
]

# Dashboard defaults: the selected route, carrier and date.
DEFAULT_ORIGIN = "JFK"
DEFAULT_DESTINATION = "LAX"
DEFAULT_AIRLINE = "AA"
DEFAULT_MONTH = 1
DEFAULT_DAY = 15
EARTH_RADIUS_KM = 6371.0
KM_PER_MILE = 1.609344
