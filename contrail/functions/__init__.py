"""Column expressions shared by the queries. All are built-in Spark functions."""

from contrail.functions.clock import clock_minutes, departure_hour, flight_date, hhmm_is_valid
from contrail.functions.geo import haversine_km
from contrail.functions.labels import carrier_name, haul_class, reason_label
from contrail.functions.parse import is_decimal_text, is_strict_int, parse_decimal, parse_int

__all__ = [
    "carrier_name",
    "clock_minutes",
    "departure_hour",
    "flight_date",
    "haul_class",
    "haversine_km",
    "hhmm_is_valid",
    "is_decimal_text",
    "is_strict_int",
    "parse_decimal",
    "parse_int",
    "reason_label",
]
