"""HHMM clock values: local times stored as integers, 5 meaning 00:05 and 2400 midnight."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_minutes(hhmm: Column | str) -> Column:
    """Minutes after midnight of an HHMM value; 2400 counts as 0, null stays null."""
    c = _col(hhmm)
    return F.pmod(F.floor(c / 100) * 60 + F.pmod(c, F.lit(100)), F.lit(1440)).cast("int")


def schedule_minutes(hhmm: Column | str) -> Column:
    """Minutes after midnight of an HHMM value with 2400 at the day's end (1440); null stays null."""
    c = _col(hhmm)
    return (F.floor(c / 100) * 60 + F.pmod(c, F.lit(100))).cast("int")


def departure_hour(hhmm: Column | str) -> Column:
    """Hour of an HHMM value by integer division, with 2400 counted as hour 0."""
    c = _col(hhmm)
    return F.pmod(F.floor(c / 100), F.lit(24)).cast("int")


def hhmm_is_valid(hhmm: Column | str) -> Column:
    """True when the value is a clock time 0..2400 whose last two digits are at most 59."""
    c = _col(hhmm)
    return (c >= 0) & (c <= 2400) & (F.pmod(c, F.lit(100)) <= 59)


def flight_date(year: Column | str = "year", month: Column | str = "month", day: Column | str = "day") -> Column:
    """The calendar date of year, month and day; null for an impossible date instead of an error."""
    return F.try_make_timestamp_ntz(_col(year), _col(month), _col(day), F.lit(0), F.lit(0), F.lit(0)).cast("date")
