"""Strict text-to-number parsing for raw on-time fields.

Spark's casts accept forms a strict integer parse rejects (' 5', '5.0'), so
integers are only cast after a pattern check; the cast itself is a try_cast
so that out-of-range digits give null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_strict_int(text: Column | str) -> Column:
    """An optional sign followed by digits and nothing else. Null text is false."""
    return F.coalesce(_col(text).rlike(STRICT_INT_PATTERN), F.lit(False))


def is_decimal_text(text: Column | str) -> Column:
    """An optional sign, digits and an optional fraction. Null text is false."""
    return F.coalesce(_col(text).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_int(text: Column | str) -> Column:
    """Integer value of strict-integer text, else null (also when out of range)."""
    c = _col(text)
    return F.when(is_strict_int(c), c.try_cast("int"))


def parse_decimal(text: Column | str) -> Column:
    """Double value of decimal text, else null."""
    c = _col(text)
    return F.when(is_decimal_text(c), c.try_cast("double"))
