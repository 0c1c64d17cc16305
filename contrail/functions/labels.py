"""Lookups from codes to labels, written as literal maps so they stay JVM-side."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.schema import CARRIER_NAMES, REASON_LABELS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_map(pairs: list[tuple[str, str]]) -> Column:
    return F.create_map(*[F.lit(v) for v in chain.from_iterable(pairs)])


def carrier_name(code: Column | str) -> Column:
    """Built-in carrier name for a code; any other text is returned unchanged."""
    c = _col(code)
    return F.coalesce(F.try_element_at(_literal_map(CARRIER_NAMES), c), c)


def reason_label(code: Column | str) -> Column:
    """Label of a cancellation reason code A..D, null for anything else."""
    return F.try_element_at(_literal_map(REASON_LABELS), _col(code))


def haul_class(distance: Column | str, short_below: int = 500, long_above: int = 1500) -> Column:
    """'Short Haul' below short_below, 'Long Haul' above long_above, else 'Medium Haul'.

    Both bounds are medium; a null distance stays null.
    """
    d = _col(distance)
    return (
        F.when(d < short_below, F.lit("Short Haul"))
        .when(d > long_above, F.lit("Long Haul"))
        .when(d.isNotNull(), F.lit("Medium Haul"))
    )
