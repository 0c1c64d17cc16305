"""Keyed reductions that stay correct and cheap when one key holds many rows.

Both helpers are single aggregates with map-side partial results, so copies
of a hot key are combined before the shuffle and no group is ever gathered
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are identical copies.

    Copies agree in every column, so removing repeated whole rows is the same
    as keeping one row per key; it runs as a hash aggregate with map-side
    combining, where a keep-first per key would need a sort. Select the needed
    columns (the key among them) and filter before calling it: columns cannot
    be pruned through the deduplication afterwards.
    """
    if key not in df.columns:
        raise ValueError(f"{key} must be among the columns")
    return df.distinct()


def latest_per_key(df: DataFrame, key: str, value: Column, order: Column, name: str = "latest") -> DataFrame:
    """(key, name) where name is `value` of the row with the greatest `order` for each key."""
    return df.groupBy(key).agg(F.max_by(value, order).alias(name))
