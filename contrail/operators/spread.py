"""Work spread evenly over tasks.

Joins of many rows with one value per key, when a few keys hold many of the rows: a
shuffled join puts all rows of a key into one task. Keys with more than one in COMMON_SHARE of the
rows are few, at most that many, so their values are broadcast and their rows stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMON_SHARE = 1000
ROWS_PER_TASK = 100_000


def tasks_for(rows: DataFrame) -> int:
    """How many tasks to give a table, so that the share of one stays the same however large the table is; it is counted for this."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))


def common_keys(rows: DataFrame, key: str) -> DataFrame:
    """The keys with more than one in COMMON_SHARE of the rows; rows should be stored, as it is read twice."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > rows.count() / COMMON_SHARE).select(key)


def join_values(rows: DataFrame, values: DataFrame, key: str, common: DataFrame) -> DataFrame:
    """rows joined with values, which has each key once. common are the common_keys of rows."""
    few = F.broadcast(common)
    there = rows.join(F.broadcast(values.join(few, key, "left_semi")), key)
    return there.unionByName(rows.join(few, key, "left_anti").join(values, key))
