"""Layout along a space-filling curve: rows that agree in several columns lie in the same few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 10


def _cells(df: DataFrame, column: str, name: str) -> DataFrame:
    """(column, name): for each value the share of rows with a smaller one, in 2^BITS steps; frequent values get room of their own."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    # One row per value, so the window is as small as the column's dimension.
    before = F.sum("n").over(Window.orderBy(column)) - F.col("n") / 2
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(column, F.floor(before / total * (1 << BITS)).cast("long").alias(name))


def interleaved(cells: list[Column]) -> Column:
    """The cells' bits taken in turn, highest first: close positions mean close cells in every column."""
    position = F.lit(0).cast("long")
    for bit in range(BITS):
        for place, cell in enumerate(reversed(cells)):
            position = position.bitwiseOR(F.shiftleft(F.shiftright(cell, bit).bitwiseAND(F.lit(1)), bit * len(cells) + place))
    return position


def along_curve(df: DataFrame, columns: list[str], then: list[str], files: int) -> DataFrame:
    """The rows of df in `files` partitions of about equal size, in the order of a curve through the space of columns.

    Each column has few distinct values, such as the keys of a dimension (at most six columns); null comes first. Rows at the same
    position go on by the columns `then`, so a frequent combination spreads over as many partitions as it fills.
    """
    placed, names = df, [f"_cell_{c}" for c in columns]
    for column, name in zip(columns, names):
        placed = placed.join(_cells(df, column, name), column, "left")
    position = interleaved([F.coalesce(name, F.lit(0).cast("long")) for name in names])
    order = ["_position", *then]
    return placed.withColumn("_position", position).repartitionByRange(files, *order).sortWithinPartitions(*order).select(*df.columns)
