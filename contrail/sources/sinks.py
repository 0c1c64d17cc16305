"""Text reports, star snapshots and result previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.curve import along_curve
from contrail.sources.tables import read_versioned, write_versioned


def airline_delay_line() -> Column:
    """'<airline_name> TAB <mean>' for the carrier delay report."""
    return F.concat(F.col("airline_name"), F.lit("\t"), F.col("avg_departure_delay").cast("string"))


def weekday_delay_line() -> Column:
    """'Day of Week: <n> TAB Average Delay: <mean>' for the weekday report."""
    return F.concat(
        F.lit("Day of Week: "),
        F.col("day_of_week").cast("string"),
        F.lit("\tAverage Delay: "),
        F.col("avg_delay").cast("string"),
    )


def haul_line() -> Column:
    """'<haul> TAB Total Flights: n, Total Distance: n, Max Distance: n, Avg Distance: x.xx'."""
    return F.format_string(
        "%s\tTotal Flights: %d, Total Distance: %d, Max Distance: %d, Avg Distance: %.2f",
        F.col("haul"),
        F.col("total_flights"),
        F.col("total_distance"),
        F.col("max_distance"),
        F.col("avg_distance"),
    )


REPORT_LAYOUTS = {
    "airline_delay": airline_delay_line,
    "weekday_delay": weekday_delay_line,
    "haul": haul_line,
}


def write_report(result: DataFrame, path: str, layout: str, order_by: list[str]) -> None:
    """Write an aggregated result as text lines in one of the report layouts.

    The write fails when the folder already exists, so a report is never
    overwritten by accident. Reports are small aggregates, written as one
    ordered file.
    """
    line = REPORT_LAYOUTS[layout]()
    (
        result.orderBy(*order_by)
        .select(line.alias("value"))
        .coalesce(1)
        .write.mode("errorifexists")
        .text(path)
    )


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> str:
    """Write a full snapshot of the star: flights partitioned by year and month, dimensions whole.

    The snapshot replaces the previous one as a new committed version; readers
    of read_snapshot see either the old or the new snapshot, never a mix.
    """
    return write_versioned(spark, root, tables, partition_by={"flights": ["year", "month"]})


# What a dashboard selection fixes.
SELECTED_BY = ["origin_airport", "destination_airport", "airline"]


def write_for_selections(spark: SparkSession, tables: dict[str, DataFrame], root: str, rows_per_file: int = 2_000_000, min_files: int = 64) -> str:
    """Write a snapshot whose flights lie close together when they share route and carrier.

    Parquet keeps the smallest and largest value of each column for each file. With this layout they exclude nearly every file for a
    selection of one route and carrier, and most files for one of the three alone. There are at least min_files files, so that a small table can be pruned too.
    """
    files = max(min_files, -(-tables["flights"].count() // rows_per_file))
    return write_versioned(spark, root, tables | {"flights": along_curve(tables["flights"], SELECTED_BY, ["month", "day", "id"], files)})


def selection_ranges(spark: SparkSession, root: str, version: str) -> DataFrame:
    """Per flights file of a snapshot version: its rows and the first and last value of each column that selections fix."""
    flights = read_versioned(spark, root, "flights", version)
    number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    ends = [end(c).alias(f"{name}_{c}") for c in SELECTED_BY for name, end in (("first", F.min), ("last", F.max))]
    return flights.select(number.alias("file_number"), *SELECTED_BY).groupBy("file_number").agg(F.count("*").alias("rows_written"), *ends)


def read_snapshot(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table of the newest committed snapshot."""
    return read_versioned(spark, root, table)


def snapshot_report(spark: SparkSession, root: str, version: str) -> DataFrame:
    """Rows written per flights partition and per dimension table of a snapshot version."""
    flights = (
        read_versioned(spark, root, "flights", version)
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("rows_written"))
        .select(F.lit("flights").alias("table_name"), "year", "month", "rows_written")
    )
    parts = [flights]
    for name in ("airlines", "airports", "cancellation"):
        parts.append(
            read_versioned(spark, root, name, version).agg(F.count(F.lit(1)).alias("rows_written"))
            .select(
                F.lit(name).alias("table_name"),
                F.lit(None).cast("int").alias("year"),
                F.lit(None).cast("int").alias("month"),
                "rows_written",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the first n rows of a result, the way the batch scripts report."""
    df.show(n, truncate=False)


# Rows per flights partition and per dimension, as written by a full snapshot of the star.
WRITE_STAR_SNAPSHOT_SQL = """
SELECT 'flights' AS table_name, year, month, count(*) AS rows_written FROM flights GROUP BY year, month
UNION ALL SELECT 'airlines', NULL, NULL, count(*) FROM airlines
UNION ALL SELECT 'airports', NULL, NULL, count(*) FROM airports
UNION ALL SELECT 'cancellation', NULL, NULL, count(*) FROM cancellation
"""
