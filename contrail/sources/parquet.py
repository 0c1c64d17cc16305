"""Read the star and its companion tables from Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.session import join_path

STAR_TABLES = ("flights", "airlines", "airports", "cancellation")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table stored as <tables_dir>/<name>.parquet (a file or a folder of files)."""
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))


def read_star(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four star tables by name."""
    return {name: read_table(spark, tables_dir, name) for name in STAR_TABLES}
