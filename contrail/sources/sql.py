"""SQL access to the star: named views and parameterized SQL text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose each table as a temporary view; the fact is also visible as `flight`."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        if name == "flights":
            df.createOrReplaceTempView("flight")


def parameterized_sql(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run SQL whose :name markers are bound to the given values (never spliced as text)."""
    return spark.sql(sql, args=params)
