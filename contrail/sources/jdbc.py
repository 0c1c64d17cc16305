"""Parallel reads of the star from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.schema import AIRLINES, AIRPORTS, CANCELLATION, FLIGHTS

JDBC_SCHEMAS = {
    "flights": FLIGHTS,
    "airlines": AIRLINES,
    "airports": AIRPORTS,
    "cancellation": CANCELLATION,
}


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(
        *[F.col(f"`{by_lower[f.name]}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple:
    """Smallest and largest value of the split column, read by one pushed-down query."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return row[0], row[1]


def id_range_predicates(column: str, lo: int, hi: int, parts: int) -> list[str]:
    """WHERE clauses that split a column into `parts` ranges covering every row exactly once.

    The first range also takes values below lo and nulls, the last values at
    or above its start, so rows outside the observed bounds are not lost.
    """
    parts = max(1, min(parts, hi - lo + 1))
    if parts == 1:
        return ["1 = 1"]
    step = (hi - lo + 1) / parts
    cuts = [lo + int(round(step * k)) for k in range(1, parts)]
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 64,
    properties: dict | None = None,
) -> DataFrame:
    """Read one star table with its declared types.

    With a partition column, the read is split into num_partitions ranges of
    that column (id_range_predicates), one task each, read in parallel. The
    ranges are open at both ends, so no row is missed or read twice whatever
    the bounds; nulls go to the first range. Decimal coordinates come back as
    double.
    """
    props = dict(properties or {})
    if partition_column is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        lo, hi = id_bounds(spark, url, table, partition_column, props)
        if lo is None:
            df = spark.read.jdbc(url, table, properties=props)
        else:
            preds = id_range_predicates(partition_column, int(lo), int(hi), num_partitions)
            df = spark.read.jdbc(url, table, predicates=preds, properties=props)
    return _typed(df, JDBC_SCHEMAS[table]) if table in JDBC_SCHEMAS else df


def read_star_jdbc(
    spark: SparkSession, url: str, num_partitions: int = 64, properties: dict | None = None
) -> dict[str, DataFrame]:
    """The four star tables; the fact is split into ranges of id."""
    return {
        "flights": read_jdbc_table(spark, url, "flights", "id", num_partitions, properties),
        "airlines": read_jdbc_table(spark, url, "airlines", properties=properties),
        "airports": read_jdbc_table(spark, url, "airports", properties=properties),
        "cancellation": read_jdbc_table(spark, url, "cancellation", properties=properties),
    }
