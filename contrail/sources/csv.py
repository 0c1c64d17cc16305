"""Header CSV readers for the star.

Files are comma-separated with a header row; an empty field is null and text
is kept exactly, spaces included. Header names match the schema without
regard to case, and the airport key may be called IATA_CODE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.schema import STAR_SCHEMAS
from contrail.session import join_path

# Header aliases: the airport CSV names its key column IATA_CODE.
HEADER_ALIASES = {"airports": {"iata_code": "airport_code"}}


def csv_path(csv_dir: str, table: str) -> str:
    """Path of <table>.csv below a directory given with or without a trailing slash."""
    return join_path(csv_dir, f"{table}.csv")


def _raw(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .csv(path)
    )


def read_csv(spark: SparkSession, csv_dir: str, table: str) -> DataFrame:
    """Read flights, airlines, airports or cancellation with the declared types.

    Columns are located by header name (case-insensitive), so the file may order
    them freely; values that do not fit their type become null.
    """
    schema: T.StructType = STAR_SCHEMAS[table]
    raw = _raw(spark, csv_path(csv_dir, table))
    aliases = HEADER_ALIASES.get(table, {})
    by_name = {}
    for name in raw.columns:
        key = name.strip().lower()
        by_name[aliases.get(key, key)] = name
    missing = [f.name for f in schema.fields if f.name not in by_name]
    if missing:
        raise ValueError(f"{table}.csv lacks columns {missing}")
    cols = []
    for field in schema.fields:
        src = F.col(f"`{by_name[field.name]}`")
        if isinstance(field.dataType, T.StringType):
            cols.append(src.alias(field.name))
        else:
            cols.append(src.try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_csv_inferred(spark: SparkSession, csv_dir: str, table: str = "flights") -> DataFrame:
    """Read a header CSV letting Spark infer each column's type; names are lower-cased."""
    df = (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("escape", '"')
        .csv(csv_path(csv_dir, table))
    )
    aliases = HEADER_ALIASES.get(table, {})
    renamed = []
    for name in df.columns:
        key = name.strip().lower()
        renamed.append(F.col(f"`{name}`").alias(aliases.get(key, key)))
    return df.select(*renamed)


def read_star_csv(spark: SparkSession, csv_dir: str) -> dict[str, DataFrame]:
    """All four star tables from <csv_dir>/<table>.csv."""
    return {t: read_csv(spark, csv_dir, t) for t in STAR_SCHEMAS}
