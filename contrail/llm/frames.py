"""Work tables that cut long plans and outlive executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """df written once as Parquet below the shared folder and read back.

    Later steps read the files, so a lost executor never repeats the work
    behind them, and a costly step that feeds two others runs once.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """What tells the rows of a table (doc_id, text) apart: both values, the text as its hash. Never null; a null doc_id sorts last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("print"))


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with `base` that df doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
