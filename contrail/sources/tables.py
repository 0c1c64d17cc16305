"""Versioned tables: replace a table's contents so that readers never see a mix.

Each write goes to a new version folder. Once every part of the version is
written, a one-row commit record is appended to <root>/_commits. Readers take
the newest committed version, so a job that dies mid-write leaves the previous
version in place, and a rerun simply commits a newer one. Old versions are not
deleted here; retention is the owner's decision.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import join_path

COMMITS = "_commits"


def new_version() -> str:
    """A version name that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_versioned(
    spark: SparkSession,
    root: str,
    parts: dict[str, DataFrame],
    partition_by: dict[str, list[str]] | None = None,
    version: str | None = None,
) -> str:
    """Write each named part below a new version of root and commit it; returns the version."""
    version = version or new_version()
    partition_by = partition_by or {}
    for name, df in parts.items():
        keys = partition_by.get(name)
        # Rows of a partition meet in few tasks, so it gets few files; adaptive execution splits large ones.
        writer = (df.hint("rebalance", *keys) if keys else df).write.mode("overwrite")
        if keys:
            writer = writer.partitionBy(*keys)
        writer.parquet(join_path(root, f"v={version}/{name}"))
    commit = spark.createDataFrame([(version, sorted(parts))], "version string, parts array<string>")
    commit.coalesce(1).write.mode("append").parquet(join_path(root, COMMITS))
    return version


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version of root, or None when nothing was committed."""
    try:
        commits = spark.read.parquet(join_path(root, COMMITS))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    row = commits.agg(F.max("version")).first()
    return row[0] if row else None


def committed_versions(spark: SparkSession, root: str, since: str | None = None) -> list[str]:
    """The committed versions in order; with `since`, from the newest that holds this part on."""
    if current_version(spark, root) is None:
        return []
    commits = spark.read.parquet(join_path(root, COMMITS))
    if since is not None:
        start = commits.where(F.array_contains("parts", since)).agg(F.max("version")).first()[0]
        commits = commits.where(F.col("version") >= F.lit(start))
    return sorted(row[0] for row in commits.select("version").collect())


def read_versions(spark: SparkSession, root: str, part: str, versions: list[str]) -> DataFrame:
    """One part of several versions that all hold it, with the version in the column `version`."""
    rows = spark.read.parquet(*[join_path(root, f"v={version}/{part}") for version in versions])
    return rows.withColumn("version", F.regexp_extract("_metadata.file_path", "/v=([^/]+)/", 1))


def read_versioned(spark: SparkSession, root: str, part: str, version: str | None = None) -> DataFrame:
    """One part of the newest committed version (or of the given version)."""
    version = version or current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version below {root}")
    return spark.read.parquet(join_path(root, f"v={version}/{part}"))
