"""A keyed result table that streaming micro-batches merge into, exactly once.

Rows are grouped into partitions by one column. Each micro-batch rewrites
only the partitions it touches: the touched partitions' current rows and the
batch are merged, and the result is written below a folder named after the
batch id, then recorded in a commit log. Readers take, per partition, the
newest committed batch, so a batch that dies half-way is invisible. When Spark runs
a batch again after a restart, a half-written one overwrites its own folder and
a committed one changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import join_path

PART = "_part"


class KeyedTable:
    """A table below root, partitioned by `partition_col`, merged batch by batch."""

    def __init__(self, spark: SparkSession, root: str, partition_col: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_col = partition_col

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(join_path(self.root, "_commits"))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def _is_committed(self, batch_id: int) -> bool:
        commits = self._commits()
        return commits is not None and not commits.where(F.col("batch") == batch_id).isEmpty()

    def _commit(self, batch_id: int, parts: list[str]) -> None:
        record = self.spark.createDataFrame([(batch_id, parts)], "batch long, parts array<string>")
        record.coalesce(1).write.mode("append").parquet(join_path(self.root, "_commits"))

    def _latest_paths(self, parts: list | None = None, before: int | None = None) -> list[str]:
        commits = self._commits()
        if commits is None:
            return []
        c = commits.select("batch", F.explode("parts").alias("p"))
        if before is not None:
            c = c.where(F.col("batch") < before)
        if parts is not None:
            c = c.where(F.col("p").isin(parts))
        latest = c.groupBy("p").agg(F.max("batch").alias("batch")).collect()
        return [join_path(self.root, f"b={r['batch']:020d}/{PART}={r['p']}") for r in latest]

    def batches(self, after: int = -1) -> list[int]:
        """The committed batches after this one, in order."""
        commits = self._commits()
        return [] if commits is None else sorted(r[0] for r in commits.where(F.col("batch") > after).select("batch").collect())

    def read(self, parts: list | None = None, before: int | None = None) -> DataFrame | None:
        """Current rows (of the given partitions, as of batches before `before`), or None when empty."""
        paths = self._latest_paths(parts, before)
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def merge(self, batch: DataFrame, batch_id: int, combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Merge one micro-batch: combine(current rows of the touched partitions, batch) becomes those partitions.

        A batch that is already committed is left as it is: Spark runs a batch again when a job
        ends between this commit and its own, and readers may be using the files.
        """
        if self._is_committed(batch_id):
            return
        batch = batch.persist()
        try:
            keyed = batch.withColumn(PART, F.col(self.partition_col).cast("string"))
            parts = [r[0] for r in keyed.select(PART).distinct().collect()]
            if not parts:
                return
            current = self.read(parts, before=batch_id)
            merged = combine(current, batch).withColumn(PART, F.col(self.partition_col).cast("string"))
            # Few files per partition; adaptive execution splits those of large ones over several tasks.
            (
                merged.hint("rebalance", PART)
                .write.mode("overwrite")
                .partitionBy(PART)
                .parquet(join_path(self.root, f"b={batch_id:020d}"))
            )
            self._commit(batch_id, parts)
        finally:
            batch.unpersist()

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Add one micro-batch as a partition of its own, so that it writes no more than its own rows."""
        self.merge(batch.withColumn(self.partition_col, F.lit(batch_id)), batch_id, lambda current, rows: rows)

    def append_in_place(self, batch: DataFrame, batch_id: int) -> None:
        """Like append, for large batches: every task writes the rows it has, which are neither kept nor shuffled."""
        if self._is_committed(batch_id):
            return
        path = join_path(self.root, f"b={batch_id:020d}/{PART}={batch_id}")
        batch.withColumn(self.partition_col, F.lit(batch_id)).write.mode("overwrite").parquet(path)
        self._commit(batch_id, [str(batch_id)])


def replace_by_key(keys: list[str]) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """Merge where a batch row replaces the current row of its key (absolute values, as in update mode).

    Keys compare null-safely, so a null key part matches a null.
    """

    def combine(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        if current is None:
            return batch
        cur = current.select(*batch.columns).alias("cur")
        new = batch.select(*keys).alias("new")
        same = None
        for k in keys:
            eq = F.col(f"cur.{k}").eqNullSafe(F.col(f"new.{k}"))
            same = eq if same is None else same & eq
        kept = cur.join(new, same, "left_anti")
        return kept.unionByName(batch)

    return combine


def add_by_key(keys: list[str], value: str) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """Merge where a batch row's value is added to the current one of its key; null key parts match."""

    def combine(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        if current is None:
            return batch
        return current.select(*batch.columns).unionByName(batch).groupBy(*keys).agg(F.sum(value).alias(value))

    return combine
