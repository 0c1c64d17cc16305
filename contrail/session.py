"""Session-level helpers: the shared work folder and table paths."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir, for checkpoints and work tables.

    Jobs that cut lineage or keep streaming progress write below this folder so
    that their files survive the loss of any executor. Only a local run without
    the setting gets a new folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.split("[")[0] == "local":
        # A local run has one machine, so a folder of its own serves all tasks.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="contrail-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for work files")
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() write below the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/checkpoints")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path below the shared folder (not yet created)."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def join_path(root: str, name: str) -> str:
    """Join a directory and a name, whether or not the directory ends with a slash."""
    return root.rstrip("/") + "/" + name


def scale_settings(input_bytes: int, cores: int, partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Session settings for a run over input_bytes of Parquet on `cores` executor cores.

    Shuffle partitions start at about partition_bytes of input each (and at
    least two per core); adaptive execution then coalesces small partitions,
    splits skewed ones in joins and turns joins with a small runtime side into
    broadcasts. Streaming state goes to the RocksDB state store. Pass the
    result to SparkSession.builder.config before the session starts; the
    library never changes a running session's settings.
    """
    partitions = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        # Streaming state (scorecard counts, dedup keys, windows) kept off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
