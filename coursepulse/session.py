"""Settings for running the jobs on a cluster.

Queries never depend on these: every function works on whatever session it is
given.  They are what a deployment should start from, sized from the volume of
input a job reads.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target bytes of shuffle data per post-shuffle partition.
ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024
# Bytes of a Parquet split read by one task.
MAX_PARTITION_BYTES = 512 * 1024 * 1024


def cluster_settings(input_bytes: int, cores: int, checkpoint_dir: str) -> dict[str, str]:
    """Session settings for a job that reads about ``input_bytes`` on ``cores`` executor cores.

    Shuffle partitions start at one per gigabyte of input (at least two per
    core) and adaptive execution coalesces the many small shuffles of
    aggregated data back down, while skewed join partitions are split.  Times
    are wall-clock, so the session zone is pinned to UTC.  Stream state lives in
    RocksDB so large exact-distinct state spills to local disk instead of memory.
    """
    partitions = max(2 * cores, input_bytes // (1024 ** 3))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(MAX_PARTITION_BYTES),
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.checkpoint.dir": checkpoint_dir,
    }


def build_session(app_name: str, settings: dict[str, str]) -> SparkSession:
    """A session with ``settings`` applied (master and resources come from spark-submit)."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
