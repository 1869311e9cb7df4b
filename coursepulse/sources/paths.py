"""Where jobs keep their state, and small file-system questions about paths.

Jobs that store tables (marts, staged sales, stream checkpoints) write under the
shared folder that the cluster names in ``spark.checkpoint.dir``.  Only a local
session without that setting gets a private temporary folder, and it is then
registered as the session's checkpoint directory so ``DataFrame.checkpoint``
uses it too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, created for local sessions that have none."""
    root = _checkpoint_root(spark)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="coursepulse-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name`` under the checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/coursepulse/{name}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def matching_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, on any Hadoop-compatible file system."""
    fs, hpath = _fs_path(spark, pattern)
    return [str(status.getPath().toString()) for status in fs.globStatus(hpath) or []]


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def partition_value(value) -> str:
    """Directory text of one partition value, as Spark writes it (nulls included)."""
    return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
