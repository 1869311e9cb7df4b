"""Reading tables and storing intermediate ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """A new, unused folder name under the storage that the driver and all executors share.

    The session's ``spark.checkpoint.dir`` names that storage; without it a local session
    uses the SQL warehouse folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/run-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to shared storage and read back.

    Later steps read the files instead of computing ``df`` again, also after executors were lost.
    """
    path = f"{shared_folder(df.sparkSession)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
