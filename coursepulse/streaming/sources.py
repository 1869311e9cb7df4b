"""Streaming sources: the sales topic, or tables of files with the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.schemas import RAW_TABLES, SALE_EVENTS
from coursepulse.sources.paths import is_dir, table_path


#: Files in a micro-batch, so that a catch-up runs in batches of bounded size.
MAX_FILES = 256


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """Read table ``name`` of a folder of Parquet tables as a stream, from its first file.

    A table stored as a folder is streamed directly; a table stored as one file
    is streamed from its parent folder through a file-name filter.
    """
    reader = spark.readStream.schema(RAW_TABLES[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


def stream_files(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file of folder ``path`` with the schema of raw table ``name``."""
    reader = spark.readStream.schema(RAW_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def subscribe(spark: SparkSession, bootstrap_servers: str, topic: str,
              max_offsets_per_trigger: int | None = None,
              options: dict[str, str] | None = None) -> DataFrame:
    """The sales topic from its earliest offset, with the columns of ``sale_events``.

    ``max_offsets_per_trigger`` bounds each micro-batch, so a catch-up after
    downtime proceeds in batches of known size.  Needs Spark's Kafka connector
    on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("bigint").alias("event_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("published_at"),
        F.col("value"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in SALE_EVENTS.fields])
