"""Partitioned Parquet stores for staged sales and the MTD mart.

Layouts:

- staged sales: ``sale_year=Y/sale_month=M/<batch column>=B``.  A load day (or
  stream micro-batch) is replaced with dynamic partition overwrite, which
  rewrites exactly the partitions present in the new batch; a month is read with
  partition pruning on year and month.
- MTD mart: ``sale_year=Y/sale_month=M/sale_date=D``, so a date-range read
  scans only its days; written whole.
- Refreshed MTD mart: ``sale_year=Y/sale_month=M``, rows sorted by course and
  date.  A month is the unit a refresh rewrites, so all months a batch touches
  are replaced by one job with dynamic partition overwrite, which also clears
  days that lost all their sales and leaves other months untouched; day
  filters still skip row groups through Parquet statistics.

Both are read back with an explicit schema, so partition values keep their
declared types and null partitions come back as nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.schemas import MTD_MART, MTD_MART_COLUMNS, STAGED_SALES
from coursepulse.sources.paths import matching_folders, partition_value, path_exists

MART_PARTITIONS = ["sale_year", "sale_month", "sale_date"]


def _reorder(schema: T.StructType, partitions: list[str]) -> T.StructType:
    """File columns first, then partition columns, as Spark lays out a partitioned table."""
    data = [f for f in schema.fields if f.name not in partitions]
    parts = [schema[p] for p in partitions]
    return T.StructType(data + parts)


def writers(df: DataFrame) -> int:
    """Parallel writer tasks for a partitioned write: one per core of the cluster.

    An explicit count keeps adaptive execution from coalescing a small
    shuffle into a single task that would write every partition folder alone.
    """
    return df.sparkSession.sparkContext.defaultParallelism


def write_mart(mart: DataFrame, path: str) -> None:
    """Replace the whole stored mart, one folder per day, one file per day folder."""
    (mart.select(*MTD_MART_COLUMNS).repartition(writers(mart), *MART_PARTITIONS)
     .write.mode("overwrite").partitionBy(*MART_PARTITIONS).parquet(path))


def month_path(path: str, year, month) -> str:
    return f"{path}/sale_year={partition_value(year)}/sale_month={partition_value(month)}"


def read_mart(spark: SparkSession, path: str, partitions: list[str] = MART_PARTITIONS) -> DataFrame:
    """The stored mart in mart column order; empty if nothing was stored yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], MTD_MART)
    stored = spark.read.schema(_reorder(MTD_MART, partitions)).parquet(path)
    return stored.select(*MTD_MART_COLUMNS)


MONTH_PARTITIONS = ["sale_year", "sale_month"]


def replace_mart_months(months_rows: DataFrame, path: str, months: list[tuple]) -> None:
    """Replace the stored months ``months`` of a month-partitioned mart with ``months_rows``.

    Months with rows are replaced together by one dynamic-overwrite job.  A
    month left without any row has its folder overwritten empty, so it cannot
    keep stale days.  The rebuilt rows (days x courses of a few months) are
    persisted so the staged sales behind them are read once.
    """
    rows = months_rows.select(*MTD_MART_COLUMNS).persist()
    try:
        (rows.repartition(writers(rows), *MONTH_PARTITIONS)
         .sortWithinPartitions(*MONTH_PARTITIONS, "course_id", "sale_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*MONTH_PARTITIONS).parquet(path))
        present = {(r.sale_year, r.sale_month)
                   for r in rows.select(*MONTH_PARTITIONS).distinct().collect()}
        for year, month in months:
            if (year, month) not in present and path_exists(rows.sparkSession, month_path(path, year, month)):
                empty = rows.limit(0).drop(*MONTH_PARTITIONS)
                empty.write.mode("overwrite").parquet(month_path(path, year, month))
    finally:
        rows.unpersist()


def read_month_mart(spark: SparkSession, path: str) -> DataFrame:
    """A month-partitioned mart in mart column order."""
    return read_mart(spark, path, MONTH_PARTITIONS)


def staged_schema(batch_col: str, batch_type: T.DataType) -> T.StructType:
    fields = list(STAGED_SALES.fields) + [T.StructField(batch_col, batch_type)]
    return _reorder(T.StructType(fields), ["sale_year", "sale_month", batch_col])


def _month_value(text: str) -> int | None:
    return None if text == partition_value(None) else int(text)


def batch_months(spark: SparkSession, path: str, batch_col: str, batches: list) -> dict[tuple, list[tuple]]:
    """Every (year, month) that stored partitions of ``batches`` belong to, with those partitions.

    A partition is (folder, batch). Emptied partitions still count: their folders remain, so a
    refresh that was stopped after emptying one still finds the months it has to rebuild.
    """
    wanted, found = {partition_value(b): b for b in batches}, {}
    for folder in matching_folders(spark, f"{path}/sale_year=*/sale_month=*/{batch_col}=*"):
        year, month, batch = (part.partition("=")[2] for part in folder.split("/")[-3:])
        if batch in wanted:
            found.setdefault((_month_value(year), _month_value(month)), []).append((folder, wanted[batch]))
    return found


def replace_staged_batches(staged: DataFrame, path: str, batch_col: str, batches: list) -> list[tuple]:
    """Replace all that is stored of ``batches`` with ``staged``; returns the months they had or have.

    A partition that a batch no longer has rows for is overwritten empty.
    """
    spark = staged.sparkSession
    before = batch_months(spark, path, batch_col, batches)
    present = write_staged_batches(staged, path, batch_col)
    empty = staged.limit(0).drop("sale_year", "sale_month", batch_col)
    for month, partitions in before.items():
        for folder, batch in partitions:
            if (*month, batch) not in present:
                empty.write.mode("overwrite").parquet(folder)
    return sorted({*before, *((year, month) for year, month, _ in present)}, key=str)


#: Rows of one stored partition that a single task writes; larger partitions are split.
ROWS_PER_WRITER = 5_000_000


def write_staged_batches(staged: DataFrame, path: str, batch_col: str) -> set[tuple]:
    """Replace the stored partitions of every batch present in ``staged``; returns (year, month, batch) of each.

    A night's sales mostly fall into one partition. Its rows are spread over as many tasks as
    its row count asks for, by a hash of the row; small partitions stay one file each.
    """
    parts = ["sale_year", "sale_month", batch_col]
    splits = staged.groupBy(*parts).agg(
        F.ceil(F.count("*") / F.lit(ROWS_PER_WRITER)).cast("int").alias("_splits")).collect()
    large = [row for row in splits if row["_splits"] > 1]
    keys = list(parts)
    if large:
        split_count = F.lit(1)
        for row in large:
            here = [F.col(p).eqNullSafe(F.lit(row[p])) for p in parts]
            split_count = F.when(here[0] & here[1] & here[2], row["_splits"]).otherwise(split_count)
        keys.append(F.pmod(F.xxhash64(*staged.columns), split_count))
    tasks = max(writers(staged), sum(row["_splits"] for row in large))
    (staged.repartition(tasks, *keys).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))
    return {tuple(row[p] for p in parts) for row in splits}


def read_staged(spark: SparkSession, path: str, batch_col: str, batch_type: T.DataType) -> DataFrame:
    schema = staged_schema(batch_col, batch_type)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_staged_batches(spark: SparkSession, path: str, batch_col: str, batch_type: T.DataType,
                        batches: list) -> DataFrame:
    """The stored rows of ``batches``; only their folders are listed and read."""
    schema = staged_schema(batch_col, batch_type)
    paths = [folder for partitions in batch_months(spark, path, batch_col, batches).values() for folder, _ in partitions]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*paths)


def read_staged_months(spark: SparkSession, path: str, batch_col: str, batch_type: T.DataType,
                       months: list[tuple]) -> DataFrame:
    """Staged rows of the given (year, month) pairs; only those month folders are listed."""
    schema = staged_schema(batch_col, batch_type)
    paths = [month_path(path, y, m) for y, m in months]
    paths = [p for p in paths if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*paths)


PARTIALS = T.StructType([
    T.StructField("sale_date", T.DateType()),
    T.StructField("course_id", T.StringType()),
    T.StructField("daily_sales_count", T.LongType()),
    T.StructField("daily_revenue", MTD_MART["daily_revenue"].dataType),
    T.StructField("sale_year", T.IntegerType()),
    T.StructField("sale_month", T.IntegerType()),
])


def _partials_schema(batch_col: str, batch_type: T.DataType) -> T.StructType:
    return T.StructType(list(PARTIALS.fields) + [T.StructField(batch_col, batch_type)])


def read_staged_partials(spark: SparkSession, path: str, batch_col: str, batch_type: T.DataType) -> DataFrame:
    """All stored daily partials; none if nothing was stored yet."""
    schema = _partials_schema(batch_col, batch_type)
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def read_partials_months(spark: SparkSession, path: str, batch_col: str, batch_type: T.DataType,
                         months: list[tuple]) -> DataFrame:
    """Stored daily partials of the given (year, month) pairs; only those folders are listed."""
    schema = _partials_schema(batch_col, batch_type)
    paths = [month_path(path, y, m) for y, m in months]
    paths = [p for p in paths if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*paths)


def in_month(year, month):
    """Null-safe filter on a (year, month) pair, so the null month can be addressed too."""
    return (F.col("sale_year").eqNullSafe(F.lit(year).cast("int"))
            & F.col("sale_month").eqNullSafe(F.lit(month).cast("int")))
