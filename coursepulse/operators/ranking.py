"""Rankings, extremes and gap-free serial numbers.

Ranks and extremes here run over aggregated rows (one per course or hour), so
their inputs are dimension-sized.  Serial numbering runs over raw rows and is
fully distributed: rows are range-partitioned by the ordering key, numbered
within each partition, and offset by the counts of the partitions before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, measure: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Add ``name``: 1 plus the number of rows (in the partition) with a strictly greater measure.

    Ties share a rank and the next rank is skipped; null measures rank last.
    """
    w = Window.partitionBy(*(partition_by or [])).orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn(name, F.rank().over(w).cast("int"))


def extremes(df: DataFrame, measure: str, labels: tuple[str, str], columns: list[str]) -> DataFrame:
    """Rows whose ``measure`` equals the maximum (first label) or minimum (second label).

    Ties are kept and null measures are never candidates.  The maximum and
    minimum are scalar subqueries, evaluated once and broadcast as literals.
    """
    candidates = df.filter(F.col(measure).isNotNull())
    high = candidates.agg(F.max(measure)).scalar()
    low = candidates.agg(F.min(measure)).scalar()
    best = candidates.filter(F.col(measure) == high).select(F.lit(labels[0]).alias("extreme"), *columns)
    worst = candidates.filter(F.col(measure) == low).select(F.lit(labels[1]).alias("extreme"), *columns)
    return best.unionByName(worst)


def serial_numbers(df: DataFrame, order_by: list[Column], name: str, start_after: int = 0,
                   partitions: int | None = None) -> DataFrame:
    """Add ``name``: ``start_after + 1, start_after + 2, ...`` in ``order_by`` order, without gaps.

    ``order_by`` must be a total order (end it with a unique key) for the numbers
    to be repeatable.  Rows are range-partitioned and sorted, each row gets its
    position within its partition, and the partition sizes (one small row per
    partition) give each partition's offset.  The positioned rows are
    checkpointed to the session's reliable checkpoint folder first, so the
    sampled range bounds cannot change between the counting and the numbering.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    positioned = ranged.select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono")).checkpoint(eager=True)
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                            F.min("_mono").alias("_first"))
    offsets = sizes.select(
        "_part", "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    numbered = positioned.join(F.broadcast(offsets), "_part")
    number = (F.lit(start_after) + F.coalesce(F.col("_before"), F.lit(0))
              + (F.col("_mono") - F.col("_first")) + 1).cast("bigint")
    return numbered.withColumn(name, number).drop("_part", "_mono", "_first", "_before")
