"""The stored hourly audience: views and exact distinct users per hour of day, a night at a time.

A user counts once in an hour of day, whatever the date. So each day stores only the hours in which a
user was seen for the first time, as one row per user with a bit per hour, and the number of such
users per hour. A night compares its visits with these rows; old visits are never read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.functions.columns import hour_of_day
from coursepulse.operators import traffic
from coursepulse.plans.refresh import VISIT_DAY, as_date, record_run_dates
from coursepulse.sources import store
from coursepulse.sources.paths import path_exists, work_dir
from coursepulse.sources.tables import read_table

FIRST_SEEN = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("hours", T.IntegerType()),
                           T.StructField(VISIT_DAY, T.DateType())])
DAY_AUDIENCE = T.StructType([T.StructField("connection_hour", T.IntegerType()), T.StructField("total_views", T.LongType()),
                             T.StructField("new_users", T.LongType()), T.StructField(VISIT_DAY, T.DateType())])
AUDIENCE = T.StructType([T.StructField("connection_hour", T.IntegerType()), T.StructField("total_views", T.LongType()),
                         T.StructField("unique_users", T.LongType())])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _replace_days(rows: DataFrame, days: DataFrame, path: str) -> None:
    """Replace the partitions of ``days``; a day without rows gets one of nulls, so that nothing old stays."""
    blank = days.select(*[F.col(c) if c == VISIT_DAY else F.lit(None).alias(c) for c in rows.columns])
    (rows.unionByName(blank).repartition(store.writers(rows), VISIT_DAY).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(VISIT_DAY).parquet(path))


def refresh_hourly_audience(spark: SparkSession, visits: DataFrame, root: str, first_day: dt.date,
                            last_day: dt.date) -> DataFrame:
    """Bring the visits of ``first_day`` through ``last_day`` into the stored mart under ``root``; returns the mart.

    A night passes one day, a catch-up several; days must be applied in order. Applying days again, also after a stop,
    replaces what they stored.
    """
    day = F.to_date("visit_time")
    rows = visits.filter((F.col("visit_time") >= F.lit(first_day).cast("timestamp_ntz"))
                         & (F.col("visit_time") < F.lit(last_day + dt.timedelta(days=1)).cast("timestamp_ntz"))).select(
        "connection_id", "user_id", hour_of_day(F.col("visit_time")).alias("connection_hour"), day.alias(VISIT_DAY))
    n_days = (last_day - first_day).days + 1
    days = spark.range(n_days).select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias(VISIT_DAY))
    firsts = (rows.where("user_id IS NOT NULL").groupBy("user_id", "connection_hour").agg(F.min(VISIT_DAY).alias(VISIT_DAY))
              .groupBy("user_id", VISIT_DAY).agg(F.expr("bit_or(shiftleft(1, connection_hour))").alias("hours")))
    known = (_read(spark, f"{root}/first_seen", FIRST_SEEN).filter(F.col(VISIT_DAY) < F.lit(first_day))
             .groupBy("user_id").agg(F.bit_or("hours").alias("known")))
    new = firsts.join(known, "user_id", "left").select(
        "user_id", F.expr("hours & ~coalesce(known, 0)").alias("hours"), VISIT_DAY).where("hours != 0")
    _replace_days(new, days, f"{root}/first_seen")

    stored = _read(spark, f"{root}/first_seen", FIRST_SEEN).filter(F.col(VISIT_DAY).between(first_day, last_day))
    new_users = stored.where("hours IS NOT NULL").select(
        VISIT_DAY, F.explode(F.expr("filter(sequence(0, 23), h -> hours & shiftleft(1, h) != 0)")).alias("connection_hour"))
    counts = (rows.select(VISIT_DAY, "connection_hour", F.col("connection_id").isNotNull().cast("int").alias("view"),
                          F.lit(0).alias("new_user"))
              .unionByName(new_users.withColumn("view", F.lit(0)).withColumn("new_user", F.lit(1)))
              .groupBy("connection_hour", VISIT_DAY).agg(F.sum("view").alias("total_views"), F.sum("new_user").alias("new_users"))
              .select("connection_hour", "total_views", "new_users", VISIT_DAY))
    _replace_days(counts, days, f"{root}/day_audience")
    mart = (_read(spark, f"{root}/day_audience", DAY_AUDIENCE).where("connection_hour IS NOT NULL")
            .groupBy("connection_hour").agg(F.sum("total_views").alias("total_views"), F.sum("new_users").alias("unique_users")))
    mart.coalesce(1).write.mode("overwrite").parquet(f"{root}/mart")
    record_run_dates(spark, f"{root}/runs", [first_day + dt.timedelta(days=i + 1) for i in range(n_days)])
    return spark.read.schema(AUDIENCE).parquet(f"{root}/mart").orderBy(*traffic.peak_order())


def hourly_audience_refresh(spark: SparkSession, tables_dir: str, run_date="2026-03-01") -> DataFrame:
    """The night of ``run_date`` on a mart that covers every earlier day; returns the mart, busiest hour first."""
    visits, last_day = read_table(spark, tables_dir, "user_connections"), as_date(run_date) - dt.timedelta(days=1)
    root = work_dir(spark, "hourly_audience")
    first = visits.agg(F.min(F.to_date("visit_time"))).first()[0]
    if first is not None and first < last_day:
        refresh_hourly_audience(spark, visits, root, first, last_day - dt.timedelta(days=1))
    return refresh_hourly_audience(spark, visits, root, last_day, last_day)


HOURLY_AUDIENCE_REFRESH_SQL = """
SELECT CAST(hour(visit_time) AS INTEGER) AS connection_hour, count(connection_id) AS total_views,
       count(DISTINCT user_id) AS unique_users
FROM user_connections WHERE visit_time < TIMESTAMP '2026-03-01 00:00:00'
GROUP BY 1 ORDER BY total_views DESC, connection_hour
"""
