"""User-activity stream: exact landing and live hour-of-day and timeline counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.columns import hour_of_day, hour_start
from coursepulse.operators.activity import abandoned_carts, cart_actions, with_activity_parts
from coursepulse.operators.traffic import APPROX_RSD
from coursepulse.sources.paths import work_dir
from coursepulse.streaming.sales import append_stream, complete_to_table, with_trigger
from coursepulse.streaming.sources import stream_table


def land_activity(logs: DataFrame, target: str, checkpoint: str, every: str | None = None):
    """Append every activity row once to ``target`` with its date and hour; restarts resume."""
    return append_stream(with_activity_parts(logs), target, checkpoint, every)


def stream_activity_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every activity row exactly once, with its date and hour, in a table."""
    root = work_dir(spark, "activity_stream")
    land_activity(stream_table(spark, tables_dir, "activity_logs"), f"{root}/activity",
                  f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/activity")


def live_peak_hours(logs: DataFrame) -> DataFrame:
    """Actions per hour of day, every row counted."""
    return logs.groupBy(hour_of_day(F.col("event_time")).alias("activity_hour")).agg(
        F.count(F.lit(1)).alias("total_actions"))


def stream_peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live actions per hour of day from the activity stream."""
    root = work_dir(spark, "peak_hours_stream")
    complete_to_table(live_peak_hours(stream_table(spark, tables_dir, "activity_logs")),
                       f"{root}/hours", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/hours")


def live_approx_hourly_users(logs: DataFrame) -> DataFrame:
    """Actions and a mergeable HyperLogLog++ estimate of distinct users per hour of day."""
    return logs.groupBy(hour_of_day(F.col("event_time")).alias("activity_hour")).agg(
        F.count(F.lit(1)).alias("total_actions"),
        F.approx_count_distinct("user_id", APPROX_RSD).cast("double").alias("approx_users"))


def stream_approx_hourly_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live actions and a distinct-user estimate per hour of day from the activity stream."""
    root = work_dir(spark, "approx_users_stream")
    complete_to_table(live_approx_hourly_users(stream_table(spark, tables_dir, "activity_logs")),
                       f"{root}/hours", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/hours")


LANDED_ACTIONS = "window_start timestamp_ntz, user_id string, actions long, month date, batch_id long"
TIMELINE = "window_start timestamp_ntz, actions long, unique_users long, batch_id long"


def hourly_timeline(logs: DataFrame, root: str, checkpoint: str, every: str | None = None):
    """Start the live count behind the hourly timeline; returns the running query.

    A micro-batch lands its rows, reduced to one per hour and user, and counts again the hours that it
    touched, and only those, from everything landed for them. Nothing is kept as stream state, so
    that does not grow with the users, and no late row is dropped. A retried batch
    replaces its own folders.
    """
    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (batch.groupBy(hour_start(F.col("event_time")).alias("window_start"), "user_id")
                .agg(F.count(F.lit(1)).alias("actions"))
                .withColumn("month", F.trunc("window_start", "month")).withColumn("batch_id", F.lit(batch_id)))
        (rows.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month", "batch_id").parquet(f"{root}/landed"))
        landed = spark.read.schema(LANDED_ACTIONS).parquet(f"{root}/landed")
        touched = landed.where(F.col("batch_id") == batch_id).select("month", "window_start").distinct()
        (landed.where(F.col("batch_id") <= batch_id).join(touched, ["month", "window_start"], "left_semi")
         .groupBy("window_start").agg(F.sum("actions").alias("actions"), F.count_distinct("user_id").alias("unique_users"))
         .write.mode("overwrite").parquet(f"{root}/timeline/batch_id={batch_id}"))

    writer = logs.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
    return with_trigger(writer, every).start()


def read_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each hour as the last batch that touched it counted it."""
    latest = spark.read.schema(TIMELINE).parquet(f"{root}/timeline").groupBy("window_start").agg(
        F.max(F.struct("batch_id", "actions", "unique_users")).alias("latest"))
    return latest.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                         "latest.actions", "latest.unique_users")


def stream_hourly_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live actions and exact distinct users per clock-hour window from the activity stream."""
    root = work_dir(spark, "timeline_stream")
    logs = stream_table(spark, tables_dir, "activity_logs")
    hourly_timeline(logs, root, f"{root}/checkpoint").awaitTermination()
    return read_timeline(spark, root)


CART_ACTIONS = "user_id string, at timestamp_ntz, bought boolean, batch_id long"
CLOCK = "latest timestamp_ntz, batch_id long"


def land_cart_actions(logs: DataFrame, root: str, checkpoint: str, every: str | None = None):
    """Start landing cart additions and purchases, and the latest time seen; returns the running query.

    Each micro-batch writes folders of its own, which a retry after a stop replaces. Whether a cart is
    abandoned depends on actions that may still come late, so it is decided when the carts are read.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        cart_actions(batch).write.mode("overwrite").parquet(f"{root}/actions/batch_id={batch_id}")
        batch.agg(F.max("event_time").alias("latest")).write.mode("overwrite").parquet(f"{root}/clock/batch_id={batch_id}")

    return with_trigger(logs.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint), every).start()


def read_abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """The carts that are abandoned by everything landed so far."""
    latest = spark.read.schema(CLOCK).parquet(f"{root}/clock").agg(F.max("latest")).scalar()
    actions = spark.read.schema(CART_ACTIONS).parquet(f"{root}/actions").drop("batch_id")
    return abandoned_carts(actions, latest)


def stream_abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who filled a cart and bought nothing within a day, from the activity stream."""
    root = work_dir(spark, "carts_stream")
    land_cart_actions(stream_table(spark, tables_dir, "activity_logs"), root, f"{root}/checkpoint").awaitTermination()
    return read_abandoned_carts(spark, root)


# Each query's result stated in DuckDB SQL over views named like the raw tables.

STREAM_PEAK_HOURS_SQL = """
SELECT CAST(hour(event_time) AS INTEGER) AS activity_hour, count(*) AS total_actions
FROM activity_logs GROUP BY 1
"""

STREAM_HOURLY_TIMELINE_SQL = """
SELECT date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS actions, count(DISTINCT user_id) AS unique_users
FROM activity_logs GROUP BY 1
"""

STREAM_ACTIVITY_APPEND_SQL = """
SELECT id, user_id, event_type, event_time, CAST(event_time AS DATE) AS activity_date,
       CAST(hour(event_time) AS INTEGER) AS activity_hour
FROM activity_logs
"""

STREAM_ABANDONED_CARTS_SQL = """
WITH a AS (SELECT DISTINCT user_id, event_time AS t, lower(trim(event_type)) AS step FROM activity_logs
           WHERE user_id IS NOT NULL AND lower(trim(event_type)) IN ('add_to_cart', 'purchase')),
adds AS (SELECT user_id, t, lag(t) OVER (PARTITION BY user_id ORDER BY t) AS previous FROM a WHERE step = 'add_to_cart'),
starts AS (SELECT *, CASE WHEN t <= previous + INTERVAL 24 HOUR AND NOT EXISTS (
               SELECT 1 FROM a b WHERE b.user_id = adds.user_id AND step = 'purchase' AND b.t >= previous AND b.t < adds.t)
               THEN 0 ELSE 1 END AS s FROM adds),
carts AS (SELECT user_id, min(t) AS first_add_time, max(t) AS last_add_time, count(*) AS adds
          FROM (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY t) AS cart FROM starts) n GROUP BY user_id, cart)
SELECT * FROM carts c WHERE last_add_time + INTERVAL 24 HOUR < (SELECT max(event_time) FROM activity_logs)
  AND NOT EXISTS (SELECT 1 FROM a b WHERE b.user_id = c.user_id AND step = 'purchase'
                  AND b.t BETWEEN last_add_time AND last_add_time + INTERVAL 24 HOUR)
"""
