"""Visit sessions and what follows from them: when users watch, for how long, and how many at once.

Visits are first reduced to one row per user and slice of the timeline as long as the allowed pause.
All visits of a slice lie closer together than the pause, so they always share a session, and a
slice needs only its first and last time and its count. Spark combines these on the map side,
so a user with a large share of all visits reaches a window as at most one row per slice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.columns import hour_start, wall_clock_micros

#: Stands for every visitor who is not logged in.
GUEST = "GUEST"
PAUSE = dt.timedelta(minutes=30)
#: Rows of timelines that one task puts in order, on average.
ROWS_PER_TASK = 500_000


def known_visitors(visits: DataFrame) -> DataFrame:
    """Visits whose user is known: not null and not the guest account."""
    return visits.filter(F.col("user_id") != GUEST)


def dealt_timelines(timelines: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``timelines`` of about ``n_rows`` rows, dealt by ``keys`` over as many tasks as their rows ask for.

    Ordered rows take many times the memory of the compressed data by which adaptive execution
    merges partitions. It leaves a given number of partitions as it is.
    """
    usual = int(timelines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return timelines.repartition(max(usual, n_rows // ROWS_PER_TASK + 1), *keys)


def visit_sessions(visits: DataFrame, gap: dt.timedelta = PAUSE) -> DataFrame:
    """One row per known user and session: start, end, number of visits and duration in whole seconds.

    A visit belongs to the running session if it comes at most ``gap`` after the one before.
    Every row counts as a visit, also copies; midnight does not end a session.
    """
    micros = gap // dt.timedelta(microseconds=1)
    if micros <= 0:
        raise ValueError("gap must be positive")
    slices = known_visitors(visits).groupBy(
        "user_id", F.floor(wall_clock_micros(F.col("visit_time")) / micros).alias("slice")).agg(
        F.min("visit_time").alias("first"), F.max("visit_time").alias("last"), F.count(F.lit(1)).alias("visits"))
    in_time = Window.partitionBy("user_id").orderBy("slice")
    pause = wall_clock_micros(F.col("first")) - wall_clock_micros(F.lag("last").over(in_time))
    numbered = (dealt_timelines(slices, visits.count(), "user_id").withColumn("starts", F.when(pause <= micros, 0).otherwise(1))
                .withColumn("session", F.sum("starts").over(in_time)))
    sessions = numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("visits").cast("bigint").alias("visits"))
    seconds = F.floor((wall_clock_micros(F.col("session_end")) - wall_clock_micros(F.col("session_start"))) / 1_000_000)
    return sessions.select("user_id", "session_start", "session_end", "visits",
                           seconds.cast("bigint").alias("duration_seconds"))


def peak_users_online(visits: DataFrame, idle: dt.timedelta = PAUSE) -> DataFrame:
    """The largest number of known users online at one moment of each clock hour, and the first such moment.

    A user is online from a visit until ``idle`` after it, exclusive. Arrivals and departures are
    added up per moment before any ordering, so an hour is a few thousand rows however many
    users it has. Hours in which nobody is online have no row.
    """
    length = F.lit(idle)
    online = visit_sessions(visits, idle).select("session_start", (F.col("session_end") + length).alias("gone"))
    hour = F.expr("INTERVAL 1 HOUR")
    last_hour = hour_start(F.col("gone") - F.expr("INTERVAL 0.000001 SECOND"))
    per_hour = online.select("session_start", "gone", F.explode(
        F.sequence(hour_start(F.col("session_start")), last_hour, hour)).alias("hour_start"))
    changes = per_hour.select("hour_start", F.explode(F.array(
        F.struct(F.greatest("session_start", "hour_start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.when(F.col("gone") < F.col("hour_start") + hour, F.col("gone")).alias("at"),
                 F.lit(-1).alias("change")))).alias("c")).select("hour_start", "c.*").where("at IS NOT NULL")
    moments = changes.groupBy("hour_start", "at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("hour_start").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = moments.withColumn("users", F.sum("change").over(so_far))
    earliest_peak = F.max(F.struct("users", (-wall_clock_micros(F.col("at"))).alias("earlier"), "at"))
    return counted.groupBy("hour_start").agg(earliest_peak.alias("peak")).select(
        "hour_start", F.col("peak.users").cast("bigint").alias("peak_users"), F.col("peak.at").alias("peak_time"))


def learner_retention(visits: DataFrame) -> DataFrame:
    """Monthly cohorts of known users by first visit, with the share that visits in each later month."""
    months = known_visitors(visits).select(
        "user_id", F.trunc(F.to_date("visit_time"), "month").alias("month")).distinct()
    cohorts = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = cohorts.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_users"))
    # Everybody of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"))
