"""User-activity logs: actions per hour of day and type, the purchase funnel and abandoned carts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.columns import hour_of_day


def hourly_activity_by_type(logs: DataFrame) -> DataFrame:
    """Actions and exact distinct users per (hour of day, event type as stored)."""
    return logs.groupBy(hour_of_day(F.col("event_time")).alias("activity_hour"), "event_type").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("user_id").alias("unique_users"))


def with_activity_parts(logs: DataFrame) -> DataFrame:
    """Activity rows with their calendar date and hour of day."""
    return logs.select("id", "user_id", "event_type", "event_time",
                       F.to_date("event_time").alias("activity_date"),
                       hour_of_day(F.col("event_time")).alias("activity_hour"))


FUNNEL_STEPS = ["view_course", "add_to_cart", "purchase"]


def daily_funnel(logs: DataFrame) -> DataFrame:
    """Distinct users per day who viewed a course, added one to the cart and purchased.

    Event types are compared after trimming and lower-casing, so ``LOGIN`` and
    ``purchase `` count as their plain forms.  (day, step, user) triples are
    de-duplicated first with a map-side-combined aggregate, then counted per day,
    which avoids one expanded copy of the log per distinct count.
    """
    step = F.lower(F.trim(F.col("event_type")))
    triples = (logs.filter(F.col("user_id").isNotNull() & step.isin(FUNNEL_STEPS))
               .select(F.to_date("event_time").alias("activity_date"), step.alias("step"), "user_id")
               .distinct())
    counts = triples.groupBy("activity_date").agg(
        *[F.count_if(F.col("step") == s).alias(n)
          for s, n in zip(FUNNEL_STEPS, ["viewers", "cart_users", "buyers"])])
    return counts.select(
        "activity_date", "viewers", "cart_users", "buyers",
        F.when(F.col("viewers") > 0, F.col("cart_users") / F.col("viewers")).alias("cart_rate"),
        F.when(F.col("viewers") > 0, F.col("buyers") / F.col("viewers")).alias("purchase_rate"))


CART_STEPS = FUNNEL_STEPS[1:]


def cart_actions(logs: DataFrame) -> DataFrame:
    """What known users put into carts and bought: ``user_id``, ``at`` and ``bought``, double-logged actions once."""
    step = F.lower(F.trim(F.col("event_type")))
    return logs.where(F.col("user_id").isNotNull() & step.isin(CART_STEPS)).select(
        "user_id", F.col("event_time").alias("at"), (step == CART_STEPS[1]).alias("bought")).distinct()


def abandoned_carts(actions: DataFrame, latest: Column, patience: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Carts whose user bought nothing within ``patience`` of the last addition.

    ``actions`` are those of :func:`cart_actions`, in any order and with copies. Additions at most
    ``patience`` apart form one cart unless a purchase lies between; a purchase at the same moment comes
    after the addition. Carts whose time is not over before ``latest``, the latest time known, aren't judged yet.
    """
    wait = F.lit(patience)
    in_time = Window.partitionBy("user_id").orderBy("at", "bought")
    # The next action decides about a cart's last addition, so no action looks further than its neighbours.
    steps = (actions.distinct().withColumn("before", F.lag(F.struct("at", "bought")).over(in_time))
             .withColumn("after", F.lead(F.struct("at", "bought")).over(in_time)).where("not bought"))
    continues = ~F.col("before.bought") & (F.col("at") <= F.col("before.at") + wait)
    paid = F.col("after.bought") & (F.col("after.at") <= F.col("at") + wait)
    carts = (steps.withColumn("cart", F.sum(F.when(continues, 0).otherwise(1)).over(Window.partitionBy("user_id").orderBy("at")))
             .groupBy("user_id", "cart")
             .agg(F.min("at").alias("first_add_time"), F.max("at").alias("last_add_time"), F.count(F.lit(1)).alias("adds"),
                  F.bool_or(F.coalesce(paid, F.lit(False))).alias("paid")))
    return carts.where(~F.col("paid") & (F.col("last_add_time") + wait < latest)).select(
        "user_id", "first_add_time", "last_add_time", "adds")
