"""Links between what users looked at and what they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.columns import page_path
from coursepulse.operators.sessions import dealt_timelines, known_visitors


def views_before_purchase(orders: DataFrame, visits: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each of ``orders``: how often, first and last, its buyer saw the course's page up to the purchase.

    Views and orders of a user and page are put on one timeline, where an order reads the running
    count, so no list of (order, view) pairs ever exists. Views of the same moment are one row,
    combined on the map side. A view at exactly the order's time counts; guests and nulls match nothing.
    """
    pages = catalog.select("course_id", F.col("detail_page").alias("page"))
    seen = (known_visitors(visits).select("user_id", page_path(F.col("viewed_page")).alias("page"), "visit_time")
            .join(pages.select("page").distinct(), "page", "left_semi")
            .groupBy("user_id", "page", F.col("visit_time").alias("at")).agg(F.count(F.lit(1)).alias("views")))
    bought = orders.select("order_id", F.col("user_id").alias("buyer"), "course_id", "created_at").join(
        pages, "course_id", "left")
    can_match = (F.col("page").isNotNull() & F.col("created_at").isNotNull() & F.col("buyer").isNotNull())
    # Orders that match nothing would otherwise all share the null key.
    alone = F.when(~can_match, F.col("order_id"))
    columns = ["order_id", "buyer", "course_id", "user_id", "page", "alone", "at", "views"]
    timeline = bought.select("order_id", "buyer", "course_id", F.col("buyer").alias("user_id"), "page",
                             alone.alias("alone"), F.col("created_at").alias("at"),
                             F.lit(None).cast("bigint").alias("views")).unionByName(
        seen.select(*[c if c in seen.columns else F.lit(None).cast("string").alias(c) for c in columns]))
    so_far = (Window.partitionBy("user_id", "page", "alone").orderBy("at", F.col("order_id").isNotNull())
              .rowsBetween(Window.unboundedPreceding, 0))
    view_time = F.when(F.col("views").isNotNull(), F.col("at"))
    dealt = dealt_timelines(timeline, visits.count(), "user_id", "page", "alone")
    return (dealt.withColumn("views_before", F.coalesce(F.sum("views").over(so_far), F.lit(0)).cast("bigint"))
            .withColumn("first_view_time", F.min(view_time).over(so_far))
            .withColumn("last_view_time", F.max(view_time).over(so_far))
            .where("order_id IS NOT NULL")
            .select("order_id", F.col("buyer").alias("user_id"), "course_id", F.col("at").alias("created_at"),
                    "views_before", "first_view_time", "last_view_time"))
