"""Visit traffic: hour-of-day, weekday, daily and timeline counts, exact and approximate.

Exact distinct users are planned by Spark as a two-level aggregate: (bucket,
user) pairs are reduced on the map side first, so a very frequent user such as
``GUEST`` never piles its raw rows into one task.  The approximate variants use
HyperLogLog++ sketches, merged across partitions, whose size does not grow with
the number of users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.columns import hour_of_day, hour_start, page_path, weekday_of
from coursepulse.operators.ranking import rank_desc
from coursepulse.operators.sales import course_summary
from coursepulse.schemas import MONEY

# Relative standard deviation asked of HyperLogLog++; 1% keeps a 5% error bound far away.
APPROX_RSD = 0.01


def hourly_traffic(visits: DataFrame, time_col: str = "visit_time") -> DataFrame:
    """Rows per hour of day of ``time_col``, pooled over all dates; every row counts."""
    return visits.groupBy(hour_of_day(F.col(time_col)).alias("visit_hour")).agg(
        F.count(F.lit(1)).alias("total_visits"))


def traffic_order() -> list[Column]:
    """Busiest hour first, ties by hour."""
    return [F.col("total_visits").desc(), F.col("visit_hour").asc()]


def hourly_audience(visits: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per hour of day (and ``by`` columns): non-null visit ids and exact distinct users."""
    keys = [hour_of_day(F.col("visit_time")).alias("connection_hour")] + [F.col(c) for c in by or []]
    return visits.groupBy(*keys).agg(
        F.count("connection_id").alias("total_views"),
        F.count_distinct("user_id").alias("unique_users"))


def peak_order() -> list[Column]:
    return [F.col("total_views").desc(), F.col("connection_hour").asc()]


def device_order() -> list[Column]:
    return [F.col("total_views").desc(), F.col("connection_hour").asc_nulls_first(),
            F.col("device").asc_nulls_first()]


def approx_hourly_audience(visits: DataFrame) -> DataFrame:
    """Per hour of day: non-null visit ids and an approximate distinct-user count."""
    return visits.groupBy(hour_of_day(F.col("visit_time")).alias("connection_hour")).agg(
        F.count("connection_id").alias("total_views"),
        F.approx_count_distinct("user_id", APPROX_RSD).cast("double").alias("approx_unique_users"))


def weekday_hour_traffic(visits: DataFrame) -> DataFrame:
    """Visits and distinct users per (weekday 1=Monday..7=Sunday, hour of day)."""
    return visits.groupBy(weekday_of(F.col("visit_time")).alias("weekday"),
                          hour_of_day(F.col("visit_time")).alias("visit_hour")).agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.count_distinct("user_id").alias("unique_users"))


def daily_active_users(visits: DataFrame) -> DataFrame:
    """Visits and exact distinct visiting users per calendar day."""
    return visits.groupBy(F.to_date("visit_time").alias("visit_date")).agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.count_distinct("user_id").alias("active_users"))


def approx_daily_active_users(visits: DataFrame) -> DataFrame:
    """Visits and approximate distinct visiting users per calendar day."""
    return visits.groupBy(F.to_date("visit_time").alias("visit_date")).agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.approx_count_distinct("user_id", APPROX_RSD).cast("double").alias("approx_active_users"))


def hourly_timeline(visits: DataFrame) -> DataFrame:
    """Visits and distinct users per clock hour along the timeline."""
    return visits.groupBy(hour_start(F.col("visit_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.count_distinct("user_id").alias("unique_users"))


def page_views(visits: DataFrame, by_day: bool) -> DataFrame:
    """Views per page path (query string removed), per day if ``by_day``.

    Aggregating before any join with the catalog leaves one row per path (and day).
    """
    keys: list[Column] = [page_path(F.col("viewed_page")).alias("page")]
    if by_day:
        keys.insert(0, F.to_date("visit_time").alias("activity_date"))
    aggs = [F.count(F.lit(1)).alias("views")]
    if not by_day:
        aggs.append(F.count_distinct("user_id").alias("unique_viewers"))
    return visits.filter(F.col("viewed_page").isNotNull()).groupBy(*keys).agg(*aggs)


def sales_engagement(mart: DataFrame, visits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each course's daily page views beside its daily completed sales, with sales per view.

    A view belongs to a course when the visited path without its query string
    equals the course's catalog page.  Views are aggregated per (day, path)
    before the join with the catalog, and the full outer join with the mart
    sees one row per (day, course) on each side.  A missing side counts zero
    views, sales and revenue; a null revenue of an existing mart row stays null.
    """
    pages = catalog.select("course_id", F.col("detail_page").alias("page"))
    views = page_views(visits, by_day=True).join(pages, "page").groupBy(
        "activity_date", "course_id").agg(F.sum("views").alias("views"))
    sold = mart.select(F.col("sale_date").alias("activity_date"), F.col("course_id").alias("_course"),
                       "daily_sales_count", "daily_revenue", F.lit(True).alias("_sold"))
    joined = views.join(sold, (views.activity_date == sold.activity_date)
                        & views.course_id.eqNullSafe(sold._course), "full_outer")
    zero = F.lit(0).cast(MONEY)
    out = joined.select(
        F.coalesce(views.activity_date, sold.activity_date).alias("activity_date"),
        F.coalesce(views.course_id, sold._course).alias("course_id"),
        F.coalesce(F.col("views"), F.lit(0)).cast("bigint").alias("views"),
        F.coalesce(F.col("daily_sales_count"), F.lit(0)).cast("bigint").alias("daily_sales_count"),
        F.when(F.col("_sold").isNull(), zero).otherwise(F.col("daily_revenue")).cast(MONEY)
        .alias("daily_revenue"))
    return out.filter(F.col("activity_date").isNotNull()).withColumn(
        "sales_per_view", F.when(F.col("views") != 0, F.col("daily_sales_count") / F.col("views")))


def course_views_rank(mart: DataFrame, visits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every catalog course with its all-time views, distinct viewers and sales, ranked by views.

    Visits of other pages are left out before viewers are counted; views and distinct
    viewers are then aggregated per page path, and sales come from the mart per course.
    """
    course_pages = catalog.select("detail_page")
    views = page_views(visits.join(course_pages, page_path(F.col("viewed_page")) == F.col("detail_page"), "left_semi"),
                       by_day=False)
    totals = course_summary(mart).select("course_id", "total_sales_count", "total_revenue")
    out = (catalog.select("course_id", "title", "detail_page")
           .join(views, catalog.detail_page == views.page, "left")
           .join(totals, "course_id", "left")
           .select("course_id", "title",
                   F.coalesce(F.col("views"), F.lit(0)).cast("bigint").alias("views"),
                   F.coalesce(F.col("unique_viewers"), F.lit(0)).cast("bigint").alias("unique_viewers"),
                   F.coalesce(F.col("total_sales_count"), F.lit(0)).cast("bigint")
                   .alias("total_sales_count"),
                   F.coalesce(F.col("total_revenue"), F.lit(0)).cast(MONEY).alias("total_revenue")))
    return rank_desc(out, "views", "views_rank")
