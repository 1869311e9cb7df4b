"""Sales marts: daily revenue per course with month-, year- and all-time running totals.

Plan shape at scale: the daily aggregate is partially aggregated on the map side,
so a course holding a large share of the orders never concentrates raw rows in
one task; only (day, course) partial sums are shuffled.  Every running total is a
window over that small daily table, and each window partition holds one course's
days of a month, a year or its whole history, never order rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.columns import month_index, month_of, share_pct, year_of
from coursepulse.operators.staging import completed, stage_sales
from coursepulse.schemas import MONEY, MTD_MART_COLUMNS

RESETS = {
    "month": ["course_id", "sale_year", "sale_month"],
    "year": ["course_id", "sale_year"],
    None: ["course_id"],
}


def daily_sales(kept: DataFrame) -> DataFrame:
    """One row per (sale_date, course_id) with completed-sale count and exact revenue.

    ``daily_sales_count`` counts non-null order ids; ``daily_revenue`` sums
    non-null prices and is null when all are null.  Null keys form their own groups.
    """
    daily = kept.groupBy("sale_date", "course_id").agg(
        F.count("order_id").alias("daily_sales_count"),
        F.sum("price").cast(MONEY).alias("daily_revenue"),
    )
    return daily.select(
        "sale_date",
        year_of(F.col("sale_date")).alias("sale_year"),
        month_of(F.col("sale_date")).alias("sale_month"),
        "course_id", "daily_sales_count", "daily_revenue",
    )


def cumulative(daily: DataFrame, measures: dict[str, str], reset: str | None = "month",
               order_col: str = "sale_date") -> DataFrame:
    """Add running sums of ``measures`` (source -> output name) per course along ``order_col``.

    ``reset`` restarts the sums each ``"month"``, each ``"year"``, or never
    (``None``).  The frame runs from the first row of the period through the
    current date, nulls skipped, null when nothing is summed.
    """
    w = (Window.partitionBy(*RESETS[reset]).orderBy(order_col)
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    out = daily
    for source, target in measures.items():
        out = out.withColumn(target, F.sum(source).over(w).cast(daily.schema[source].dataType))
    return out


def mtd_from_daily(daily: DataFrame) -> DataFrame:
    """The eight-column MTD mart from daily rows."""
    mart = cumulative(daily, {"daily_revenue": "mtd_cumulative_revenue",
                              "daily_sales_count": "mtd_cumulative_sales_count"}, reset="month")
    return mart.select(*MTD_MART_COLUMNS)


def mtd_mart(raw_sales: DataFrame) -> DataFrame:
    """Raw sales to the daily MTD mart: stage, keep completed, aggregate per day, run MTD sums."""
    staged = stage_sales(raw_sales, money_type=None)
    return mtd_from_daily(daily_sales(completed(staged)))


def mtd_from_staged(staged: DataFrame) -> DataFrame:
    """The MTD mart from already-staged sales."""
    return mtd_from_daily(daily_sales(completed(staged)))


def daily_partials(staged: DataFrame, batch_col: str) -> DataFrame:
    """Per batch, completed-sale counts and revenue per (sale_date, course_id).

    Partials of several batches add up exactly to :func:`daily_sales` over
    their rows: counts add, and a revenue stays null only when every batch's
    revenue for that day and course is null.
    """
    partial = completed(staged).groupBy(batch_col, "sale_date", "course_id").agg(
        F.count("order_id").alias("daily_sales_count"),
        F.sum("price").cast(MONEY).alias("daily_revenue"))
    return partial.select("sale_date", "course_id", "daily_sales_count", "daily_revenue",
                          year_of(F.col("sale_date")).alias("sale_year"),
                          month_of(F.col("sale_date")).alias("sale_month"), batch_col)


def mtd_from_partials(partials: DataFrame) -> DataFrame:
    """The MTD mart from stored daily partials of any number of batches."""
    daily = partials.groupBy("sale_date", "course_id").agg(
        F.sum("daily_sales_count").cast("bigint").alias("daily_sales_count"),
        F.sum("daily_revenue").cast(MONEY).alias("daily_revenue"))
    return mtd_from_daily(daily.select(
        "sale_date", year_of(F.col("sale_date")).alias("sale_year"),
        month_of(F.col("sale_date")).alias("sale_month"), "course_id",
        "daily_sales_count", "daily_revenue"))


def course_summary(daily: DataFrame) -> DataFrame:
    """Per course: total revenue, total sales and mean revenue over days with sales.

    The mean is the exact total as a double divided by the number of days with a
    non-null revenue; days without sales are not zeros.
    """
    summary = daily.groupBy("course_id").agg(
        F.sum("daily_revenue").cast(MONEY).alias("total_revenue"),
        F.sum("daily_sales_count").cast("bigint").alias("total_sales_count"),
        F.count("daily_revenue").alias("_days"),
    )
    return summary.select(
        "course_id", "total_revenue", "total_sales_count",
        F.when(F.col("_days") > 0, F.col("total_revenue").cast("double") / F.col("_days"))
        .alias("avg_daily_revenue"))


def popularity_order() -> list[Column]:
    """Highest total revenue first, ties by course id."""
    return [F.col("total_revenue").desc_nulls_last(), F.col("course_id").asc_nulls_first()]


def course_date_order() -> list[Column]:
    return [F.col("course_id").asc_nulls_first(), F.col("sale_date").asc_nulls_first()]


def sales_trend(mart: DataFrame, start, as_of=None) -> DataFrame:
    """Daily and MTD revenue per course for ``start <= sale_date <= as_of``.

    The filter applies after the MTD sums, so a mid-month start still shows the
    running total from the 1st.  ``as_of`` defaults to today's date.
    """
    end = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    rows = mart.filter(F.col("sale_date").between(F.lit(start).cast("date"), end))
    return rows.select("sale_date", "course_id", "daily_revenue", "mtd_cumulative_revenue")


def dated(mart: DataFrame) -> DataFrame:
    return mart.filter(F.col("sale_date").isNotNull())


def running_totals(mart: DataFrame) -> DataFrame:
    """All-time running revenue and sales count per course, never restarting."""
    out = cumulative(dated(mart), {"daily_revenue": "running_revenue",
                                   "daily_sales_count": "running_sales_count"}, reset=None)
    return out.select("sale_date", "course_id", "daily_sales_count", "daily_revenue",
                      "running_revenue", "running_sales_count")


def ytd_revenue(mart: DataFrame) -> DataFrame:
    """Year-to-date revenue and sales count per course, restarting each 1 January."""
    out = cumulative(dated(mart), {"daily_revenue": "ytd_revenue",
                                   "daily_sales_count": "ytd_sales_count"}, reset="year")
    return out.select("sale_date", "sale_year", "course_id", "daily_revenue",
                      "ytd_revenue", "ytd_sales_count")


def revenue_to_date(mart: DataFrame) -> DataFrame:
    """Daily revenue beside month-, year- and all-time running revenue per course.

    The all-time window is planned first; its course partitioning also serves
    the year window, so both share one shuffle of the (small) daily mart.
    """
    out = cumulative(dated(mart), {"daily_revenue": "running_revenue"}, reset=None)
    out = cumulative(out, {"daily_revenue": "ytd_revenue"}, reset="year")
    return out.select("sale_date", "course_id", "daily_revenue",
                      F.col("mtd_cumulative_revenue").alias("mtd_revenue"),
                      "ytd_revenue", "running_revenue")


def monthly_course_revenue(mart: DataFrame) -> DataFrame:
    """Completed revenue, sales count and days with sales per course and calendar month."""
    return dated(mart).groupBy("sale_year", "sale_month", "course_id").agg(
        F.sum("daily_revenue").cast(MONEY).alias("revenue"),
        F.sum("daily_sales_count").cast("bigint").alias("sales_count"),
        F.count(F.lit(1)).alias("days_with_sales"),
    )


def monthly_revenue_growth(monthly: DataFrame) -> DataFrame:
    """Each course's monthly revenue beside the previous calendar month's, with % change.

    The previous value is taken only from the month directly before; a gap gives null.
    """
    idx = month_index(F.col("sale_year"), F.col("sale_month"))
    w = Window.partitionBy("course_id").orderBy("_idx")
    with_prev = monthly.withColumn("_idx", idx).select(
        "*", F.lag("revenue").over(w).alias("_prev"), F.lag("_idx").over(w).alias("_prev_idx"))
    prev = F.when(F.col("_prev_idx") == F.col("_idx") - 1, F.col("_prev")).cast(MONEY)
    growth = F.when(prev != 0, (F.col("revenue") - prev).cast("double") * 100.0
                    / prev.cast("double"))
    return with_prev.select("sale_year", "sale_month", "course_id", "revenue",
                            prev.alias("prev_revenue"), growth.alias("growth_pct"))


def top_courses_per_month(monthly: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` top-earning courses of each month; ties at the cut are all kept."""
    w = Window.partitionBy("sale_year", "sale_month").orderBy(F.col("revenue").desc())
    ranked = monthly.filter(F.col("revenue").isNotNull()).withColumn(
        "revenue_rank", F.rank().over(w).cast("int"))
    return ranked.filter(F.col("revenue_rank") <= n).select(
        "sale_year", "sale_month", "course_id", "revenue", "revenue_rank")


def revenue_by_course(mart: DataFrame, start, end) -> DataFrame:
    """Revenue, sales count and days with sales per course over an inclusive date range."""
    rows = mart.filter(F.col("sale_date").between(F.lit(start).cast("date"),
                                                  F.lit(end).cast("date")))
    return rows.groupBy("course_id").agg(
        F.sum("daily_revenue").cast(MONEY).alias("revenue"),
        F.sum("daily_sales_count").cast("bigint").alias("sales_count"),
        F.count(F.lit(1)).alias("days_with_sales"),
    )


def revenue_share(kept: DataFrame) -> DataFrame:
    """Each course's revenue and its percentage of all completed revenue.

    The grand total is a scalar subquery over the per-course sums, evaluated once.
    """
    per_course = kept.groupBy("course_id").agg(F.sum("price").cast(MONEY).alias("revenue"))
    total = per_course.agg(F.sum("revenue")).scalar()
    return per_course.select("course_id", "revenue",
                             share_pct(F.col("revenue"), total).alias("share_pct"))


def _dense(mart: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Every non-null course of the mart on every day of ``[first_day, last_day]``.

    The mart's days of a course (at most one entry per day of the range) and a zero for
    every day of the range are added up per course and day.  Both sums follow the
    partitioning by course, so this takes one scan of the sales, no join, and work in
    proportion to the range.  Days without a mart row, or with a null revenue, get zeros.
    """
    in_range = F.col("sale_date").between(first_day, last_day)
    sold = F.struct("sale_date", F.col("daily_sales_count").alias("n"), F.col("daily_revenue").alias("revenue"))
    per_course = mart.filter(F.col("course_id").isNotNull()).groupBy("course_id").agg(
        F.collect_list(F.when(in_range, sold)).alias("_sold"))
    zeros = F.transform(
        F.sequence(first_day, last_day, F.expr("INTERVAL 1 DAY")),
        lambda day: F.struct(day.alias("sale_date"), F.lit(0).cast("bigint").alias("n"),
                             F.lit(0).cast(MONEY).alias("revenue")))
    days = per_course.select("course_id", F.inline(F.concat("_sold", zeros)))
    return days.groupBy("course_id", "sale_date").agg(
        F.sum("n").alias("n"), F.sum("revenue").cast(MONEY).alias("revenue")).select(
        "sale_date",
        year_of(F.col("sale_date")).alias("sale_year"),
        month_of(F.col("sale_date")).alias("sale_month"),
        "course_id",
        F.col("n").alias("daily_sales_count"),
        F.col("revenue").alias("daily_revenue"),
    )


def dense_daily_sales(mart: DataFrame, start, end) -> DataFrame:
    """Every course for every day of ``[start, end]``, with zeros on days without sales."""
    return _dense(mart, F.lit(start).cast("date"), F.lit(end).cast("date"))


def dense_mtd_mart(mart: DataFrame, start, end) -> DataFrame:
    """The MTD mart over the dense course-by-day grid.

    The grid starts on the 1st of ``start``'s month so days before ``start`` still
    count toward the month-to-date values; those days are dropped afterwards.
    """
    first = F.lit(start).cast("date")
    dense = _dense(mart, F.trunc(first, "month"), F.lit(end).cast("date"))
    out = cumulative(dense, {"daily_revenue": "mtd_cumulative_revenue",
                             "daily_sales_count": "mtd_cumulative_sales_count"}, reset="month")
    return out.filter(F.col("sale_date") >= first).select(*MTD_MART_COLUMNS)


def month_rows(mart: DataFrame, year: int, month: int) -> DataFrame:
    """Mart rows of one calendar month."""
    return mart.filter((F.col("sale_year") == year) & (F.col("sale_month") == month))


def status_breakdown(raw_sales: DataFrame) -> DataFrame:
    """Rows and amounts per month, course and payment status, every row counted."""
    return raw_sales.groupBy(
        year_of(F.col("sale_date")).alias("sale_year"),
        month_of(F.col("sale_date")).alias("sale_month"),
        "course_id", "payment_status",
    ).agg(F.count(F.lit(1)).alias("row_count"), F.sum("price").cast(MONEY).alias("amount"))


def late_arrivals(raw_sales: DataFrame) -> DataFrame:
    """Per sale month: rows, rows loaded more than a day after the sale, and the longest delay."""
    delay = F.datediff(F.to_date("loaded_at"), F.col("sale_date"))
    rows = raw_sales.filter(F.col("sale_date").isNotNull()).select(
        year_of(F.col("sale_date")).alias("sale_year"),
        month_of(F.col("sale_date")).alias("sale_month"),
        delay.alias("_delay"))
    agg = rows.groupBy("sale_year", "sale_month").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("_delay") > 1).alias("late_rows"),
        F.max("_delay").cast("int").alias("max_delay_days"))
    return agg.withColumn("late_share", F.col("late_rows") / F.col("total_rows"))


def orphan_course_ids(raw_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Course ids of sales rows that match no catalog course, with counts and amounts.

    Sales are aggregated per course id first, so the anti join sees one row per id.
    """
    per_id = raw_sales.filter(F.col("course_id").isNotNull()).groupBy("course_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("payment_status") == "COMPLETED").alias("completed_rows"),
        F.sum("price").cast(MONEY).alias("amount"))
    return per_id.join(catalog.select("course_id"), "course_id", "left_anti")


def default_month(today: dt.date | None = None) -> tuple[int, int]:
    today = today or dt.date.today()
    return today.year, today.month


def category_monthly_revenue(monthly: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly completed revenue per catalog category.

    Course ids are matched to the catalog exactly; revenue of ids the catalog
    does not know, and of the catalog's courses without a category, is reported
    under a null category.  Monthly rows are one per course and month, so the
    join with the catalog (a dimension table) follows the aggregation.
    """
    categories = catalog.select("course_id", "category")
    joined = monthly.join(categories, "course_id", "left")
    return joined.groupBy("sale_year", "sale_month", "category").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("sales_count").cast("bigint").alias("sales_count"),
        F.count(F.lit(1)).alias("courses"))


def launch_performance(mart: DataFrame, catalog: DataFrame, days: int = 30) -> DataFrame:
    """Each catalog course's completed revenue and sales in its first ``days`` days from launch.

    The window runs from ``launched_on`` through ``launched_on + days - 1``.
    ``days_to_first_sale`` counts days from launch to the first mart day with
    a sale on or after launch (null if none).  Courses without sales show zeros.
    The mart is aggregated per course before the join with the catalog.
    """
    launches = catalog.select("course_id", "launched_on")
    dated_sales = mart.filter(F.col("sale_date").isNotNull() & F.col("course_id").isNotNull()).join(
        launches, "course_id").filter(F.col("sale_date") >= F.col("launched_on"))
    in_window = F.col("sale_date") <= F.date_add(F.col("launched_on"), days - 1)
    per_course = dated_sales.groupBy("course_id").agg(
        F.sum(F.when(in_window, F.col("daily_revenue"))).cast(MONEY).alias("window_revenue"),
        F.sum(F.when(in_window, F.col("daily_sales_count"))).cast("bigint").alias("window_sales"),
        F.min("sale_date").alias("first_sale"))
    out = launches.join(per_course, "course_id", "left")
    return out.select(
        "course_id", "launched_on",
        F.coalesce("window_revenue", F.lit(0).cast(MONEY)).cast(MONEY).alias("window_revenue"),
        F.coalesce("window_sales", F.lit(0)).cast("bigint").alias("window_sales"),
        F.datediff("first_sale", "launched_on").alias("days_to_first_sale"))
