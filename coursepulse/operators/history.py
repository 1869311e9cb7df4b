"""Every state that orders have had, and what reports would have said at an earlier time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.columns import month_of, year_of
from coursepulse.operators.dedup import LATEST_ORDER_STATE, first_by
from coursepulse.operators.staging import completed
from coursepulse.schemas import MONEY

STATE_COLUMNS = ["user_id", "course_id", "price", "payment_status", "sale_date", "created_at"]


def order_states(raw_sales: DataFrame) -> DataFrame:
    """One row per order and load time: the row that counts as the order's state from then on."""
    rows = raw_sales.select("order_id", *STATE_COLUMNS, "loaded_at")
    return first_by(rows, ["order_id", "loaded_at"], [o for o in LATEST_ORDER_STATE if o[0] != "loaded_at"])


def order_periods(states: DataFrame) -> DataFrame:
    """The periods in which each order kept one state: ``valid_from`` up to, not including, ``valid_to``.

    ``states`` holds one row per order and load time. A state loaded again unchanged continues its
    period; one that comes back after another state starts a new period. The last period has no end.
    """
    in_time = Window.partitionBy("order_id").orderBy("loaded_at")
    state = F.struct(*STATE_COLUMNS)
    changed = (states.withColumn("_before", F.lag(state).over(in_time))
               .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state)))
    return changed.select("order_id", *STATE_COLUMNS, F.col("loaded_at").alias("valid_from"),
                          F.lead("loaded_at").over(in_time).alias("valid_to"))


def revenue_restatement(periods: DataFrame) -> DataFrame:
    """Each month's revenue per course at its close beside today's, and what moved it since.

    A month closes when the 2nd of the next month begins, once the extract of its last day is in.
    ``late_revenue`` comes from orders first loaded after that; all other differences are
    ``corrections``: cancellations, refunds, and changed prices, courses or dates. ``periods`` are
    those of :func:`order_periods`, so both sides come from one pass over the orders.
    """
    known_since = F.min("valid_from").over(Window.partitionBy("order_id"))
    close = F.date_add(F.add_months(F.trunc("sale_date", "month"), 1), 1).cast("timestamp_ntz")
    at_close = (F.col("valid_from") < F.col("close")) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("close")))
    now = F.col("valid_to").isNull()
    total = lambda counts: F.coalesce(F.sum(F.when(counts, F.col("price"))), F.lit(0)).cast(MONEY)
    sold = (completed(periods.withColumn("known_since", known_since)).where("sale_date IS NOT NULL")
            .withColumn("close", close).where(at_close | now))
    months = sold.groupBy(year_of(F.col("sale_date")).alias("sale_year"), month_of(F.col("sale_date")).alias("sale_month"),
                          "course_id").agg(
        total(at_close).alias("closing_revenue"), total(now & (F.col("known_since") >= F.col("close"))).alias("late_revenue"),
        total(now).alias("current_revenue"))
    corrections = F.col("current_revenue") - F.col("closing_revenue") - F.col("late_revenue")
    return months.select("sale_year", "sale_month", "course_id", "closing_revenue", "late_revenue",
                         corrections.cast(MONEY).alias("corrections"), "current_revenue")
