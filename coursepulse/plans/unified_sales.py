"""One revenue mart over both lines: nightly extracts of the order database and streamed sale events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators import dedup, sales
from coursepulse.operators.staging import completed
from coursepulse.plans.sales_reports import LATEST_ORDER_STATE_SQL
from coursepulse.schemas import MONEY
from coursepulse.sources import store
from coursepulse.sources.paths import work_dir
from coursepulse.sources.tables import read_table
from coursepulse.streaming import sales as sale_stream

def unified_orders(raw_sales: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Every order of either line once, in its current state; the nightly line decides where both know it.

    Both sides come as one row per order id, already partitioned by it, so they meet without
    another shuffle. Orders without an id are left out.
    """
    nightly = dedup.latest_order_state(raw_sales).select(
        "order_id", F.struct("course_id", F.col("price").cast(MONEY).alias("price"), "payment_status", "sale_date").alias("nightly"))
    live = sale_stream.dedup_sale_events(staged_events).select(
        "order_id", F.struct("course_id", "price", "payment_status", "sale_date").alias("live"))
    return (nightly.join(live, "order_id", "full_outer")
            .select("order_id", F.coalesce("nightly", "live").alias("state")).select("order_id", "state.*"))


def build_unified_mart(spark: SparkSession, raw_sales: DataFrame, staged_events: DataFrame, path: str) -> DataFrame:
    """Store the daily MTD mart of both lines at ``path``, partitioned by sale date; returns it read back.

    An order whose latest nightly row is cancelled or refunded counts nowhere.
    """
    daily = sales.daily_sales(completed(unified_orders(raw_sales, staged_events)))
    store.write_mart(sales.mtd_from_daily(daily), path)
    return store.read_mart(spark, path)


def unified_sales_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the sale events as a stream, setting invalid ones aside, then build the mart of both lines."""
    root = work_dir(spark, "unified_sales")
    events = sale_stream.land_sale_events(spark, tables_dir, root)
    return build_unified_mart(spark, read_table(spark, tables_dir, "course_sales"), events, f"{root}/mart")


UNIFIED_SALES_MART_SQL = f"""
WITH latest AS ({LATEST_ORDER_STATE_SQL.strip()}),
live AS ({sale_stream.STREAM_DEDUP_SALES_SQL.strip()}),
kept AS (SELECT sale_date, course_id, price FROM latest WHERE payment_status = 'COMPLETED'
         UNION ALL
         SELECT sale_date, course_id, price FROM live WHERE payment_status = 'COMPLETED'
         AND NOT EXISTS (SELECT 1 FROM latest WHERE latest.order_id = live.order_id)),
daily AS (SELECT sale_date, course_id, count(*) AS daily_sales_count, CAST(sum(price) AS DECIMAL(38,9)) AS daily_revenue
          FROM kept GROUP BY 1, 2)
SELECT sale_date, CAST(year(sale_date) AS INTEGER) AS sale_year, CAST(month(sale_date) AS INTEGER) AS sale_month,
       course_id, daily_sales_count, daily_revenue,
       CAST(sum(daily_revenue) OVER w AS DECIMAL(38,9)) AS mtd_cumulative_revenue,
       CAST(sum(daily_sales_count) OVER w AS BIGINT) AS mtd_cumulative_sales_count
FROM daily WINDOW w AS (PARTITION BY course_id, year(sale_date), month(sale_date) ORDER BY sale_date)
"""
