"""The stored history of orders, extended by every nightly extract, and reports over it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.operators import history
from coursepulse.operators.staging import extract_day
from coursepulse.schemas import COURSE_SALES
from coursepulse.sources.paths import path_exists, work_dir
from coursepulse.sources.store import writers
from coursepulse.sources.tables import read_table

STORED_STATES = T.StructType([*COURSE_SALES.fields, T.StructField("load_date", T.DateType())])


def apply_night(spark: SparkSession, raw_sales: DataFrame, path: str, run_date: dt.date) -> None:
    """Add the states loaded on the day before ``run_date`` to the history at ``path``.

    A night reads one day of sales and writes one folder. Applied again, it replaces that folder.
    """
    day = run_date - dt.timedelta(days=1)
    history.order_states(extract_day(raw_sales, "loaded_at", run_date)).write.mode("overwrite").parquet(
        f"{path}/load_date={day}")


def fill_history(raw_sales: DataFrame, path: str) -> None:
    """Store all of ``raw_sales`` as if each of its load days had had its night.

    Rows are dealt to tasks by ranges of load day and order, so a large night is written by several.
    """
    states = history.order_states(raw_sales).withColumn("load_date", F.to_date("loaded_at"))
    (states.repartitionByRange(writers(states), "load_date", "order_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(path))


def read_history(spark: SparkSession, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Every state period of every order; with ``as_of``, as the history stood just before that time."""
    if not path_exists(spark, path):
        return history.order_periods(spark.createDataFrame([], COURSE_SALES))
    states = spark.read.schema(STORED_STATES).parquet(path)
    if as_of is not None:
        limit = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
        states = states.where((F.col("load_date") <= F.to_date(limit)) & (F.col("loaded_at") < limit))
    return history.order_periods(states)


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state an order has had and when it was valid, after the latest night was added to the stored history."""
    raw = read_table(spark, tables_dir, "course_sales")
    path = f"{work_dir(spark, 'order_history')}/states"
    last = raw.agg(F.max(F.to_date("loaded_at"))).first()[0]
    if last is not None:
        fill_history(raw.where(F.col("loaded_at") < F.lit(last).cast("timestamp_ntz")), path)
        apply_night(spark, raw, path, last + dt.timedelta(days=1))
    return read_history(spark, path)


def revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's revenue changed after its close, through late sales and through corrections."""
    raw = read_table(spark, tables_dir, "course_sales")
    return history.revenue_restatement(history.order_periods(history.order_states(raw)))


ORDER_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT ON (order_id, loaded_at) * FROM course_sales WHERE order_id IS NOT NULL
           ORDER BY order_id, loaded_at, payment_status NULLS LAST, course_id NULLS LAST, price NULLS LAST,
                    user_id NULLS LAST, sale_date NULLS LAST, created_at NULLS LAST),
c AS (SELECT *, row(user_id, course_id, price, payment_status, sale_date, created_at) AS state,
             row_number() OVER o AS n, lag(state) OVER o AS before FROM s WINDOW o AS (PARTITION BY order_id ORDER BY loaded_at))
SELECT order_id, user_id, course_id, price, payment_status, sale_date, created_at, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY order_id ORDER BY loaded_at) AS valid_to
FROM c WHERE n = 1 OR state IS DISTINCT FROM before
"""

REVENUE_RESTATEMENT_SQL = """
WITH r AS (SELECT *, CAST(date_trunc('month', sale_date) + INTERVAL 1 MONTH + INTERVAL 1 DAY AS TIMESTAMP) AS close
           FROM course_sales WHERE order_id IS NOT NULL),
closes AS (SELECT DISTINCT close FROM r WHERE close IS NOT NULL),
closing AS (SELECT DISTINCT ON (c.close, order_id) c.close AS month_close, r.* FROM closes c JOIN r ON loaded_at < c.close
            ORDER BY c.close, order_id, loaded_at DESC, payment_status NULLS LAST, course_id NULLS LAST, price NULLS LAST,
                     user_id NULLS LAST, sale_date NULLS LAST, created_at NULLS LAST),
latest AS (SELECT DISTINCT ON (order_id) *, min(loaded_at) OVER (PARTITION BY order_id) AS first_load FROM r
           ORDER BY order_id, loaded_at DESC, payment_status NULLS LAST, course_id NULLS LAST, price NULLS LAST,
                    user_id NULLS LAST, sale_date NULLS LAST, created_at NULLS LAST),
parts AS (SELECT sale_date, course_id, price AS closing, 0 AS late, 0 AS now FROM closing
          WHERE payment_status = 'COMPLETED' AND close = month_close
          UNION ALL
          SELECT sale_date, course_id, 0, CASE WHEN first_load >= close THEN price ELSE 0 END, price FROM latest
          WHERE payment_status = 'COMPLETED' AND sale_date IS NOT NULL),
sums AS (SELECT CAST(year(sale_date) AS INTEGER) AS sale_year, CAST(month(sale_date) AS INTEGER) AS sale_month, course_id,
                coalesce(sum(closing), 0) AS c, coalesce(sum(late), 0) AS l, coalesce(sum(now), 0) AS n
         FROM parts GROUP BY 1, 2, 3)
SELECT sale_year, sale_month, course_id, CAST(c AS DECIMAL(38,9)) AS closing_revenue, CAST(l AS DECIMAL(38,9)) AS late_revenue,
       CAST(n - c - l AS DECIMAL(38,9)) AS corrections, CAST(n AS DECIMAL(38,9)) AS current_revenue
FROM sums
"""
