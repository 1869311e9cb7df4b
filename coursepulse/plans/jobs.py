"""Batch jobs: the MTD mart build, the nightly course job, the traffic job and mart loads.

Jobs read the raw tables of a folder, write their outputs under an output folder
and return a DataFrame over what they stored.  Inputs are checked before
anything is written, so a missing input never leaves half the outputs behind.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.operators import dedup, quality, sales, traffic
from coursepulse.plans.sql import with_mart
from coursepulse.operators.ranking import serial_numbers
from coursepulse.operators.staging import extract_day, stage_connections
from coursepulse.schemas import MONEY, MTD_MART
from coursepulse.sources import store, warehouse
from coursepulse.sources.paths import ensure_checkpoint_dir, path_exists, table_path, work_dir
from coursepulse.sources.tables import read_csv, read_table, require_inputs, write_csv

log = logging.getLogger(__name__)

DAILY_MART_FILE = "mart_daily_course_sales_mtd.csv"
POPULARITY_FILE = "mart_course_popularity_rank.csv"
HOURLY_FILE = "mart_hourly_traffic.csv"
TREND_FILE = "mart_monthly_sales_trend.csv"
# CSV mart file -> warehouse table, as loaded after the nightly course job.
WAREHOUSE_TABLES = {DAILY_MART_FILE: "daily_course_sales_mtd",
                    POPULARITY_FILE: "course_popularity_rank"}
# Declared column types of the stored daily mart.
DECLARED_MART_TYPES = {"sale_date": T.DateType(), "course_id": T.StringType(),
                       "daily_revenue": MONEY, "mtd_cumulative_revenue": MONEY}


def build_mtd_mart(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage raw sales, run the staging tests, build the MTD mart and store it partitioned.

    Test failures are logged and do not stop the build.  Returns the stored mart.
    """
    out_dir = out_dir or work_dir(spark, "mtd_mart")
    raw = read_table(spark, tables_dir, "course_sales")
    quality.report_failures(quality.sales_data_tests(raw), "course_sales staging tests")
    store.write_mart(sales.mtd_mart(raw), f"{out_dir}/mart")
    return store.read_mart(spark, f"{out_dir}/mart")


def partitioned_mart_write(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Store the MTD mart laid out by year, month and sale date; return the table read back."""
    out_dir = out_dir or work_dir(spark, "partitioned_mart")
    store.write_mart(sales.mtd_mart(read_table(spark, tables_dir, "course_sales")), f"{out_dir}/mart")
    return store.read_mart(spark, f"{out_dir}/mart")


def read_mart_range(spark: SparkSession, mart_path: str, start, end) -> DataFrame:
    """Mart rows with ``start <= sale_date <= end``; only those day partitions are scanned."""
    mart = store.read_mart(spark, mart_path)
    return mart.filter(F.col("sale_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def _inputs(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    require_inputs(spark, *[table_path(tables_dir, n) for n in names])
    return [read_table(spark, tables_dir, n) for n in names]


def run_course_analytics(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Nightly course job: the daily MTD mart and the popularity mart as headered CSV.

    Needs both the sales and the visits tables (visits are not used by the
    result).  The mart is stored once as Parquet and both CSV marts are derived
    from it.  Returns the popularity mart, best course first.
    """
    raw, _visits = _inputs(spark, tables_dir, "course_sales", "user_connections")
    sales.mtd_mart(raw).write.mode("overwrite").parquet(f"{out_dir}/mart")
    mart = spark.read.schema(MTD_MART).parquet(f"{out_dir}/mart")
    write_csv(mart.drop("mtd_cumulative_sales_count"), f"{out_dir}/{DAILY_MART_FILE}",
              sales.course_date_order())
    popularity = sales.course_summary(mart)
    write_csv(popularity, f"{out_dir}/{POPULARITY_FILE}", sales.popularity_order())
    return popularity.orderBy(*sales.popularity_order())


def course_analytics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly course job into a new run folder; returns the popularity mart."""
    return run_course_analytics(spark, tables_dir, work_dir(spark, "course_analytics"))


HOURLY_MART = T.StructType([T.StructField("visit_hour", T.IntegerType()),
                           T.StructField("total_visits", T.LongType())])


def run_traffic_and_trend(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Hand-run batch: the hour-of-day traffic mart and the eight-column MTD mart as CSV.

    Returns the stored hourly mart, read back in its types, busiest hour first.
    """
    visits, raw = _inputs(spark, tables_dir, "user_connections", "course_sales")
    hourly = traffic.hourly_traffic(stage_connections(visits))
    write_csv(hourly, f"{out_dir}/{HOURLY_FILE}", traffic.traffic_order())
    write_csv(sales.mtd_mart(raw), f"{out_dir}/{TREND_FILE}", sales.course_date_order())
    stored = read_csv(spark, f"{out_dir}/{HOURLY_FILE}", HOURLY_MART)
    return stored.orderBy(*traffic.traffic_order())


def traffic_and_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hand-run traffic and trend job into a new run folder; returns the hourly traffic mart."""
    return run_traffic_and_trend(spark, tables_dir, work_dir(spark, "traffic_and_trend"))


def load_course_marts(spark: SparkSession, marts_dir: str, database: str) -> DataFrame:
    """Load the course job's CSV marts into warehouse tables; one status row per table."""
    files = {f"{marts_dir}/{name}": table for name, table in WAREHOUSE_TABLES.items()}
    return warehouse.load_marts(spark, files, database)


def warehouse_load(spark: SparkSession, tables_dir: str,
                   database: str = "coursepulse_marts") -> DataFrame:
    """Run the nightly course job, then load its two CSV marts as warehouse tables."""
    out_dir = work_dir(spark, "warehouse_load")
    run_course_analytics(spark, tables_dir, out_dir)
    warehouse.ensure_database(spark, database, f"{out_dir}/warehouse")
    return load_course_marts(spark, out_dir, database)


def check_mart_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily mart as CSV, read it back as text, store it in its declared types
    (values that do not fit become null) and count the values that do not fit."""
    out_dir = work_dir(spark, "check_mart_types")
    write_csv(sales.mtd_mart(read_table(spark, tables_dir, "course_sales")), f"{out_dir}/{TREND_FILE}")
    text = read_csv(spark, f"{out_dir}/{TREND_FILE}")
    quality.conform(text, DECLARED_MART_TYPES).write.mode("overwrite").parquet(f"{out_dir}/conformed")
    return quality.conform_report(text, DECLARED_MART_TYPES)


def sales_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging model's four data tests on raw sales: failures per test, reported, never stopping."""
    return quality.sales_data_tests(read_table(spark, tables_dir, "course_sales"))


def check_unique_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids that occur in more than one raw sales row, with their row counts."""
    return quality.repeated_values(read_table(spark, tables_dir, "course_sales"), "order_id")


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in the sales columns staging requires (order, course, price), over every row."""
    return quality.null_counts(read_table(spark, tables_dir, "course_sales"),
                               ["order_id", "course_id", "price"])


def incremental_extract(spark: SparkSession, tables_dir: str, run_date="2026-03-01") -> DataFrame:
    """Sales rows loaded on the day before ``run_date`` (half-open on ``loaded_at``)."""
    return extract_day(read_table(spark, tables_dir, "course_sales"), "loaded_at", run_date)


# Column types declared for the relational marts.  Money uses the widest
# DECIMAL every supported database accepts.  Text columns that may hold nulls
# keep the database dialect's own text type, which is what Spark binds nulls as.
MART_SQL_TYPES = {
    "sale_date": "DATE", "sale_year": "INTEGER", "sale_month": "INTEGER",
    "daily_sales_count": "BIGINT", "daily_revenue": "DECIMAL(31,9)",
    "mtd_cumulative_revenue": "DECIMAL(31,9)", "mtd_cumulative_sales_count": "BIGINT",
}
VISIT_SQL_TYPES = {"connection_id": "VARCHAR(50)", "visit_time": "TIMESTAMP",
                   "connection_hour": "INTEGER"}
DERBY_DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def bulk_load_relational(spark: SparkSession, tables_dir: str, url: str,
                         properties: dict[str, str], mart_types: dict[str, str] | None = None,
                         visit_types: dict[str, str] | None = None) -> DataFrame:
    """Drop, recreate and bulk-load the daily mart and the deduplicated visits over JDBC.

    Column types default to ones every supported database accepts; pass
    ``mart_types`` / ``visit_types`` to declare others (such as VARCHAR text
    columns).  ``user_connection_hourly_marts`` gets ``connection_id`` as its
    primary key, added after the bulk insert.  Returns the daily mart read back.
    """
    mart = sales.mtd_mart(read_table(spark, tables_dir, "course_sales"))
    visits = dedup.dedup_connections(read_table(spark, tables_dir, "user_connections"))
    warehouse.write_jdbc(mart, url, "daily_course_sales_marts", properties,
                         mart_types or MART_SQL_TYPES)
    warehouse.write_jdbc(visits, url, "user_connection_hourly_marts", properties,
                         visit_types or VISIT_SQL_TYPES)
    warehouse.run_jdbc_statement(
        spark, url, 'ALTER TABLE user_connection_hourly_marts ALTER COLUMN "connection_id" NOT NULL',
        properties)
    warehouse.run_jdbc_statement(
        spark, url, 'ALTER TABLE user_connection_hourly_marts ADD CONSTRAINT '
        'user_connection_hourly_marts_pk PRIMARY KEY ("connection_id")', properties)
    loaded = warehouse.read_jdbc(spark, url, "daily_course_sales_marts", properties)
    return loaded.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MTD_MART.fields])


def relational_bulk_load(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """Bulk-load into ``url``; by default an in-process embedded database private to this run.

    The default only works where executors share the driver's process (a local
    session); on a cluster pass the URL of a database every executor can reach.
    """
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("relational_bulk_load needs a JDBC url reachable from every executor")
        name = work_dir(spark, "relational").rsplit("/", 1)[-1].replace("-", "_")
        url = f"jdbc:derby:memory:{name};create=true"
    return bulk_load_relational(spark, tables_dir, url, dict(DERBY_DRIVER))


ACTIVITY_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])


def append_activity(spark: SparkSession, actions: DataFrame, log_path: str, order_by: list,
                    now: dt.datetime | None = None) -> DataFrame:
    """Append ``(user_id, event_type)`` rows to the activity log with serial ids and load time.

    The log is created if absent.  New ids continue above the log's largest id,
    rising by one in ``order_by`` order without gaps; numbering is distributed
    (see :func:`serial_numbers`).  Returns the log afterwards.
    """
    ensure_checkpoint_dir(spark)
    now = now or dt.datetime.now().replace(microsecond=0)
    start_after = 0
    if path_exists(spark, log_path):
        start_after = spark.read.schema(ACTIVITY_LOG).parquet(log_path).agg(
            F.coalesce(F.max("id"), F.lit(0))).first()[0]
    numbered = serial_numbers(actions, order_by, "id", start_after=start_after)
    rows = numbered.select("id", "user_id", "event_type",
                           F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz").alias("logged_at"))
    rows.write.mode("append").parquet(log_path)
    return spark.read.schema(ACTIVITY_LOG).parquet(log_path)


def activity_log_append(spark: SparkSession, tables_dir: str,
                        now: dt.datetime | None = None) -> DataFrame:
    """Append every logged action, ordered by event time then id, to a fresh activity log."""
    logs = read_table(spark, tables_dir, "activity_logs")
    return append_activity(spark, logs, f"{work_dir(spark, 'activity_log')}/log",
                           [F.col("event_time"), F.col("id")], now)


# Each query's result stated in DuckDB SQL over views named like the raw tables.

SALES_DATA_TESTS_SQL = """
SELECT 'unique' AS test_name, 'order_id' AS column_name, count(*) AS failures, count(*) = 0 AS passed
FROM (SELECT order_id FROM course_sales WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) d
UNION ALL SELECT 'not_null', 'order_id', count(*) FILTER (WHERE order_id IS NULL),
                 count(*) FILTER (WHERE order_id IS NULL) = 0 FROM course_sales
UNION ALL SELECT 'not_null', 'course_id', count(*) FILTER (WHERE course_id IS NULL),
                 count(*) FILTER (WHERE course_id IS NULL) = 0 FROM course_sales
UNION ALL SELECT 'not_null', 'price', count(*) FILTER (WHERE price IS NULL),
                 count(*) FILTER (WHERE price IS NULL) = 0 FROM course_sales
"""

CHECK_UNIQUE_ORDERS_SQL = """
SELECT order_id, count(*) AS n_rows FROM course_sales WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
       count(*) FILTER (WHERE course_id IS NULL) AS null_course_id,
       count(*) FILTER (WHERE price IS NULL) AS null_price
FROM course_sales
"""

INCREMENTAL_EXTRACT_SQL = """
SELECT * FROM course_sales
WHERE loaded_at >= TIMESTAMP '2026-02-28 00:00:00' AND loaded_at < TIMESTAMP '2026-03-01 00:00:00'
"""

CHECK_MART_TYPES_SQL = with_mart("""
SELECT column_name, declared_type, total_rows, null_values, CAST(0 AS BIGINT) AS bad_values FROM (
  SELECT 'sale_date' AS column_name, 'DATE' AS declared_type, count(*) AS total_rows,
         count(*) FILTER (WHERE sale_date IS NULL) AS null_values FROM mart
  UNION ALL SELECT 'course_id', 'STRING', count(*), count(*) FILTER (WHERE course_id IS NULL OR course_id = '')
  FROM mart
  UNION ALL SELECT 'daily_revenue', 'NUMERIC', count(*), count(*) FILTER (WHERE daily_revenue IS NULL) FROM mart
  UNION ALL SELECT 'mtd_cumulative_revenue', 'NUMERIC', count(*),
                   count(*) FILTER (WHERE mtd_cumulative_revenue IS NULL) FROM mart) r
""")

WAREHOUSE_LOAD_SQL = with_mart("""
SELECT 'daily_course_sales_mtd' AS table_name, 'loaded' AS status, count(*) AS row_count FROM mart
UNION ALL
SELECT 'course_popularity_rank', 'loaded', count(DISTINCT coalesce(course_id, '<null>')) FROM mart
""")
