"""Schemas of the raw tables, the staged tables and the marts."""

from pyspark.sql import types as T

# Money as stored in the warehouse marts (SQL NUMERIC).
MONEY = T.DecimalType(38, 9)
# Money as extracted from the order database.
RAW_MONEY = T.DecimalType(18, 2)

COURSE_SALES = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("course_id", T.StringType()),
    T.StructField("price", RAW_MONEY),
    T.StructField("payment_status", T.StringType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

USER_CONNECTIONS = T.StructType([
    T.StructField("connection_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("visit_time", T.TimestampNTZType()),
    T.StructField("connection_hour", T.IntegerType()),
    T.StructField("device", T.StringType()),
    T.StructField("viewed_page", T.StringType()),
])

ACTIVITY_LOGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
])

SALE_EVENTS = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("event_offset", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("value", T.BinaryType()),
])

COURSE_CATALOG = T.StructType([
    T.StructField("course_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("list_price", RAW_MONEY),
    T.StructField("detail_page", T.StringType()),
    T.StructField("launched_on", T.DateType()),
])

RAW_TABLES = {
    "course_sales": COURSE_SALES,
    "user_connections": USER_CONNECTIONS,
    "activity_logs": ACTIVITY_LOGS,
    "sale_events": SALE_EVENTS,
    "course_catalog": COURSE_CATALOG,
}

STAGED_SALES = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("course_id", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("payment_status", T.StringType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("sale_year", T.IntegerType()),
    T.StructField("sale_month", T.IntegerType()),
])

MTD_MART = T.StructType([
    T.StructField("sale_date", T.DateType()),
    T.StructField("sale_year", T.IntegerType()),
    T.StructField("sale_month", T.IntegerType()),
    T.StructField("course_id", T.StringType()),
    T.StructField("daily_sales_count", T.LongType()),
    T.StructField("daily_revenue", MONEY),
    T.StructField("mtd_cumulative_revenue", MONEY),
    T.StructField("mtd_cumulative_sales_count", T.LongType()),
])

MTD_MART_COLUMNS = [f.name for f in MTD_MART.fields]

POPULARITY_MART = T.StructType([
    T.StructField("course_id", T.StringType()),
    T.StructField("total_revenue", MONEY),
    T.StructField("total_sales_count", T.LongType()),
    T.StructField("avg_daily_revenue", T.DoubleType()),
])

STAGED_EVENTS = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("event_offset", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("course_id", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("payment_status", T.StringType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("sale_year", T.IntegerType()),
    T.StructField("sale_month", T.IntegerType()),
])

QUARANTINE = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("event_offset", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("raw_value", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])
