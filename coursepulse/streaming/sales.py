"""Sale events: publishing, monitoring, staging with quarantine, exact appends and the live MTD mart."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.functions.events import encode_sales, json_value, parse_sale_events, staged_event_columns
from coursepulse.operators import dedup, sales
from coursepulse.operators.staging import completed
from coursepulse.schemas import QUARANTINE, STAGED_EVENTS
from coursepulse.sources import store
from coursepulse.sources.paths import path_exists, work_dir
from coursepulse.sources.tables import read_table
from coursepulse.streaming.sources import stream_table

log = logging.getLogger(__name__)

META = ["topic_partition", "event_offset", "published_at"]


def publish(sales_rows: DataFrame, topic: str | None = None, bootstrap_servers: str | None = None,
            path: str | None = None) -> None:
    """Publish each sale row as one unkeyed JSON message.

    With ``bootstrap_servers`` the messages go to the Kafka ``topic``; offline,
    the same ``value`` column is written as Parquet files under ``path``.
    """
    messages = encode_sales(sales_rows)
    if bootstrap_servers:
        (messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
    else:
        messages.write.mode("append").parquet(path)


def publish_stream(sales_stream: DataFrame, checkpoint: str, topic: str | None = None,
                   bootstrap_servers: str | None = None, path: str | None = None,
                   every: str | None = None):
    """Publish sales rows of a stream as they arrive, one unkeyed JSON message each.

    With ``bootstrap_servers`` the messages go to the Kafka ``topic``; offline,
    the ``value`` column is appended to Parquet files under ``path``.  The
    checkpoint makes a restart continue after the last published batch.
    """
    messages = encode_sales(sales_stream)
    if bootstrap_servers:
        writer = (messages.writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
                  .option("checkpointLocation", checkpoint))
        return with_trigger(writer, every).start()
    return append_stream(messages, path, checkpoint, every)


def stream_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every raw sale offline and return the published messages."""
    path = f"{work_dir(spark, 'sales_topic')}/messages"
    publish(read_table(spark, tables_dir, "course_sales"), path=path)
    return spark.read.parquet(path)


def monitor_events(events: DataFrame) -> DataFrame:
    """Order and course ids of every message whose order_id and course_id are JSON text."""
    v = json_value(F.col("value"))

    def kind(key: str):
        return F.schema_of_variant(F.try_variant_get(v, f"$.{key}", "variant"))

    ok = F.schema_of_variant(v).startswith("OBJECT") & (kind("order_id") == "STRING") & (
        kind("course_id") == "STRING")
    rows = events.filter(F.coalesce(ok, F.lit(False))).select(
        *META[:2],
        F.try_variant_get(v, "$.order_id", "string").alias("order_id"),
        F.try_variant_get(v, "$.course_id", "string").alias("course_id"))
    return rows.withColumn("label", F.concat_ws(" - ", "order_id", "course_id"))


def stage_sale_events(events: DataFrame, quarantine: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split messages into staged sales and quarantined messages; works on streams and batches.

    By default an invalid message stops the job; with ``quarantine=True`` it is
    set aside with the reason instead.
    """
    parsed = parse_sale_events(events)
    if not quarantine:
        parsed = parsed.withColumn("reason", F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("invalid sale event: "), F.col("reason")))))
    return split_parsed(parsed)


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged sales and quarantined messages from messages already parsed."""
    staged = parsed.filter(F.col("reason").isNull()).select(*staged_event_columns(META))
    bad = parsed.filter(F.col("reason").isNotNull()).select(
        *META, F.col("value").alias("raw_value"), "reason")
    return staged, bad


def with_trigger(writer, every: str | None):
    """Process what is available and stop (``every=None``), or run a micro-batch every ``every``."""
    return writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)


def append_stream(df: DataFrame, path: str, checkpoint: str, every: str | None = None):
    """Start an exactly-once append of a stream into Parquet table ``path``."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, every).start(path)


BATCH_COL = "batch_id"


def append_sale_events(events: DataFrame, target: str, quarantine_path: str, checkpoint: str,
                       wait: bool = True, every: str | None = None):
    """Continuously append staged events to ``target`` and bad messages to ``quarantine_path``.

    One stream reads and parses each message once and feeds both tables. Every micro-batch has its own
    folder in each table, which a retry replaces, so a stop between the two writes loses
    and repeats nothing. Returns the running query.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_sale_events(batch).persist()
        try:
            for rows, path in zip(split_parsed(parsed), (target, quarantine_path)):
                rows.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")
        finally:
            parsed.unpersist()

    writer = events.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    query = with_trigger(writer, every).start()
    if wait:
        query.awaitTermination()
    return query


def read_landed(spark: SparkSession, path: str, schema) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def land_sale_events(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Stream the sale events of ``tables_dir`` into tables under ``root``; returns the staged ones."""
    append_sale_events(stream_table(spark, tables_dir, "sale_events"), f"{root}/staged_events", f"{root}/quarantine",
                       f"{root}/checkpoint")
    return read_landed(spark, f"{root}/staged_events", STAGED_EVENTS)


def _quarantined(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "sale_events")
    land_sale_events(spark, tables_dir, root)
    return read_landed(spark, f"{root}/quarantine", QUARANTINE)


def stream_append_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every valid sale event once in a table; returns the table."""
    return land_sale_events(spark, tables_dir, work_dir(spark, "sale_events"))


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the sale events and return the quarantined messages."""
    return _quarantined(spark, tables_dir)


def quarantine_health(events: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Quarantined messages per publication day and reason, with the share of that day's messages."""
    per_reason = quarantined.groupBy(F.to_date("published_at").alias("published_date"), "reason").agg(
        F.count(F.lit(1)).alias("messages"))
    per_day = events.groupBy(F.to_date("published_at").alias("published_date")).agg(
        F.count(F.lit(1)).alias("_day_messages"))
    joined = per_reason.join(per_day, "published_date")
    return joined.select("published_date", "reason", "messages",
                         (F.col("messages") / F.col("_day_messages")).alias("share_of_day"))


def stream_quarantine_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the sale events, then count quarantined messages per day and reason."""
    return quarantine_health(read_table(spark, tables_dir, "sale_events"), _quarantined(spark, tables_dir))


def stream_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the topic from the start; land order and course ids of every event."""
    root = work_dir(spark, "sales_monitor")
    rows = monitor_events(stream_table(spark, tables_dir, "sale_events"))
    append_stream(rows, f"{root}/events", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/events")


def watch(events: DataFrame):
    """Print order and course ids of incoming events on the console (for operators)."""
    return monitor_events(events).writeStream.format("console").outputMode("append").start()


def dedup_sale_events(staged: DataFrame) -> DataFrame:
    """One staged event per order id: the earliest published, ties by partition then offset.

    Runs over the landed events, so the result does not depend on how the
    stream was split into micro-batches.
    """
    first = ["published_at", "topic_partition", "event_offset"]
    rest = [c for c in staged.columns if c not in ("order_id", *first)]
    return dedup.first_per_key(staged, "order_id", first + rest)


def stream_dedup_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the sale events, then keep each order's earliest-published event."""
    return dedup_sale_events(stream_append_table(spark, tables_dir))


def maintain_mtd(events: DataFrame, root: str, checkpoint: str, every: str | None = None):
    """Keep the MTD mart under ``root`` up to date from a stream of sale messages.

    Each micro-batch stages its valid messages into ``staged_events``
    partitioned by month and batch id (a retried batch replaces its own
    partitions), stores its daily partials (per day and course) the same way,
    sets invalid ones aside in ``quarantine``, and rebuilds only the months the
    batch touched, from the partials.  A late sale therefore corrects every later
    day of its month and nothing else, and no watermark drops anything.  The
    parsed micro-batch is persisted for its few passes and released after.
    """
    staged_path, mart_path, bad_path = f"{root}/staged_events", f"{root}/mart", f"{root}/quarantine"
    partials_path = f"{root}/daily_partials"

    def rebuild(spark: SparkSession, parsed: DataFrame, batch_id: int) -> None:
        staged, bad = split_parsed(parsed)
        bad.write.mode("overwrite").parquet(f"{bad_path}/{BATCH_COL}={batch_id}")
        staged = staged.select("order_id", "user_id", "course_id", "price", "payment_status",
                               "sale_date", "sale_year", "sale_month",
                               F.lit(batch_id).cast("bigint").alias(BATCH_COL))
        store.write_staged_batches(staged, staged_path, BATCH_COL)
        store.write_staged_batches(sales.daily_partials(staged, BATCH_COL), partials_path, BATCH_COL)
        months = [(r.sale_year, r.sale_month) for r in staged.select(
            "sale_year", "sale_month").distinct().collect()]
        if months:
            partials = store.read_partials_months(spark, partials_path, BATCH_COL, T.LongType(), months)
            store.replace_mart_months(sales.mtd_from_partials(partials), mart_path, months)
        log.info("batch %d rebuilt months %s", batch_id, months)

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_sale_events(batch).persist()
        try:
            rebuild(batch.sparkSession, parsed, batch_id)
        finally:
            parsed.unpersist()

    writer = events.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return with_trigger(writer, every).start()


def stream_mtd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed all sale events into a stored MTD mart; returns the mart afterwards."""
    root = work_dir(spark, "stream_mtd")
    events = stream_table(spark, tables_dir, "sale_events")
    maintain_mtd(events, root, f"{root}/checkpoint").awaitTermination()
    return store.read_month_mart(spark, f"{root}/mart")


def complete_to_table(agg: DataFrame, path: str, checkpoint: str, every: str | None = None):
    """Run a streaming aggregate in complete mode, replacing table ``path`` after each batch.

    The aggregate's state lives in the checkpoint, so a restart continues the
    counts without counting any row twice.
    """
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    writer = (agg.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, every).start()


def live_daily_course_sales(events: DataFrame) -> DataFrame:
    """Running completed-sale count and revenue per sale date and course; no late sale is dropped."""
    staged, _ = stage_sale_events(events, quarantine=True)
    return completed(staged).groupBy("sale_date", "course_id").agg(
        F.count("order_id").alias("sales_count"),
        F.sum("price").cast("decimal(38,9)").alias("revenue"))


def stream_daily_course_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live completed-sale count and revenue per sale date and course, after every message."""
    root = work_dir(spark, "stream_daily_sales")
    complete_to_table(live_daily_course_sales(stream_table(spark, tables_dir, "sale_events")),
                       f"{root}/daily", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/daily")


def reconcile(mart: DataFrame, stream_daily: DataFrame) -> DataFrame:
    """Daily completed revenue per course from the batch mart beside the stream's.

    Keys present on either side appear once (null dates excluded); a missing
    side or a null revenue counts as zero.
    """
    money = "decimal(38,9)"
    zero = F.lit(0).cast(money)
    b = dated(mart).select(
        F.col("sale_date").alias("b_date"), F.col("course_id").alias("b_course"),
        F.coalesce("daily_revenue", zero).cast(money).alias("batch_revenue"))
    s = dated(stream_daily).select(
        F.col("sale_date").alias("s_date"), F.col("course_id").alias("s_course"),
        F.coalesce("revenue", zero).cast(money).alias("stream_revenue"))
    joined = b.join(s, (b.b_date == s.s_date) & b.b_course.eqNullSafe(s.s_course), "full_outer")
    course = F.when(F.col("b_date").isNotNull(), F.col("b_course")).otherwise(F.col("s_course"))
    out = joined.select(
        F.coalesce("b_date", "s_date").alias("sale_date"), course.alias("course_id"),
        F.coalesce("batch_revenue", zero).alias("batch_revenue"),
        F.coalesce("stream_revenue", zero).alias("stream_revenue"))
    diff = (F.col("batch_revenue") - F.col("stream_revenue")).cast(money)
    return out.withColumn("difference", diff).withColumn("matched", F.col("difference") == 0)


def dated(df: DataFrame) -> DataFrame:
    return df.filter(F.col("sale_date").isNotNull())


def stream_batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily completed revenue per course from the batch mart against the event stream's."""
    mart = sales.mtd_mart(read_table(spark, tables_dir, "course_sales"))
    return reconcile(mart, stream_daily_course_sales(spark, tables_dir))


def stream_stage_sales(spark: SparkSession, tables_dir: str, quarantine: bool = True) -> DataFrame:
    """Stage the sale events as a stream; returns the staged events.

    With ``quarantine`` on, invalid messages go to their own table; off, the
    first invalid message stops the stream.
    """
    if quarantine:
        return stream_append_table(spark, tables_dir)
    root = work_dir(spark, "strict_sale_events")
    staged, _ = stage_sale_events(stream_table(spark, tables_dir, "sale_events"), quarantine=False)
    append_stream(staged, f"{root}/staged_events", f"{root}/checkpoint").awaitTermination()
    return read_landed(spark, f"{root}/staged_events", STAGED_EVENTS)


# Each query's result stated in DuckDB SQL over views named like the raw tables.

STAGED_EVENTS_SQL = """
WITH m AS (SELECT topic_partition, event_offset, published_at, decode(value) AS v FROM sale_events),
j AS (SELECT *, CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS obj FROM m),
t AS (SELECT *,
        CASE WHEN obj THEN json_type(v, '$.order_id') END AS t_order,
        CASE WHEN obj THEN json_type(v, '$.course_id') END AS t_course,
        CASE WHEN obj THEN json_type(v, '$.payment_status') END AS t_status,
        CASE WHEN obj THEN json_type(v, '$.price') END AS t_price,
        CASE WHEN obj THEN json_extract_string(v, '$.price') END AS s_price,
        CASE WHEN obj THEN json_extract_string(v, '$.sale_date') END AS s_date
      FROM j),
c AS (SELECT *,
        CASE WHEN regexp_full_match(s_date, '\\d{4}-\\d{2}-\\d{2}')
             THEN CAST(try_strptime(s_date, '%Y-%m-%d') AS DATE) END AS d,
        TRY_CAST(s_price AS DECIMAL(38,9)) AS p
      FROM t)
SELECT topic_partition, event_offset, published_at,
       json_extract_string(v, '$.order_id') AS order_id,
       json_extract_string(v, '$.user_id') AS user_id,
       json_extract_string(v, '$.course_id') AS course_id,
       p AS price,
       json_extract_string(v, '$.payment_status') AS payment_status,
       d AS sale_date, CAST(year(d) AS INTEGER) AS sale_year, CAST(month(d) AS INTEGER) AS sale_month
FROM c
WHERE obj AND t_order = 'VARCHAR' AND t_course = 'VARCHAR' AND t_status = 'VARCHAR' AND d IS NOT NULL
  AND (t_price IS NULL OR t_price = 'NULL' OR p IS NOT NULL)
"""

STREAM_MONITOR_SQL = """
WITH m AS (SELECT topic_partition, event_offset, decode(value) AS v FROM sale_events)
SELECT topic_partition, event_offset, json_extract_string(v, '$.order_id') AS order_id,
       json_extract_string(v, '$.course_id') AS course_id,
       json_extract_string(v, '$.order_id') || ' - ' || json_extract_string(v, '$.course_id') AS label
FROM m
WHERE CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT'
           THEN json_type(v, '$.order_id') = 'VARCHAR' AND json_type(v, '$.course_id') = 'VARCHAR'
           ELSE false END
"""


def with_staged_events(select: str) -> str:
    """A statement over the staged events, available as ``staged``."""
    body = STAGED_EVENTS_SQL.strip()
    return f"WITH staged AS ({body})\n{select.strip()}"


STREAM_DEDUP_SALES_SQL = with_staged_events("""
SELECT topic_partition, event_offset, published_at, order_id, user_id, course_id, price,
       payment_status, sale_date, sale_year, sale_month FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY published_at, topic_partition, event_offset) AS rn
  FROM staged) x WHERE rn = 1
""")

STREAM_DAILY_COURSE_SALES_SQL = with_staged_events("""
SELECT sale_date, course_id, count(order_id) AS sales_count, CAST(sum(price) AS DECIMAL(38,9)) AS revenue
FROM staged WHERE payment_status = 'COMPLETED' GROUP BY sale_date, course_id
""")

STREAM_MTD_SQL = with_staged_events("""
, daily AS (SELECT sale_date, course_id, count(order_id) AS daily_sales_count,
                   CAST(sum(price) AS DECIMAL(38,9)) AS daily_revenue
            FROM staged WHERE payment_status = 'COMPLETED' GROUP BY sale_date, course_id)
SELECT sale_date, CAST(year(sale_date) AS INTEGER) AS sale_year, CAST(month(sale_date) AS INTEGER) AS sale_month,
       course_id, daily_sales_count, daily_revenue,
       CAST(sum(daily_revenue) OVER w AS DECIMAL(38,9)) AS mtd_cumulative_revenue,
       CAST(sum(daily_sales_count) OVER w AS BIGINT) AS mtd_cumulative_sales_count
FROM daily WINDOW w AS (PARTITION BY course_id, year(sale_date), month(sale_date) ORDER BY sale_date)
""")

STREAM_BATCH_RECONCILIATION_SQL = with_staged_events("""
, stream AS (SELECT sale_date, course_id, CAST(sum(price) AS DECIMAL(38,9)) AS revenue
             FROM staged WHERE payment_status = 'COMPLETED' GROUP BY sale_date, course_id),
batch AS (SELECT sale_date, course_id, CAST(sum(price) AS DECIMAL(38,9)) AS revenue
          FROM course_sales WHERE payment_status = 'COMPLETED' GROUP BY sale_date, course_id),
j AS (SELECT coalesce(b.sale_date, s.sale_date) AS sale_date,
             CASE WHEN b.sale_date IS NOT NULL THEN b.course_id ELSE s.course_id END AS course_id,
             CAST(coalesce(b.revenue, 0) AS DECIMAL(38,9)) AS batch_revenue,
             CAST(coalesce(s.revenue, 0) AS DECIMAL(38,9)) AS stream_revenue
      FROM (SELECT * FROM batch WHERE sale_date IS NOT NULL) b
      FULL OUTER JOIN (SELECT * FROM stream WHERE sale_date IS NOT NULL) s
        ON b.sale_date = s.sale_date AND b.course_id IS NOT DISTINCT FROM s.course_id)
SELECT sale_date, course_id, batch_revenue, stream_revenue,
       CAST(batch_revenue - stream_revenue AS DECIMAL(38,9)) AS difference,
       batch_revenue - stream_revenue = 0 AS matched
FROM j
""")
