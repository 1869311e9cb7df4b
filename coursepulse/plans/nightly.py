"""The nightly batch as ordered steps with a ledger: extract, transform, load.

Every step replaces what it writes, so a night can be run again from the start after a failure in any
step and leaves the same tables as one clean run. The ledger keeps one row per step and table.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.plans import refresh
from coursepulse.plans.jobs import DAILY_MART_FILE, POPULARITY_FILE
from coursepulse.plans.sql import MART_CTE
from coursepulse.sources import store, warehouse
from coursepulse.sources.paths import work_dir
from coursepulse.sources.tables import read_table

log = logging.getLogger(__name__)

STEPS = T.StructType([T.StructField("step", T.StringType()), T.StructField("table_name", T.StringType()),
                      T.StructField("row_count", T.LongType())])

Counts = Iterable[tuple[str, int]]


def _extract(spark: SparkSession, raw_sales: DataFrame, sales_store: refresh.SalesStore, run_date: dt.date) -> Counts:
    refresh.extract_sales(spark, raw_sales, sales_store, [run_date])
    batch = store.read_staged_batches(spark, sales_store.staged, refresh.LOAD_DAY, T.DateType(),
                                      [run_date - dt.timedelta(days=1)])
    yield "course_sales", batch.count()


def _transform(spark: SparkSession, raw_sales: DataFrame, sales_store: refresh.SalesStore, run_date: dt.date) -> Counts:
    refresh.transform_sales(spark, sales_store, [run_date])
    yield DAILY_MART_FILE.removesuffix(".csv"), store.read_month_mart(spark, sales_store.mart).count()
    yield POPULARITY_FILE.removesuffix(".csv"), spark.read.parquet(sales_store.popularity).count()


def _load(spark: SparkSession, raw_sales: DataFrame, sales_store: refresh.SalesStore, run_date: dt.date) -> Counts:
    for status in refresh.reload_marts(spark, sales_store).collect():
        yield status.table_name, status.row_count


NIGHT: dict[str, Callable[..., Counts]] = {"extract": _extract, "transform": _transform, "load": _load}


def run_night(spark: SparkSession, raw_sales: DataFrame, sales_store: refresh.SalesStore, run_date) -> DataFrame:
    """Run all steps for ``run_date`` in order; returns the night's ledger (``step``, ``table_name``, ``row_count``).

    A failing step raises, and no later step starts. Steps finished before it stay in the ledger,
    stored under the run date and replaced by the next run of that date. Without a database in
    ``sales_store``, nothing is loaded.
    """
    run_date = refresh.as_date(run_date)
    path, rows = f"{sales_store.root}/ledger/run_date={run_date}", []
    for step, work in NIGHT.items():
        if step == "load" and not sales_store.database:
            continue
        log.info("%s of %s starts", step, run_date)
        rows += [(step, table, n) for table, n in work(spark, raw_sales, sales_store, run_date)]
        spark.createDataFrame(rows, STEPS).coalesce(1).write.mode("overwrite").parquet(path)
    refresh.record_run_dates(spark, sales_store.runs, [run_date])
    return spark.read.schema(STEPS).parquet(path)


def nightly_run(spark: SparkSession, tables_dir: str, run_date="2026-03-01",
                database: str = "coursepulse_nightly") -> DataFrame:
    """The night of ``run_date`` on a store that holds everything loaded before its batch; returns the ledger."""
    raw, run_date = read_table(spark, tables_dir, "course_sales"), refresh.as_date(run_date)
    sales_store = refresh.SalesStore(work_dir(spark, "nightly_run"), database)
    warehouse.ensure_database(spark, database, f"{sales_store.root}/warehouse")
    earlier = raw.filter(F.col("loaded_at") < F.date_sub(F.lit(run_date), 1).cast("timestamp_ntz"))
    refresh.store_history(spark, earlier, sales_store)
    return run_night(spark, raw, sales_store, run_date)


NIGHTLY_RUN_SQL = f"""
WITH {MART_CTE.strip().replace("WHERE", "WHERE loaded_at < TIMESTAMP '2026-03-01 00:00:00' AND", 1)},
days AS (SELECT count(*) AS n FROM mart),
courses AS (SELECT count(*) AS n FROM (SELECT DISTINCT course_id FROM mart) c)
SELECT 'extract' AS step, 'course_sales' AS table_name, count(*) AS row_count FROM course_sales
WHERE loaded_at >= TIMESTAMP '2026-02-28 00:00:00' AND loaded_at < TIMESTAMP '2026-03-01 00:00:00'
UNION ALL SELECT 'transform', 'mart_daily_course_sales_mtd', n FROM days
UNION ALL SELECT 'transform', 'mart_course_popularity_rank', n FROM courses
UNION ALL SELECT 'load', 'daily_course_sales_mtd', n FROM days
UNION ALL SELECT 'load', 'course_popularity_rank', n FROM courses
"""
