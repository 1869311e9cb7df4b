"""Incremental nightly refreshes that keep stored tables equal to a full rebuild.

The sales refresh for a run date extracts the rows loaded the day before,
replaces that load day's batch in the stored staged sales, rebuilds only the
mart months the batch touches, recomputes popularity from the stored mart and
reloads the marts as warehouse tables.  Finished run dates are recorded, so a
catch-up resumes at the first unfinished date and a rerun changes nothing.

Several consecutive run dates can be refreshed by one set of Spark jobs
(``refresh_days``); the stored result is the same as refreshing them one by
one, because each load day's batch replaces its own partitions and a month is
always rebuilt from everything staged for it.  Rows in the raw store never
change once loaded, so rerunning a load day writes the same partitions again.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.operators import dedup, quality, sales, traffic
from coursepulse.operators.staging import stage_sales
from coursepulse.plans.jobs import POPULARITY_FILE, DAILY_MART_FILE, load_course_marts
from coursepulse.plans.sql import MART_COLUMNS, with_mart
from coursepulse.schemas import COURSE_SALES
from coursepulse.sources import store, warehouse
from coursepulse.sources.paths import path_exists, work_dir
from coursepulse.sources.tables import read_table, write_csv

log = logging.getLogger(__name__)

LOAD_DAY = "load_date"
CHUNK = "run_chunk"
RUNS = T.StructType([T.StructField("run_date", T.DateType()),
                     T.StructField("finished_at", T.TimestampNTZType())])


class RefreshError(RuntimeError):
    """A refresh step failed; the run date is not recorded, so a retry redoes it."""


@dataclass(frozen=True)
class SalesStore:
    """Folders of the stored sales tables under one root."""

    root: str
    database: str | None = None

    @property
    def staged(self) -> str:
        return f"{self.root}/staged_sales"

    @property
    def mart(self) -> str:
        return f"{self.root}/mart"

    @property
    def partials(self) -> str:
        return f"{self.root}/daily_partials"

    @property
    def popularity(self) -> str:
        return f"{self.root}/popularity"

    @property
    def exports(self) -> str:
        return f"{self.root}/exports"

    @property
    def extracts(self) -> str:
        return f"{self.root}/extracts"

    @property
    def runs(self) -> str:
        return f"{self.root}/runs"


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def finished_run_dates(spark: SparkSession, runs_path: str) -> set[dt.date]:
    """Run dates recorded as finished (one small row per date)."""
    if not path_exists(spark, runs_path):
        return set()
    dates = spark.read.schema(RUNS).parquet(runs_path).select("run_date").distinct()
    return {r.run_date for r in dates.collect()}


def record_run_dates(spark: SparkSession, runs_path: str, run_dates: list[dt.date]) -> None:
    now = dt.datetime.now().replace(microsecond=0)
    rows = spark.createDataFrame([(d, now) for d in run_dates], RUNS)
    rows.coalesce(1).write.mode("append").parquet(runs_path)


def extract_load_days(raw_sales: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """Rows loaded on the day before any of ``run_dates``, with their ``load_date``."""
    load_days = sorted({d - dt.timedelta(days=1) for d in run_dates})
    lo = dt.datetime.combine(load_days[0], dt.time())
    hi = dt.datetime.combine(load_days[-1] + dt.timedelta(days=1), dt.time())
    window = (F.col("loaded_at") >= F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz")) & (
        F.col("loaded_at") < F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz"))
    batch = raw_sales.filter(window).withColumn(LOAD_DAY, F.to_date("loaded_at"))
    contiguous = len(load_days) == (load_days[-1] - load_days[0]).days + 1
    return batch if contiguous else batch.filter(F.col(LOAD_DAY).isin(load_days))


def rebuild_months(spark: SparkSession, staged_path: str, mart_path: str, batch_col: str,
                   batch_type: T.DataType, months: list[tuple]) -> None:
    """Rebuild the given (year, month) pairs of the stored mart from everything staged for them.

    Only the staged folders of those months are listed and read, and only
    those months of the mart are replaced.
    """
    if not months:
        return
    staged = store.read_staged_months(spark, staged_path, batch_col, batch_type, months)
    store.replace_mart_months(sales.mtd_from_staged(staged), mart_path, months)


def rebuild_months_from_partials(spark: SparkSession, partials_path: str, mart_path: str,
                                 batch_col: str, batch_type: T.DataType, months: list[tuple]) -> None:
    """Rebuild the given months of the stored mart from the stored daily partials.

    The partials hold one row per batch, day and course, so a month is rebuilt
    from a few thousand rows instead of a month of sales.
    """
    if not months:
        return
    partials = store.read_partials_months(spark, partials_path, batch_col, batch_type, months)
    store.replace_mart_months(sales.mtd_from_partials(partials), mart_path, months)


def months_of(staged: DataFrame) -> list[tuple]:
    """Distinct (sale_year, sale_month) pairs of staged rows; one small row per month."""
    return [(r.sale_year, r.sale_month)
            for r in staged.select("sale_year", "sale_month").distinct().collect()]


def reload_marts(spark: SparkSession, sales_store: SalesStore) -> DataFrame:
    """Export the stored marts as CSV and reload them as warehouse tables; fail on any miss."""
    mart = store.read_month_mart(spark, sales_store.mart)
    write_csv(mart.drop("mtd_cumulative_sales_count"), f"{sales_store.exports}/{DAILY_MART_FILE}",
              sales.course_date_order())
    popularity = spark.read.parquet(sales_store.popularity)
    write_csv(popularity, f"{sales_store.exports}/{POPULARITY_FILE}", sales.popularity_order())
    statuses = load_course_marts(spark, sales_store.exports, sales_store.database).collect()
    failed = [s.table_name for s in statuses if s.status != "loaded"]
    if failed:
        raise RefreshError(f"warehouse load failed for {', '.join(failed)}")
    return spark.createDataFrame(statuses, warehouse.LOAD_STATUS)


def extract_sales(spark: SparkSession, raw_sales: DataFrame, sales_store: SalesStore, run_dates: list[dt.date]) -> None:
    """Replace what is stored of the load days before ``run_dates`` with the raw rows loaded on them.

    The staging tests run on each load day by itself; failures are logged. The staged rows are
    read back from the store for the daily partials (per load day, sale day and course).
    """
    staged = stage_sales(extract_load_days(raw_sales, run_dates), keep=(LOAD_DAY,))
    load_days = [d - dt.timedelta(days=1) for d in run_dates]
    store.replace_staged_batches(staged, sales_store.staged, LOAD_DAY, load_days)
    loaded = store.read_staged_batches(spark, sales_store.staged, LOAD_DAY, T.DateType(), load_days)
    quality.report_failures(quality.sales_data_tests(loaded, by=(LOAD_DAY,)), "sales loaded on")
    store.replace_staged_batches(sales.daily_partials(loaded, LOAD_DAY), sales_store.partials, LOAD_DAY, load_days)


def transform_sales(spark: SparkSession, sales_store: SalesStore, run_dates: list[dt.date]) -> None:
    """Rebuild the mart months that the load days before ``run_dates`` have or had rows in, then popularity.

    The months follow from the stored folders, so a retry after a stop finds the same ones.
    """
    load_days = [d - dt.timedelta(days=1) for d in run_dates]
    months = sorted(store.batch_months(spark, sales_store.staged, LOAD_DAY, load_days), key=str)
    rebuild_months_from_partials(spark, sales_store.partials, sales_store.mart, LOAD_DAY, T.DateType(), months)
    sales.course_summary(store.read_month_mart(spark, sales_store.mart)).write.mode("overwrite").parquet(
        sales_store.popularity)
    log.info("refreshed %d run dates, rebuilt months %s", len(run_dates), months)


def refresh_days(spark: SparkSession, raw_sales: DataFrame, sales_store: SalesStore,
                 run_dates: list, reload: bool = True) -> DataFrame:
    """Refresh the stored sales tables for ``run_dates``; returns the stored mart.

    Steps: extract, transform, reload the marts as warehouse tables, record the run dates. A night
    reads one day of sales plus small partials. Any failure raises, leaving the dates unrecorded.
    """
    run_dates = sorted({as_date(d) for d in run_dates})
    extract_sales(spark, raw_sales, sales_store, run_dates)
    transform_sales(spark, sales_store, run_dates)
    if reload and sales_store.database:
        reload_marts(spark, sales_store)
    record_run_dates(spark, sales_store.runs, run_dates)
    return store.read_month_mart(spark, sales_store.mart)


def refresh_day(spark: SparkSession, raw_sales: DataFrame, sales_store: SalesStore,
                run_date) -> DataFrame:
    """The nightly refresh for one run date."""
    return refresh_days(spark, raw_sales, sales_store, [run_date])


def split_by_chunk(spark: SparkSession, raw_sales: DataFrame, path: str, chunks: list[list[dt.date]]) -> list[DataFrame]:
    """For each of the consecutive ``chunks`` of run dates the raw rows it loads, stored under ``path`` in one pass."""
    rows = extract_load_days(raw_sales, [d for chunk in chunks for d in chunk])
    starts = [F.lit(chunk[0] - dt.timedelta(days=1)) for chunk in chunks]
    number = F.size(F.filter(F.array(*starts), lambda start: start <= F.col(LOAD_DAY)))
    rows.select(*raw_sales.columns, number.alias(CHUNK)).write.partitionBy(CHUNK).parquet(path)
    stored = spark.read.schema(T.StructType([*raw_sales.schema.fields, T.StructField(CHUNK, T.IntegerType())])).parquet(path)
    return [stored.filter(F.col(CHUNK) == i).select(*raw_sales.columns) for i in range(1, len(chunks) + 1)]


def backfill(spark: SparkSession, raw_sales: DataFrame, sales_store: SalesStore, first_run_date,
             last_run_date, chunk_days: int = 31) -> DataFrame:
    """Refresh every run date from ``first_run_date`` through ``last_run_date``, in order.

    Dates already recorded as finished are skipped, so a stopped catch-up
    resumes at the first unfinished date and a rerun changes nothing.  Up to
    ``chunk_days`` consecutive pending dates share one set of Spark jobs; each
    chunk's dates are recorded only after its tables are written.  The raw sales are
    read once, however many chunks there are.  The marts are reloaded into the
    warehouse after the last chunk.
    """
    first, last = as_date(first_run_date), as_date(last_run_date)
    done = finished_run_dates(spark, sales_store.runs)
    pending = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    pending = [d for d in pending if d not in done]
    chunks: list[list[dt.date]] = []
    for d in pending:
        if chunks and len(chunks[-1]) < chunk_days and (d - chunks[-1][-1]).days == 1:
            chunks[-1].append(d)
        else:
            chunks.append([d])
    loaded = [raw_sales]
    if len(chunks) > 1:
        loaded = split_by_chunk(spark, raw_sales, f"{sales_store.extracts}/{uuid.uuid4().hex}", chunks)
    for i, (chunk, rows) in enumerate(zip(chunks, loaded)):
        refresh_days(spark, rows, sales_store, chunk, reload=i == len(chunks) - 1)
    return store.read_month_mart(spark, sales_store.mart)


def store_history(spark: SparkSession, raw_sales: DataFrame, sales_store: SalesStore) -> None:
    """Fill empty stored tables with everything in ``raw_sales``, as if each load day had had its night."""
    stage_all(spark, raw_sales, sales_store.staged)
    staged = store.read_staged(spark, sales_store.staged, LOAD_DAY, T.DateType())
    store.write_staged_batches(sales.daily_partials(staged, LOAD_DAY), sales_store.partials, LOAD_DAY)
    partials = store.read_staged_partials(spark, sales_store.partials, LOAD_DAY, T.DateType())
    store.replace_mart_months(sales.mtd_from_partials(partials), sales_store.mart, [])


def _sales_store(spark: SparkSession, name: str, database: str | None) -> SalesStore:
    root = work_dir(spark, name)
    if database:
        warehouse.ensure_database(spark, database, f"{root}/warehouse")
    return SalesStore(root, database)


def daily_refresh(spark: SparkSession, tables_dir: str, run_date=None,
                  database: str = "coursepulse_marts") -> DataFrame:
    """Tonight's refresh on a store that already holds every earlier load day.

    ``run_date`` defaults to the day after the latest load in the table.  The
    earlier load days are stored first as one history, then the run date's
    own refresh runs, reloads the marts and returns the stored mart.
    """
    raw = read_table(spark, tables_dir, "course_sales")
    last = raw.agg(F.max(F.to_date("loaded_at"))).first()[0]
    if last is None:
        raise RefreshError("no loaded sales rows")
    run_date = as_date(run_date) if run_date else last + dt.timedelta(days=1)
    sales_store = _sales_store(spark, "daily_refresh", database)
    earlier = F.to_date("loaded_at") < F.lit(run_date - dt.timedelta(days=1))
    store_history(spark, raw.filter(earlier), sales_store)
    return refresh_day(spark, raw, sales_store, run_date)


def refresh_backfill(spark: SparkSession, tables_dir: str, first_run_date="2025-01-02",
                     last_run_date="2026-10-01", database: str = "coursepulse_marts") -> DataFrame:
    """Catch-up from empty stored tables over every run date of the range."""
    raw = read_table(spark, tables_dir, "course_sales")
    sales_store = _sales_store(spark, "refresh_backfill", database)
    return backfill(spark, raw, sales_store, first_run_date, last_run_date)


def stage_all(spark: SparkSession, raw_sales: DataFrame, staged_path: str) -> None:
    """Stage every raw row into the staged store, partitioned by its load day."""
    with_day = raw_sales.withColumn(LOAD_DAY, F.to_date("loaded_at"))
    staged = stage_sales(with_day, keep=(LOAD_DAY,))
    store.write_staged_batches(staged, staged_path, LOAD_DAY)


def rebuild_month(spark: SparkSession, sales_store: SalesStore, year: int,
                  month: int) -> DataFrame:
    """Rebuild one month of the stored mart from the staged sales; returns that month as stored.

    Only that month's partitions are read and overwritten; other months are untouched.
    """
    rebuild_months(spark, sales_store.staged, sales_store.mart, LOAD_DAY, T.DateType(),
                   [(year, month)])
    return store.read_month_mart(spark, sales_store.mart).filter(store.in_month(year, month))


def month_rebuild(spark: SparkSession, tables_dir: str, year: int = 2026,
                  month: int = 1) -> DataFrame:
    """Stage all sales, store the full mart, then rebuild one calendar month of it."""
    raw = read_table(spark, tables_dir, "course_sales")
    sales_store = SalesStore(work_dir(spark, "month_rebuild"))
    stage_all(spark, raw, sales_store.staged)
    staged = store.read_staged(spark, sales_store.staged, LOAD_DAY, T.DateType())
    store.replace_mart_months(sales.mtd_from_staged(staged), sales_store.mart, months_of(staged))
    return rebuild_month(spark, sales_store, year, month)


# Hour-of-day traffic mart, refreshed night by night.

VISIT_DAY = "visit_day"
DAY_HOURS = T.StructType([T.StructField("visit_hour", T.IntegerType()),
                          T.StructField("total_visits", T.LongType()),
                          T.StructField(VISIT_DAY, T.DateType())])


def refresh_hourly_traffic(spark: SparkSession, visits: DataFrame, root: str,
                           run_dates: list) -> DataFrame:
    """Add the visits of the days before ``run_dates`` to the stored hour-of-day mart.

    Each visit day's hourly counts are stored in their own partition (replaced
    on a rerun, also when the day has no visits left), applied run dates are recorded, and the mart is rewritten as a
    whole from the stored day counts (at most 24 rows per day), so a rerun or a
    resumed catch-up never adds a day twice.  Returns the stored mart, busiest first.
    """
    run_dates = sorted({as_date(d) for d in run_dates})
    days = extract_load_days(visits.withColumnRenamed("visit_time", "loaded_at"), run_dates)
    per_day = (days.groupBy(F.col(LOAD_DAY).alias(VISIT_DAY),
                            F.hour("loaded_at").cast("int").alias("visit_hour"))
               .agg(F.count(F.lit(1)).alias("total_visits")))
    no_visits = spark.createDataFrame([(0, 0, d - dt.timedelta(days=1)) for d in run_dates], DAY_HOURS)
    per_day = per_day.select("visit_hour", "total_visits", VISIT_DAY).union(no_visits)
    (per_day
     .repartition(store.writers(per_day), VISIT_DAY).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(VISIT_DAY)
     .parquet(f"{root}/day_hours"))
    stored = spark.read.schema(DAY_HOURS).parquet(f"{root}/day_hours")
    mart = stored.filter("total_visits > 0").groupBy("visit_hour").agg(F.sum("total_visits").cast("bigint").alias("total_visits"))
    mart.coalesce(1).write.mode("overwrite").parquet(f"{root}/hourly_mart")
    record_run_dates(spark, f"{root}/runs", run_dates)
    return spark.read.parquet(f"{root}/hourly_mart").orderBy(*traffic.traffic_order())


def hourly_traffic_refresh(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Refresh the hourly mart for every night up to ``run_date`` (default: after the last visit)."""
    visits = read_table(spark, tables_dir, "user_connections")
    bounds = visits.agg(F.min(F.to_date("visit_time")).alias("lo"),
                        F.max(F.to_date("visit_time")).alias("hi")).first()
    run_date = as_date(run_date) if run_date else bounds.hi + dt.timedelta(days=1)
    first = bounds.lo + dt.timedelta(days=1)
    run_dates = [first + dt.timedelta(days=i) for i in range((run_date - first).days + 1)]
    return refresh_hourly_traffic(spark, visits, work_dir(spark, "hourly_traffic"), run_dates)


# Merging newly loaded sales into the stored order table.

ORDER_VERSIONS = T.StructType([T.StructField("version", T.IntegerType()),
                               T.StructField("committed_at", T.TimestampNTZType())])


def _current_version(spark: SparkSession, root: str) -> int:
    if not path_exists(spark, f"{root}/versions"):
        return 0
    versions = spark.read.schema(ORDER_VERSIONS).parquet(f"{root}/versions")
    return versions.agg(F.max("version")).first()[0] or 0


def read_orders(spark: SparkSession, root: str) -> DataFrame:
    """The stored order table at its latest committed version."""
    version = _current_version(spark, root)
    if version == 0:
        return spark.createDataFrame([], COURSE_SALES)
    return spark.read.schema(COURSE_SALES).parquet(f"{root}/v{version}")


def _commit(spark: SparkSession, root: str, rows: DataFrame) -> None:
    version = _current_version(spark, root) + 1
    rows.write.mode("overwrite").parquet(f"{root}/v{version}")
    now = dt.datetime.now().replace(microsecond=0)
    record = spark.createDataFrame([(version, now)], ORDER_VERSIONS)
    record.write.mode("append").parquet(f"{root}/versions")


def merge_orders(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw sales rows into the stored order table by ``order_id``.

    Each order's latest batch row replaces its stored row or is inserted; other
    rows stay.  The merged table is written as a new version and committed by
    recording it, so readers never see a half-written table.  A batch whose
    latest rows are all stored already commits nothing: merging it again is a no-op.
    """
    target = read_orders(spark, root)
    latest = dedup.latest_order_state(batch)
    cols = target.columns
    matched = latest.alias("b").join(
        target.alias("t"), [F.col(f"b.{c}").eqNullSafe(F.col(f"t.{c}")) for c in cols], "left_anti")
    if matched.limit(1).count() == 0:
        return target
    merged = target.join(latest.select("order_id"), "order_id", "left_anti").unionByName(latest)
    _commit(spark, root, merged.select(*cols))
    return read_orders(spark, root)


def staged_sales_upsert(spark: SparkSession, tables_dir: str, cutoff="2026-03-01 00:00:00") -> DataFrame:
    """Store the orders loaded before ``cutoff``, then merge the rows loaded from it on."""
    raw = read_table(spark, tables_dir, "course_sales")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    root = work_dir(spark, "orders")
    _commit(spark, root, dedup.latest_order_state(raw.filter(F.col("loaded_at") < cut)))
    batch = raw.filter((F.col("loaded_at") >= cut) & F.col("order_id").isNotNull())
    return merge_orders(spark, root, batch)


MONTH_REBUILD_SQL = with_mart(f"SELECT {MART_COLUMNS} FROM mart WHERE sale_year = 2026 AND sale_month = 1")
