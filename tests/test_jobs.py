"""Batch jobs with their files and tables: inputs, outputs, reruns and loads."""

import csv
import datetime as dt
import glob
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from made_up_rows import sorted_rows
from coursepulse.operators import sales
from coursepulse.plans import jobs
from coursepulse.sources import store
from coursepulse.sources.tables import MissingInputError, read_csv, read_table
from coursepulse.schemas import MTD_MART


@pytest.fixture()
def tables(tmp_path, data_dir):
    """A private copy of the smallest tables, so a test may remove one."""
    folder = tmp_path / "tables"
    folder.mkdir()
    for table in glob.glob(f"{data_dir}/sf0.001/*.parquet"):
        shutil.copyfile(table, folder / os.path.basename(table))
    return str(folder)


def test_course_job_fails_before_writing_when_visits_are_missing(spark, tables, tmp_path):
    (tmp_path / "tables" / "user_connections.parquet").unlink()
    out = tmp_path / "out"
    with pytest.raises(MissingInputError):
        jobs.run_course_analytics(spark, tables, str(out))
    assert not out.exists()


def test_course_job_writes_both_marts_and_reruns_overwrite(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    first = jobs.run_course_analytics(spark, tables, out).collect()
    again = jobs.run_course_analytics(spark, tables, out).collect()
    assert first == again
    daily = read_csv(spark, f"{out}/{jobs.DAILY_MART_FILE}")
    assert "mtd_cumulative_sales_count" not in daily.columns
    mart = sales.mtd_mart(read_table(spark, tables, "course_sales"))
    assert daily.count() == mart.count()
    written = []
    for part in sorted(glob.glob(f"{out}/{jobs.POPULARITY_FILE}/part-*.csv")):
        with open(part, newline="") as handle:
            written += [row["course_id"] or None for row in csv.DictReader(handle)]
    assert written == [r.course_id for r in first]


def test_partitioned_mart_reads_only_the_days_of_a_range(spark, tables, tmp_path):
    out = str(tmp_path / "mart")
    mart = sales.mtd_mart(read_table(spark, tables, "course_sales"))
    store.write_mart(mart, out)
    back = store.read_mart(spark, out)
    assert sorted_rows(back) == sorted_rows(mart)
    assert back.schema == MTD_MART
    week = jobs.read_mart_range(spark, out, "2025-03-01", "2025-03-07")
    assert sorted_rows(week) == sorted_rows(mart.filter(F.col("sale_date").between(
        dt.date(2025, 3, 1), dt.date(2025, 3, 7))))
    plan = week._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_date" in plan and "2025-03-07" in plan


def test_activity_log_appends_with_continuing_ids(spark, tables, tmp_path):
    logs = read_table(spark, tables, "activity_logs")
    path = str(tmp_path / "log")
    now = dt.datetime(2026, 7, 1, 3, 0)
    order = [F.col("event_time"), F.col("id")]
    jobs.append_activity(spark, logs, path, order, now)
    table = jobs.append_activity(spark, logs, path, order, now)
    n = logs.count()
    ids = sorted(r.id for r in table.collect())
    assert ids == list(range(1, 2 * n + 1))
    first = {r.id: (r.user_id, r.event_type) for r in table.filter(F.col("id") <= n).collect()}
    expected = logs.orderBy(*order).collect()
    assert [first[i + 1] for i in range(n)] == [(r.user_id, r.event_type) for r in expected]


def test_mart_type_check_on_the_written_mart(spark, tables):
    report = {r.column_name: r.bad_values for r in jobs.check_mart_types(spark, tables).collect()}
    assert report == {"sale_date": 0, "course_id": 0, "daily_revenue": 0, "mtd_cumulative_revenue": 0}


def test_serving_sql_on_registered_views(spark, data_dir):
    from coursepulse.plans import sales_reports, traffic_reports
    from coursepulse.plans.views import register_views
    tables = f"{data_dir}/sf0.001"
    assert "daily_course_sales_mtd" in register_views(spark, tables)
    best = spark.sql("SELECT course_id, coalesce(max(mtd_cumulative_revenue), 0) AS best "
                     "FROM daily_course_sales_mtd GROUP BY course_id")
    totals = {}
    for row in sales_reports.sales_trend_report(spark, tables, start="2025-01-01").collect():
        totals[row.course_id] = max(totals.get(row.course_id, 0), row.mtd_cumulative_revenue or 0)
    assert {r.course_id: r.best for r in best.collect()} == totals
    evening = spark.sql("SELECT count(connection_id) AS n FROM user_connection_hourly WHERE hour(visit_time) >= 18").first().n
    hours = traffic_reports.peak_time_report(spark, tables).collect()
    assert evening == sum(row.total_views for row in hours if row.connection_hour >= 18)


def test_cluster_settings_scale_with_input():
    from coursepulse.session import cluster_settings
    small = cluster_settings(10 * 1024 ** 3, 64, "hdfs:///shared/ck")
    large = cluster_settings(100 * 1024 ** 4, 8000, "hdfs:///shared/ck")
    assert small["spark.sql.shuffle.partitions"] == "128"
    assert large["spark.sql.shuffle.partitions"] == str(100 * 1024)
    assert large["spark.checkpoint.dir"] == "hdfs:///shared/ck"


def test_csv_read_finds_columns_by_name_and_rejects_bad_values(spark, tmp_path):
    from pyspark.sql import types as T
    path = tmp_path / "sales.csv"
    # Made-up rows; the header order differs from the schema's.
    path.write_text("price,order_id,sale_date\n10.50,o1,2026-01-01\n,o2,2026-01-02\n")
    schema = T.StructType([T.StructField("order_id", T.StringType()),
                           T.StructField("price", T.DecimalType(18, 2)),
                           T.StructField("sale_date", T.DateType()),
                           T.StructField("user_id", T.StringType())])
    rows = [tuple(r) for r in read_csv(spark, str(path), schema).orderBy("order_id").collect()]
    assert rows == [("o1", Decimal("10.50"), dt.date(2026, 1, 1), None),
                    ("o2", None, dt.date(2026, 1, 2), None)]
    bad = tmp_path / "bad.csv"
    bad.write_text("price,order_id,sale_date\nten,o1,2026-01-01\n")
    with pytest.raises(Exception, match="price"):
        read_csv(spark, str(bad), schema).collect()
    with pytest.raises(MissingInputError):
        read_csv(spark, str(tmp_path / "absent.csv"), schema)


def test_ordered_reports_come_back_in_their_order(spark, data_dir):
    from coursepulse.plans import sales_reports, traffic_reports
    tables = f"{data_dir}/sf0.01"

    def key_none_first(v):
        return (v is not None, v)

    peak = [(r.total_views, r.connection_hour) for r in traffic_reports.peak_time_report(spark, tables).collect()]
    assert peak == sorted(peak, key=lambda t: (-t[0], t[1]))
    pop = [(r.total_revenue, r.course_id) for r in sales_reports.course_popularity(spark, tables).collect()]
    assert pop == sorted(pop, key=lambda t: (t[0] is None, -(t[0] or 0), key_none_first(t[1])))
    trend = [(r.course_id, r.sale_date) for r in
             sales_reports.sales_trend_report(spark, tables, "2025-06-01", "2025-08-31").collect()]
    assert trend == sorted(trend, key=lambda t: (key_none_first(t[0]), t[1]))
