"""Plan shape: no Python in the hot path, filters and columns pushed to the scan."""

import pytest

from made_up_rows import sorted_rows
from coursepulse.operators import sales
from coursepulse.plans import jobs, sales_reports, traffic_reports
from coursepulse.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    sales_reports.mart_of, sales_reports.revenue_to_date_report, sales_reports.dense_mtd_mart,
    sales_reports.latest_order_state, traffic_reports.peak_time_report, traffic_reports.sales_engagement,
    traffic_reports.course_views_rank, traffic_reports.dedup_connections, jobs.sales_data_tests,
])
def test_no_python_udf(spark, data_dir, query):
    plan = _plan(query(spark, f"{data_dir}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_extract_pushes_the_load_window_to_the_scan(spark, data_dir):
    plan = _plan(jobs.incremental_extract(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(loaded_at), GreaterThanOrEqual(loaded_at" in plan


def test_dated_report_reads_from_the_first_of_the_month(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    report = sales_reports.sales_trend_report(spark, tables, "2026-01-15", "2026-02-10")
    assert "GreaterThanOrEqual(sale_date,2026-01-01)" in _plan(report)
    whole = sales_reports.mart_of(spark, tables).filter("sale_date between '2026-01-15' and '2026-02-10'")
    assert sorted_rows(report) == sorted_rows(whole.select(*report.columns))


def test_mart_reads_only_the_columns_it_needs(spark, data_dir):
    plan = _plan(sales.mtd_mart(read_table(spark, f"{data_dir}/sf0.001", "course_sales")))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    for unused in ("user_id", "created_at", "loaded_at"):
        assert unused not in schema
    assert "EqualTo(payment_status,COMPLETED)" in plan


def test_mart_shuffles_partial_aggregates_not_orders(spark, data_dir):
    df = sales.mtd_mart(read_table(spark, f"{data_dir}/sf0.001", "course_sales"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "partial_count" in plan and "partial_sum" in plan
