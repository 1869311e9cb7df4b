"""Library queries against the SQL statements of their results (run on DuckDB), on the odd and smallest tables."""

import decimal

import duckdb
import pytest

from coursepulse.plans import (audience, jobs, nightly, order_history, refresh, unified_sales, sales_reports as s,
                               traffic_reports as t)
from coursepulse.streaming import activity as live_activity
from coursepulse.streaming import sales as live_sales

TABLES = ["course_sales", "user_connections", "activity_logs", "sale_events", "course_catalog"]

PAIRS = {
    "mtd_mart": (s.mart_of, s.MTD_MART_SQL),
    "stage_sales": (s.stage_sales_report, s.STAGE_SALES_SQL),
    "running_totals": (s.running_totals_report, s.RUNNING_TOTALS_SQL),
    "ytd_revenue": (s.ytd_revenue_report, s.YTD_REVENUE_SQL),
    "revenue_to_date": (s.revenue_to_date_report, s.REVENUE_TO_DATE_SQL),
    "revenue_by_course": (s.revenue_by_course_report, s.REVENUE_BY_COURSE_SQL),
    "revenue_share": (s.revenue_share_report, s.REVENUE_SHARE_SQL),
    "course_popularity": (s.course_popularity, s.POPULARITY_SQL),
    "category_monthly_revenue": (s.category_monthly_revenue, s.CATEGORY_MONTHLY_REVENUE_SQL),
    "activity_funnel": (t.activity_funnel, t.ACTIVITY_FUNNEL_SQL),
    "launch_performance": (s.launch_performance, s.LAUNCH_PERFORMANCE_SQL),
    "best_and_worst_courses": (s.best_and_worst_courses, s.BEST_AND_WORST_COURSES_SQL),
    "monthly_course_revenue": (s.monthly_course_revenue_report, s.MONTHLY_COURSE_REVENUE_SQL),
    "monthly_revenue_growth": (s.monthly_revenue_growth_report, s.MONTHLY_REVENUE_GROWTH_SQL),
    "monthly_top_courses": (s.monthly_top_courses, s.MONTHLY_TOP_COURSES_SQL),
    "month_popularity_rank": (lambda sp, d: s.month_popularity_rank(sp, d, 2026, 3),
                              s.month_popularity_rank_sql(2026, 3)),
    "dense_daily_sales": (s.dense_daily_sales, s.DENSE_DAILY_SALES_SQL),
    "dense_mtd_mart": (s.dense_mtd_mart, s.DENSE_MTD_MART_SQL),
    "status_breakdown": (s.status_breakdown, s.STATUS_BREAKDOWN_SQL),
    "late_arrivals": (s.late_arrivals, s.LATE_ARRIVALS_SQL),
    "orphan_course_ids": (s.orphan_course_ids, s.ORPHAN_COURSE_IDS_SQL),
    "latest_order_state": (s.latest_order_state, s.LATEST_ORDER_STATE_SQL),
    "order_history": (order_history.order_history, order_history.ORDER_HISTORY_SQL),
    "revenue_restatement": (order_history.revenue_restatement, order_history.REVENUE_RESTATEMENT_SQL),
    "course_recommendations": (s.course_recommendations, s.COURSE_RECOMMENDATIONS_SQL),
    "stage_connections": (t.stage_connections_report, t.STAGE_CONNECTIONS_SQL),
    "peak_time_report": (t.peak_time_report, t.PEAK_TIME_REPORT_SQL),
    "hourly_by_device": (t.hourly_by_device, t.HOURLY_BY_DEVICE_SQL),
    "peak_and_trough_hours": (t.peak_and_trough_hours, t.PEAK_AND_TROUGH_HOURS_SQL),
    "weekday_hour_traffic": (t.weekday_hour_traffic, t.WEEKDAY_HOUR_TRAFFIC_SQL),
    "daily_active_users": (t.daily_active_users, t.DAILY_ACTIVE_USERS_SQL),
    "hourly_traffic_timeline": (t.hourly_traffic_timeline, t.HOURLY_TRAFFIC_TIMELINE_SQL),
    "hourly_activity_by_type": (t.hourly_activity_by_type, t.HOURLY_ACTIVITY_BY_TYPE_SQL),
    "dedup_connections": (t.dedup_connections, t.DEDUP_CONNECTIONS_SQL),
    "dedup_activity_logs": (t.dedup_activity_logs, t.DEDUP_ACTIVITY_LOGS_SQL),
    "check_connection_keys": (t.check_connection_keys, t.CHECK_CONNECTION_KEYS_SQL),
    "visits_daily_extract": (t.visits_daily_extract, t.VISITS_DAILY_EXTRACT_SQL),
    "sales_engagement": (t.sales_engagement, t.SALES_ENGAGEMENT_SQL),
    "course_views_rank": (t.course_views_rank, t.COURSE_VIEWS_RANK_SQL),
    "visit_sessions": (t.visit_sessions, t.VISIT_SESSIONS_SQL),
    "peak_users_online": (t.peak_users_online, t.PEAK_USERS_ONLINE_SQL),
    "learner_retention": (t.learner_retention, t.LEARNER_RETENTION_SQL),
    "views_before_purchase": (t.views_before_purchase, t.VIEWS_BEFORE_PURCHASE_SQL),
    "sales_data_tests": (jobs.sales_data_tests, jobs.SALES_DATA_TESTS_SQL),
    "check_unique_orders": (jobs.check_unique_orders, jobs.CHECK_UNIQUE_ORDERS_SQL),
    "check_not_null": (jobs.check_not_null, jobs.CHECK_NOT_NULL_SQL),
    "incremental_extract": (jobs.incremental_extract, jobs.INCREMENTAL_EXTRACT_SQL),
    "check_mart_types": (jobs.check_mart_types, jobs.CHECK_MART_TYPES_SQL),
    "month_rebuild": (refresh.month_rebuild, refresh.MONTH_REBUILD_SQL),
    "nightly_run": (nightly.nightly_run, nightly.NIGHTLY_RUN_SQL),
    "hourly_audience_refresh": (audience.hourly_audience_refresh, audience.HOURLY_AUDIENCE_REFRESH_SQL),
    "unified_sales_mart": (unified_sales.unified_sales_mart, unified_sales.UNIFIED_SALES_MART_SQL),
    "warehouse_load": (jobs.warehouse_load, jobs.WAREHOUSE_LOAD_SQL),
    "stream_monitor": (live_sales.stream_monitor, live_sales.STREAM_MONITOR_SQL),
    "stream_stage_sales": (live_sales.stream_stage_sales, live_sales.STAGED_EVENTS_SQL),
    "stream_dedup_sales": (live_sales.stream_dedup_sales, live_sales.STREAM_DEDUP_SALES_SQL),
    "stream_mtd": (live_sales.stream_mtd, live_sales.STREAM_MTD_SQL),
    "stream_batch_reconciliation": (live_sales.stream_batch_reconciliation,
                                    live_sales.STREAM_BATCH_RECONCILIATION_SQL),
    "stream_hourly_timeline": (live_activity.stream_hourly_timeline, live_activity.STREAM_HOURLY_TIMELINE_SQL),
    "stream_abandoned_carts": (live_activity.stream_abandoned_carts, live_activity.STREAM_ABANDONED_CARTS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.000000001"))
    return v


def _rows(records):
    rows = [tuple(_norm(x) for x in r) for r in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    con = duckdb.connect()
    path = f"{data_dir}/{request.param}"
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return path, con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_expected_sql(spark, folder, name):
    path, con = folder
    query, sql = PAIRS[name]
    df = query(spark, path)
    result = con.execute(sql)
    assert df.columns == [c[0] for c in result.description]
    assert _rows(df.collect()) == _rows(result.fetchall())
