"""Reports and jobs over a small set of tables made up for these tests, with every expected row written out."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from made_up_rows import frame, sorted_rows
from coursepulse.operators import sales
from coursepulse.plans import jobs, sales_reports, traffic_reports
from coursepulse.schemas import ACTIVITY_LOGS, COURSE_CATALOG, COURSE_SALES, MTD_MART, SALE_EVENTS, USER_CONNECTIONS
from coursepulse.sources.tables import read_csv, read_table
from coursepulse.streaming import activity as activity_stream
from coursepulse.streaming import sales as sale_stream

# Loads at both ends of a day, a null price, a null course and a course that the catalog doesn't know.
SALES = """
s1,u1,A,100,COMPLETED,2026-01-31,,2026-02-01 00:00:00
s2,u2,A,50,COMPLETED,2026-02-01,,2026-02-01 23:59:59
s3,u2,B,30,COMPLETED,2026-02-01,,2026-02-02 00:00:00
s4,u3,A,70,CANCELLED,2026-02-01,,2026-02-02 03:00:00
s5,u3,A,,COMPLETED,2026-02-02,,2026-02-03 03:00:00
s6,u4,,20,COMPLETED,2026-02-02,,2026-02-03 03:00:00
s7,u4,X,5,COMPLETED,2026-02-02,,2026-02-03 03:00:00
"""
# Visits at midnight, without an id, a user, a device or a page, and outside the catalog.
VISITS = """
v1,u1,2026-02-01 00:00:00,3,MOBILE,/courses/a?x=1
v2,u1,2026-02-01 08:10:00,8,MOBILE,/courses/a
v3,u2,2026-02-01 08:20:00,8,DESKTOP,/courses/a
,u3,2026-02-01 08:30:00,8,MOBILE,/courses/b
v5,,2026-02-02 00:00:00,8,,/courses/b
v6,u2,2026-02-02 08:00:00,8,MOBILE,/cart
v7,u2,2026-02-03 08:00:00,8,MOBILE,
"""
CATALOG = """
A,Course A,data,100,/courses/a,2026-02-01
B,Course B,,30,/courses/b,2026-01-01
C,Course C,data,10,/courses/c,2026-01-15
"""
LOGS = """
1,u1,view_course,2026-02-01 08:00:00
2,u1,view_course,2026-02-01 08:59:59
3,u2,View_Course ,2026-02-01 09:00:00
4,u1,add_to_cart,2026-02-01 09:10:00
5,,purchase,2026-02-01 09:20:00
6,u1,purchase,2026-02-02 08:30:00
"""
JAN_31, FEB_1, FEB_2 = dt.date(2026, 1, 31), dt.date(2026, 2, 1), dt.date(2026, 2, 2)


def _event(order, course, price, status):
    return json.dumps({"order_id": order, "course_id": course, "price": price, "payment_status": status,
                       "sale_date": "2026-02-01"}).encode()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("made_up"))
    # The second message of e1 was published first; the last message is cut off.
    events = [(0, 0, dt.datetime(2026, 2, 1, 10), _event("e1", "A", 10, "COMPLETED")),
              (0, 1, dt.datetime(2026, 2, 1, 9), _event("e1", "A", 12, "COMPLETED")),
              (1, 0, dt.datetime(2026, 2, 1, 11), _event("e2", "B", 5, "CANCELLED")),
              (1, 1, dt.datetime(2026, 2, 1, 11), b'{"order_id": "e3"')]
    for name, rows in {"course_sales": frame(spark, COURSE_SALES, SALES),
                       "user_connections": frame(spark, USER_CONNECTIONS, VISITS),
                       "course_catalog": frame(spark, COURSE_CATALOG, CATALOG),
                       "activity_logs": frame(spark, ACTIVITY_LOGS, LOGS),
                       "sale_events": spark.createDataFrame(events, SALE_EVENTS)}.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def mart(spark, tables):
    return sales.mtd_mart(read_table(spark, tables, "course_sales"))


def test_extracts_take_one_day_from_midnight_to_midnight(spark, tables):
    loaded = jobs.incremental_extract(spark, tables, "2026-02-02")
    assert sorted(r.order_id for r in loaded.collect()) == ["s1", "s2"]
    visits = traffic_reports.visits_daily_extract(spark, tables, "2026-02-02")
    assert {r.connection_id for r in visits.collect()} == {"v1", "v2", "v3", None}


def test_null_check_counts_every_row(spark, tables):
    assert tuple(jobs.check_not_null(spark, tables).first()) == (7, 0, 1, 1)


def test_audience_by_device(spark, tables):
    rows = [tuple(r) for r in traffic_reports.hourly_by_device(spark, tables).collect()]
    assert rows == [(8, "MOBILE", 3, 3), (0, None, 1, 0), (0, "MOBILE", 1, 1), (8, "DESKTOP", 1, 1)]


def test_views_beside_sales(spark, tables):
    assert sorted_rows(traffic_reports.sales_engagement(spark, tables)) == sorted_rows([
        (JAN_31, "A", 0, 1, Decimal("100.000000000"), None), (FEB_1, "A", 3, 1, Decimal("50.000000000"), 1 / 3),
        (FEB_1, "B", 1, 1, Decimal("30.000000000"), 1.0), (FEB_2, "B", 1, 0, Decimal("0E-9"), 0.0),
        (FEB_2, "A", 0, 1, None, None), (FEB_2, None, 0, 1, Decimal("20.000000000"), None),
        (FEB_2, "X", 0, 1, Decimal("5.000000000"), None)])
    ranked = sorted(tuple(r) for r in traffic_reports.course_views_rank(spark, tables).collect())
    assert ranked == [("A", "Course A", 3, 2, 3, Decimal(150), 1), ("B", "Course B", 2, 1, 1, Decimal(30), 2),
                      ("C", "Course C", 0, 0, 0, Decimal(0), 3)]


def test_actions_by_hour_and_funnel(spark, tables):
    assert sorted_rows(traffic_reports.hourly_activity_by_type(spark, tables)) == sorted_rows([
        (8, "view_course", 2, 1), (9, "View_Course ", 1, 1), (9, "add_to_cart", 1, 1), (9, "purchase", 1, 0),
        (8, "purchase", 1, 1)])
    assert sorted_rows(traffic_reports.activity_funnel(spark, tables)) == [
        (FEB_1, 2, 1, 0, 0.5, 0.0), (FEB_2, 0, 0, 1, None, None)]


def test_revenue_by_course_status_and_category(spark, tables, mart):
    by_course = {r.course_id: tuple(r)[1:] for r in sales.revenue_by_course(mart, "2026-01-31", "2026-02-01").collect()}
    assert by_course == {"A": (Decimal(150), 2, 2), "B": (Decimal(30), 1, 1)}
    statuses = {tuple(r)[:4]: tuple(r)[4:] for r in sales.status_breakdown(read_table(spark, tables, "course_sales")).collect()}
    assert statuses == {
        (2026, 1, "A", "COMPLETED"): (1, Decimal(100)), (2026, 2, "A", "COMPLETED"): (2, Decimal(50)),
        (2026, 2, "A", "CANCELLED"): (1, Decimal(70)), (2026, 2, "B", "COMPLETED"): (1, Decimal(30)),
        (2026, 2, None, "COMPLETED"): (1, Decimal(20)), (2026, 2, "X", "COMPLETED"): (1, Decimal(5))}
    categories = sales.category_monthly_revenue(sales.monthly_course_revenue(mart), read_table(spark, tables, "course_catalog"))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in categories.collect()} == {
        (2026, 1, "data"): (Decimal(100), 1, 1), (2026, 2, "data"): (Decimal(50), 2, 1),
        (2026, 2, None): (Decimal(55), 3, 3)}


def test_popularity_of_a_month(spark, tables):
    rows = [tuple(r) for r in sales_reports.month_popularity_rank(spark, tables, 2026, 2).collect()]
    assert rows == [("A", Decimal(50), 2, 50.0, 1), ("B", Decimal(30), 1, 30.0, 2), (None, Decimal(20), 1, 20.0, 3),
                    ("X", Decimal(5), 1, 5.0, 4)]


@pytest.mark.parametrize("days, sales_of_b", [(31, (Decimal(0), 0)), (32, (Decimal(30), 1))])
def test_launch_window_ends_with_its_last_day(spark, tables, mart, days, sales_of_b):
    found = sales.launch_performance(mart, read_table(spark, tables, "course_catalog"), days)
    assert {r.course_id: tuple(r)[2:] for r in found.collect()} == {
        "A": (Decimal(50), 2, 0), "B": (*sales_of_b, 31), "C": (Decimal(0), 0, None)}


def test_traffic_and_trend_job_writes_both_marts(spark, tables, tmp_path):
    hours = jobs.run_traffic_and_trend(spark, tables, str(tmp_path))
    assert [tuple(r) for r in hours.collect()] == [(8, 5), (0, 2)]
    trend = read_csv(spark, f"{tmp_path}/{jobs.TREND_FILE}", MTD_MART).where("course_id = 'A'").orderBy("sale_date")
    assert [tuple(r) for r in trend.collect()] == [
        (JAN_31, 2026, 1, "A", 1, Decimal(100), Decimal(100), 1), (FEB_1, 2026, 2, "A", 1, Decimal(50), Decimal(50), 1),
        (FEB_2, 2026, 2, "A", 1, None, Decimal(50), 2)]


def test_monitor_labels_every_readable_event(spark, tables):
    assert sorted_rows(sale_stream.stream_monitor(spark, tables)) == [
        (0, 0, "e1", "A", "e1 - A"), (0, 1, "e1", "A", "e1 - A"), (1, 0, "e2", "B", "e2 - B")]


def test_replayed_events_count_once_by_their_first_publication(spark, tables):
    kept = {r.order_id: r.price for r in sale_stream.stream_dedup_sales(spark, tables).collect()}
    assert kept == {"e1": Decimal(12), "e2": Decimal(5)}


def test_live_totals_take_every_completed_event(spark, tables):
    assert [tuple(r) for r in sale_stream.stream_daily_course_sales(spark, tables).collect()] == [(FEB_1, "A", 2, Decimal(22))]


def test_landed_activity_has_its_date_and_hour(spark, tables):
    landed = activity_stream.stream_activity_append(spark, tables).orderBy("id").collect()
    assert [(r.id, r.user_id, r.activity_date, r.activity_hour) for r in landed] == [
        (1, "u1", FEB_1, 8), (2, "u1", FEB_1, 8), (3, "u2", FEB_1, 9), (4, "u1", FEB_1, 9), (5, None, FEB_1, 9),
        (6, "u1", FEB_2, 8)]
