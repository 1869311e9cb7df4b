"""Traffic counts, data-quality checks and deduplication on hand-made rows (made up for these tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from made_up_rows import DIRTY, frame, sorted_rows
from coursepulse.operators import quality, ranking, traffic
from coursepulse.operators.staging import stage_connections
from coursepulse.schemas import COURSE_SALES, USER_CONNECTIONS

VISITS = """
c1,u1,2026-01-01 08:05:00,8,MOBILE,/courses/1
c2,u1,2026-01-02 08:59:59,8,MOBILE,/courses/1?utm=x
c3,u2,2026-01-01 19:00:00,19,DESKTOP,/courses/2
c4,u3,2026-01-01 19:30:00,7,MOBILE,/courses/1
,u3,2026-01-03 19:45:00,19,DESKTOP,/courses/2
c6,,2026-01-01 00:00:00,0,DESKTOP,/courses/3
c4,u3,2026-01-01 19:30:00,7,MOBILE,/courses/1
c1,u9,2026-01-01 08:05:00,8,TABLET,/cart
"""


def test_hourly_counts_rows_views_and_users(spark):
    visits = frame(spark, USER_CONNECTIONS, VISITS)
    hours = {r.visit_hour: r.total_visits for r in traffic.hourly_traffic(visits).collect()}
    assert hours == {8: 3, 19: 4, 0: 1}
    audience = sorted_rows(traffic.hourly_audience(visits))
    assert audience == sorted_rows([(0, 1, 0), (8, 3, 2), (19, 3, 2)])
    staged = stage_connections(visits)
    assert staged.count() == 8 and staged.filter("visit_hour = 19").count() == 4


def test_peak_and_trough_keep_ties(spark):
    visits = frame(spark, USER_CONNECTIONS, VISITS)
    ext = sorted_rows(ranking.extremes(traffic.hourly_traffic(visits), "total_visits",
                                       ("peak", "trough"), ["visit_hour", "total_visits"]))
    assert ext == sorted_rows([("peak", 19, 4), ("trough", 0, 1)])


def test_weekday_and_timeline_buckets(spark):
    visits = frame(spark, USER_CONNECTIONS, VISITS)
    wd = {(r.weekday, r.visit_hour) for r in traffic.weekday_hour_traffic(visits).collect()}
    assert (4, 8) in wd and (5, 8) in wd  # 2026-01-01 is a Thursday
    buckets = {r.hour_start: r.total_visits for r in traffic.hourly_timeline(visits).collect()}
    assert buckets[dt.datetime(2026, 1, 1, 19)] == 3
    assert buckets[dt.datetime(2026, 1, 1, 0)] == 1


def test_approx_audience_close_to_exact(spark, data_dir):
    from coursepulse.sources.tables import read_table
    visits = read_table(spark, f"{data_dir}/sf0.01", "user_connections")
    approx = traffic.approx_hourly_audience(visits)
    exact = traffic.hourly_audience(visits)
    assert approx.count() == exact.count()
    joined = approx.join(exact, "connection_hour")
    assert joined.filter(approx.total_views != exact.total_views).count() == 0
    worst = joined.select(
        F.max(F.abs(F.col("approx_unique_users") - F.col("unique_users")) / F.col("unique_users"))).first()[0]
    assert worst < 0.05


def test_approx_daily_users_close_to_exact(spark, data_dir):
    from coursepulse.sources.tables import read_table
    visits = read_table(spark, f"{data_dir}/odd", "user_connections")
    joined = traffic.approx_daily_active_users(visits).join(traffic.daily_active_users(visits), "visit_date")
    assert joined.count() == traffic.daily_active_users(visits).count()
    worst = joined.select(F.max(F.abs(F.col("approx_active_users") - F.col("active_users"))
                                / F.col("active_users"))).first()[0]
    assert worst < 0.05


def test_sales_data_tests_and_key_checks(spark):
    raw = frame(spark, COURSE_SALES, DIRTY)
    report = {(r.test_name, r.column_name): (r.failures, r.passed)
              for r in quality.sales_data_tests(raw).collect()}
    assert report == {("unique", "order_id"): (1, False), ("not_null", "order_id"): (2, False),
                      ("not_null", "course_id"): (1, False), ("not_null", "price"): (1, False)}
    assert [tuple(r) for r in quality.repeated_values(raw, "order_id").collect()] == [("d1", 2)]
    keys = quality.connection_key_check(frame(spark, USER_CONNECTIONS, VISITS)).first()
    assert tuple(keys) == (8, 1, 2, 2, 1)


def test_conform_is_strict(spark):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ["sale_date", "daily_revenue"]])
    text = spark.createDataFrame([("2026-01-01", "0E-9"), ("2026-02-30", "1.1234567891"),
                                  ("", "12"), (None, "abc"), ("2026-1-5", "-3.5")], schema)
    declared = {"sale_date": T.DateType(), "daily_revenue": T.DecimalType(38, 9)}
    report = {r.column_name: (r.total_rows, r.null_values, r.bad_values)
              for r in quality.conform_report(text, declared).collect()}
    assert report == {"sale_date": (5, 2, 2), "daily_revenue": (5, 0, 2)}
    typed = quality.conform(text, declared).collect()
    assert typed[0].daily_revenue == Decimal(0) and typed[1].daily_revenue is None


def test_serial_numbers_match_a_global_row_number(spark):
    rows = [(i, f"u{i % 7}", dt.datetime(2026, 1, 1) + dt.timedelta(minutes=(i * 37) % 500))
            for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "id bigint, user_id string, event_time timestamp_ntz").repartition(5)
    numbered = ranking.serial_numbers(df, [F.col("event_time"), F.col("id")], "n", start_after=10)
    got = sorted((r.n, r.id) for r in numbered.collect())
    expected = sorted(rows, key=lambda r: (r[2], r[0]))
    assert got == [(11 + i, r[0]) for i, r in enumerate(expected)]


def test_text_visit_times_parse_by_format_and_fail_when_bad(spark):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in
                           ["connection_id", "user_id", "visit_time", "device", "viewed_page"]])
    good = spark.createDataFrame([("c1", "u1", "08/03/2026 02:30:15", "MOBILE", "/courses/1")], schema)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = stage_connections(good, "dd/MM/yyyy HH:mm:ss").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.visit_time == dt.datetime(2026, 3, 8, 2, 30, 15) and row.visit_hour == 2
    bad = spark.createDataFrame([("c1", "u1", "not a time", "MOBILE", "/courses/1")], schema)
    with pytest.raises(Exception):
        stage_connections(bad, "dd/MM/yyyy HH:mm:ss").collect()


def test_extremes_skip_nulls_and_keep_every_tie(spark):
    rows = spark.createDataFrame([("a", 5), ("b", 9), ("c", 9), ("d", None), ("e", 5)],
                                 "course_id string, total bigint")
    got = sorted_rows(ranking.extremes(rows, "total", ("best", "worst"), ["course_id", "total"]))
    assert got == sorted_rows([("best", "b", 9), ("best", "c", 9), ("worst", "a", 5), ("worst", "e", 5)])
    single = spark.createDataFrame([("a", 3), ("b", None)], "course_id string, total bigint")
    both = sorted_rows(ranking.extremes(single, "total", ("best", "worst"), ["course_id", "total"]))
    assert both == sorted_rows([("best", "a", 3), ("worst", "a", 3)])
