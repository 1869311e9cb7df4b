"""Sessions, users online, retention and views before purchases on hand-made rows (made up for these tests)."""

import datetime as dt

import pytest

from made_up_rows import frame, sorted_rows
from coursepulse.operators import attribution, sessions
from coursepulse.schemas import COURSE_CATALOG, COURSE_SALES, USER_CONNECTIONS


def at(text):
    return dt.datetime.fromisoformat(f"2026-{text}")


# u1: over midnight, then exactly half an hour, then a second more; a copy and a reused id. Guests and nulls are nobody.
VISITS = """
v1,u1,2026-01-31 23:50:00,23,MOBILE,/courses/1
v2,u1,2026-02-01 00:10:00,0,MOBILE,/courses/1?utm=x
v2,u1,2026-02-01 00:10:00,0,MOBILE,/courses/1?utm=x
v3,u1,2026-02-01 00:40:00,0,MOBILE,/courses/2
v4,u1,2026-02-01 01:10:01,1,MOBILE,/courses/1
v1,u2,2026-02-01 00:30:00,0,MOBILE,/courses/1
v5,GUEST,2026-02-01 00:31:00,0,MOBILE,/courses/1
v6,,2026-02-01 00:32:00,0,MOBILE,/courses/1
v7,u2,2027-01-05 10:00:00,10,,
"""


def test_sessions_end_after_a_longer_pause_only(spark):
    got = sorted_rows(sessions.visit_sessions(frame(spark, USER_CONNECTIONS, VISITS)))
    assert got == sorted_rows([
        ("u1", at("01-31 23:50:00"), at("02-01 00:40:00"), 4, 3000),
        ("u1", at("02-01 01:10:01"), at("02-01 01:10:01"), 1, 0),
        ("u2", at("02-01 00:30:00"), at("02-01 00:30:00"), 1, 0),
        ("u2", dt.datetime(2027, 1, 5, 10), dt.datetime(2027, 1, 5, 10), 1, 0)])


@pytest.mark.parametrize("minutes", [1, 7, 45])
def test_sessions_equal_a_walk_along_the_visits(spark, data_dir, minutes):
    visits = spark.read.parquet(f"{data_dir}/odd/user_connections.parquet")
    gap, walked = dt.timedelta(minutes=minutes), []
    for r in sorted((r for r in visits.collect() if r.user_id not in (None, "GUEST")),
                    key=lambda r: (r.user_id, r.visit_time)):
        if walked and walked[-1][0] == r.user_id and r.visit_time - walked[-1][2] <= gap:
            walked[-1][2:4] = [r.visit_time, walked[-1][3] + 1]
        else:
            walked.append([r.user_id, r.visit_time, r.visit_time, 1])
    assert sorted_rows(sessions.visit_sessions(visits, gap).drop("duration_seconds")) == sorted_rows(walked)


def test_a_very_active_user_reaches_the_window_as_few_rows(spark):
    """A hundred thousand visits within ten hours are at most 21 slices of half an hour."""
    busy = spark.range(100_000).selectExpr(
        "CAST(NULL AS STRING) AS connection_id", "'u1' AS user_id",
        "TIMESTAMP_NTZ'2026-01-01 00:00:00' + make_dt_interval(0, 0, 0, id % 36000) AS visit_time")
    sessions_found = sessions.visit_sessions(busy)
    assert [(r.visits, r.duration_seconds) for r in sessions_found.collect()] == [(100_000, 35_999)]
    plan = sessions_found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Window") < plan.rindex("partial_min")


def test_timelines_are_dealt_by_their_number_of_rows(spark, monkeypatch):
    """However few partitions the session uses, a task orders a limited number of rows."""
    monkeypatch.setattr(sessions, "ROWS_PER_TASK", 100)
    visits = spark.range(3000).selectExpr("CAST(id AS STRING) AS connection_id", "CONCAT('u', id) AS user_id",
                                          "TIMESTAMP_NTZ'2026-01-01 00:00:00' AS visit_time", "'/courses/1' AS viewed_page")
    assert sessions.visit_sessions(visits).rdd.getNumPartitions() == 31


def test_users_online_count_once_and_leave_when_idle(spark):
    got = {r.hour_start: (r.peak_users, r.peak_time) for r in
           sessions.peak_users_online(frame(spark, USER_CONNECTIONS, VISITS)).collect()}
    assert got == {at("01-31 23:00:00"): (1, at("01-31 23:50:00")), at("02-01 00:00:00"): (2, at("02-01 00:30:00")),
                   at("02-01 01:00:00"): (1, at("02-01 01:00:00")),
                   dt.datetime(2027, 1, 5, 10): (1, dt.datetime(2027, 1, 5, 10))}


def test_retention_over_a_year_boundary(spark):
    got = sorted_rows(sessions.learner_retention(frame(spark, USER_CONNECTIONS, VISITS)))
    jan, feb = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    assert got == sorted_rows([(jan, 0, 1, 1, 1.0), (jan, 1, 1, 1, 1.0), (feb, 0, 1, 1, 1.0), (feb, 11, 1, 1, 1.0)])


def test_views_before_purchase(spark):
    orders = frame(spark, COURSE_SALES, """
o1,u1,A,1,COMPLETED,2026-02-01,2026-02-01 00:10:00,2026-02-02 03:00:00
o2,u1,A,1,COMPLETED,2026-02-01,2026-02-01 09:00:00,2026-02-02 03:00:00
o3,u1,A,1,COMPLETED,2026-01-01,2026-01-31 23:49:59,2026-02-02 03:00:00
o4,u2,a,1,COMPLETED,2026-02-01,2026-02-01 09:00:00,2026-02-02 03:00:00
o5,GUEST,A,1,COMPLETED,2026-02-01,2026-02-01 09:00:00,2026-02-02 03:00:00
o6,,A,1,COMPLETED,2026-02-01,2026-02-01 09:00:00,2026-02-02 03:00:00
o7,u2,,1,COMPLETED,2026-02-01,2026-02-01 09:00:00,2026-02-02 03:00:00
o8,u2,A,1,COMPLETED,2026-02-01,,2026-02-02 03:00:00
o9,u2,B,1,COMPLETED,2026-02-01,2026-02-01 09:00:00,2026-02-02 03:00:00
""")
    catalog = frame(spark, COURSE_CATALOG, "A,,,,/courses/1,\nB,,,,/courses/2,\nC,,,,,")
    got = {r.order_id: (r.views_before, r.first_view_time, r.last_view_time) for r in
           attribution.views_before_purchase(orders, frame(spark, USER_CONNECTIONS, VISITS), catalog).collect()}
    first = at("01-31 23:50:00")
    assert got == {"o1": (3, first, at("02-01 00:10:00")), "o2": (4, first, at("02-01 01:10:01"))} | dict.fromkeys(
        ("o3", "o4", "o5", "o6", "o7", "o8", "o9"), (0, None, None))


def test_views_before_purchase_are_counted_in_tasks_of_limited_size(spark, monkeypatch):
    monkeypatch.setattr(sessions, "ROWS_PER_TASK", 1)
    orders = frame(spark, COURSE_SALES, "o1,u1,A,1,COMPLETED,2026-02-01,2026-02-01 00:10:00,2026-02-02 03:00:00")
    found = attribution.views_before_purchase(
        orders, frame(spark, USER_CONNECTIONS, VISITS), frame(spark, COURSE_CATALOG, "A,,,,/courses/1,"))
    assert found.rdd.getNumPartitions() == 10 and found.first().views_before == 3
