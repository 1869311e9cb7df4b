"""Nightly refreshes: replay, rerun, resume and month rebuilds equal a full rebuild."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from made_up_rows import frame, sorted_rows
from coursepulse.operators import sales
from coursepulse.plans import audience, refresh
from coursepulse.schemas import COURSE_SALES, USER_CONNECTIONS
from coursepulse.sources import store

# Made-up sales with a late row for January landing in February, a re-extracted
# copy, a row loaded exactly at midnight and a null sale date.
LOADS = """
s1,u1,A,100,COMPLETED,2026-01-20,2026-01-20 10:00:00,2026-01-21 03:10:00
s2,u2,A,40,COMPLETED,2026-02-01,2026-02-01 10:00:00,2026-02-02 00:00:00
s3,u3,A,25,COMPLETED,2026-01-05,2026-01-05 10:00:00,2026-02-02 04:00:00
s3,u3,A,25,COMPLETED,2026-01-05,2026-01-05 10:00:00,2026-02-02 04:00:00
s4,u4,B,70,COMPLETED,2026-01-31,2026-01-31 10:00:00,2026-02-01 05:00:00
s5,u5,B,5,COMPLETED,,2026-01-31 11:00:00,2026-02-01 05:00:00
s6,u6,B,9,CANCELLED,2026-02-01,2026-02-01 11:00:00,2026-02-02 05:00:00
"""


def _store(tmp_path, name="s"):
    return refresh.SalesStore(str(tmp_path / name))


def _expected(raw, before):
    return sorted_rows(sales.mtd_mart(raw.filter(F.col("loaded_at") < F.lit(before).cast("timestamp_ntz"))))


def test_day_by_day_equals_rebuild_and_reruns_change_nothing(spark, tmp_path):
    raw = frame(spark, COURSE_SALES, LOADS)
    st = _store(tmp_path)
    for day in range(21, 32):
        refresh.refresh_day(spark, raw, st, dt.date(2026, 1, day))
    for day in (1, 2, 3):
        mart = refresh.refresh_day(spark, raw, st, dt.date(2026, 2, day))
        assert sorted_rows(mart) == _expected(raw, f"2026-02-0{day}")
    again = refresh.refresh_day(spark, raw, st, dt.date(2026, 2, 3))
    assert sorted_rows(again) == _expected(raw, "2026-02-03")
    jan5 = {r.sale_date: r.mtd_cumulative_revenue for r in again.filter("course_id = 'A'").collect()}
    assert jan5[dt.date(2026, 1, 20)] == Decimal(150)


def test_rerun_after_source_corrections_equals_a_clean_run(spark, tmp_path):
    """The source drops a January sale that February's night had loaded, then cancels another."""
    st = _store(tmp_path)
    refresh.refresh_days(spark, frame(spark, COURSE_SALES, LOADS), st, [dt.date(2026, 2, d) for d in (2, 3)])
    without = "\n".join(x for x in LOADS.splitlines() if not x.startswith("s3"))
    for rows in (without, without.replace("s2,u2,A,40,COMPLETED", "s2,u2,A,40,CANCELLED")):
        raw = frame(spark, COURSE_SALES, rows)
        clean = _store(tmp_path, f"clean{len(rows)}")
        wanted = refresh.refresh_days(spark, raw, clean, [dt.date(2026, 2, d) for d in (2, 3)])
        assert sorted_rows(refresh.refresh_day(spark, raw, st, dt.date(2026, 2, 3))) == sorted_rows(wanted)


def test_catch_up_tests_each_load_day_by_itself(spark, tmp_path, caplog):
    """An order loaded again on a later day is no repeat within either night."""
    raw = frame(spark, COURSE_SALES, LOADS + LOADS.strip().splitlines()[0].replace("2026-01-21 03", "2026-02-01 03"))
    with caplog.at_level("WARNING"):
        refresh.refresh_days(spark, raw, _store(tmp_path), [dt.date(2026, 1, 22), dt.date(2026, 2, 2), dt.date(2026, 2, 3)])
    assert [r.getMessage() for r in caplog.records if "test on" in r.getMessage()] == [
        "sales loaded on 2026-02-02: unique test on order_id failed for 1 values"]


def test_a_large_night_is_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "ROWS_PER_WRITER", 100)
    night = "\n".join(f"s{i},u1,A,1,COMPLETED,2026-01-20,2026-01-20 10:00:00,2026-01-21 03:00:00" for i in range(1000))
    raw = frame(spark, COURSE_SALES, night + LOADS)
    st = _store(tmp_path)
    refresh.stage_all(spark, raw, st.staged)
    files = spark.read.parquet(st.staged).groupBy("sale_year", "sale_month", "load_date").agg(
        F.countDistinct("_metadata.file_path").alias("files"), F.count("*").alias("n")).collect()
    assert sum(r.n for r in files) == raw.count()
    assert all((r.files > 3) == (r.n > 100) and (r.files == 1 or r.n > 100) for r in files)


def test_backfill_resumes_after_a_stop(spark, tmp_path):
    raw = frame(spark, COURSE_SALES, LOADS)
    st = _store(tmp_path)
    refresh.backfill(spark, raw, st, "2026-01-21", "2026-02-01", chunk_days=3)
    assert dt.date(2026, 2, 1) in refresh.finished_run_dates(spark, st.runs)
    mart = refresh.backfill(spark, raw, st, "2026-01-21", "2026-02-10", chunk_days=4)
    assert sorted_rows(mart) == sorted_rows(sales.mtd_mart(raw))
    runs = spark.read.parquet(st.runs)
    assert runs.count() == runs.select("run_date").distinct().count() == 21


def test_backfill_reads_the_raw_sales_once(spark, tmp_path):
    raw, read = frame(spark, COURSE_SALES, LOADS), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    mart = refresh.backfill(spark, raw.mapInArrow(counted, raw.schema), _store(tmp_path), "2026-01-21", "2026-02-10", chunk_days=4)
    assert read.value == raw.count()
    assert sorted_rows(mart) == sorted_rows(sales.mtd_mart(raw))


def test_month_rebuild_clears_lost_days_and_leaves_other_months(spark, tmp_path):
    raw = frame(spark, COURSE_SALES, LOADS)
    st = _store(tmp_path)
    refresh.stage_all(spark, raw, st.staged)
    stale = sales.mtd_mart(raw).unionByName(sales.mtd_mart(frame(spark, COURSE_SALES, """
x1,u1,C,1,COMPLETED,2026-01-02,2026-01-02 10:00:00,2026-01-03 03:00:00
x2,u1,C,1,COMPLETED,2026-02-03,2026-02-03 10:00:00,2026-02-04 03:00:00
""")))
    store.replace_mart_months(stale, st.mart, [(2026, 1), (2026, 2), (None, None)])
    january = refresh.rebuild_month(spark, st, 2026, 1)
    assert sorted_rows(january) == sorted_rows(sales.month_rows(sales.mtd_mart(raw), 2026, 1))
    february = store.read_month_mart(spark, st.mart).filter("sale_year = 2026 AND sale_month = 2")
    assert february.filter("course_id = 'C'").count() == 1


def test_hourly_refresh_is_idempotent(spark, tmp_path):
    visits = frame(spark, USER_CONNECTIONS, """
v1,u1,2026-01-01 08:00:00,8,MOBILE,/courses/1
v2,u2,2026-01-02 00:00:00,0,MOBILE,/courses/1
v3,u3,2026-01-02 23:59:59,23,DESKTOP,/courses/2
v3,u3,2026-01-02 23:59:59,23,DESKTOP,/courses/2
""")
    root = str(tmp_path / "hours")
    refresh.refresh_hourly_traffic(spark, visits, root, [dt.date(2026, 1, 2)])
    refresh.refresh_hourly_traffic(spark, visits, root, [dt.date(2026, 1, 2), dt.date(2026, 1, 3)])
    mart = refresh.refresh_hourly_traffic(spark, visits, root, [dt.date(2026, 1, 3)])
    assert [tuple(r) for r in mart.collect()] == [(23, 2), (0, 1), (8, 1)]
    corrected = visits.filter("visit_time < '2026-01-02'")
    mart = refresh.refresh_hourly_traffic(spark, corrected, root, [dt.date(2026, 1, 3)])
    assert [tuple(r) for r in mart.collect()] == [(8, 1)]


def test_load_day_boundaries_do_not_depend_on_the_session_zone(spark):
    raw = frame(spark, COURSE_SALES, """
m1,u1,A,1,COMPLETED,2026-03-07,2026-03-07 10:00:00,2026-03-08 00:00:00
m2,u1,A,1,COMPLETED,2026-03-07,2026-03-07 10:00:00,2026-03-08 02:30:00
m3,u1,A,1,COMPLETED,2026-03-07,2026-03-07 10:00:00,2026-03-08 23:59:59
m4,u1,A,1,COMPLETED,2026-03-07,2026-03-07 10:00:00,2026-03-09 00:00:00
m5,u1,A,1,COMPLETED,2026-03-07,2026-03-07 10:00:00,2026-03-07 23:59:59
""")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = {r.order_id for r in refresh.extract_load_days(raw, [dt.date(2026, 3, 9)]).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {"m1", "m2", "m3"}


def test_hourly_audience_counts_a_user_once_an_hour_of_day(spark, tmp_path):
    """Made-up visits: u1 returns at eight on a later day; a day is applied twice; a day has no visits."""
    visits = frame(spark, USER_CONNECTIONS, """
v1,u1,2026-01-01 08:00:00,8,MOBILE,/courses/1
v2,u1,2026-01-02 08:30:00,8,MOBILE,/courses/1
v3,u1,2026-01-02 09:30:00,9,MOBILE,/courses/1
,u2,2026-01-02 09:40:00,9,MOBILE,/courses/1
,,2026-01-04 23:00:00,23,MOBILE,/courses/1
v6,u2,2026-01-04 08:00:00,8,MOBILE,/courses/1
""")
    root = str(tmp_path / "audience")
    for day in (1, 2, 2, 3, 4):
        mart = audience.refresh_hourly_audience(spark, visits, root, dt.date(2026, 1, day), dt.date(2026, 1, day))
    nightly = [tuple(r) for r in mart.collect()]
    assert nightly == [(8, 3, 2), (9, 1, 2), (23, 0, 0)]
    at_once = audience.refresh_hourly_audience(spark, visits, f"{root}2", dt.date(2026, 1, 1), dt.date(2026, 1, 4))
    assert [tuple(r) for r in at_once.collect()] == nightly
