"""Order history, restated revenue, forecasts, recommendations and abandoned carts on rows made up for these tests."""

import datetime as dt
from decimal import Decimal

from made_up_rows import frame, sorted_rows
from coursepulse.operators import activity, forecast, history, recommendations
from coursepulse.plans import order_history, sales_reports
from coursepulse.schemas import ACTIVITY_LOGS, COURSE_SALES
from coursepulse.streaming import activity as live_activity
from coursepulse.streaming.sources import stream_files
from pyspark.sql import functions as F

# o1: paid, loaded again unchanged, refunded, paid again. o2: two rows of one load. o3: late. o4: cancelled after the close.
SALES = """
o1,u1,A,10,COMPLETED,2026-01-10,,2026-01-11 03:00:00
o1,u1,A,10,COMPLETED,2026-01-10,,2026-01-12 03:00:00
o1,u1,A,10,REFUNDED,2026-01-10,,2026-01-13 03:00:00
o1,u1,A,10,COMPLETED,2026-01-10,,2026-02-03 03:00:00
o2,u2,A,5,PENDING,2026-01-31,,2026-02-01 03:00:00
o2,u2,A,5,COMPLETED,2026-01-31,,2026-02-01 03:00:00
o2,u2,A,5,COMPLETED,2026-01-31,,2026-02-01 03:00:00
o3,u3,A,7,COMPLETED,2026-01-31,,2026-02-02 00:00:00
o4,u4,,3,COMPLETED,2026-01-31,,2026-02-01 23:59:59
o4,u4,,3,CANCELLED,2026-01-31,,2026-02-05 03:00:00
,u5,A,99,COMPLETED,2026-01-31,,2026-02-01 03:00:00
"""


def at(text):
    return dt.datetime.fromisoformat(f"2026-{text}")


def periods_of(rows):
    return sorted_rows([(r.order_id, r.payment_status, r.valid_from, r.valid_to) for r in rows.collect()])


PERIODS = sorted_rows([
    ("o1", "COMPLETED", at("01-11 03:00:00"), at("01-13 03:00:00")), ("o1", "REFUNDED", at("01-13 03:00:00"), at("02-03 03:00:00")),
    ("o1", "COMPLETED", at("02-03 03:00:00"), None), ("o2", "COMPLETED", at("02-01 03:00:00"), None),
    ("o3", "COMPLETED", at("02-02 00:00:00"), None), ("o4", "COMPLETED", at("02-01 23:59:59"), at("02-05 03:00:00")),
    ("o4", "CANCELLED", at("02-05 03:00:00"), None)])


def test_nights_in_order_again_and_at_once_store_the_same_history(spark, tmp_path):
    raw, path = frame(spark, COURSE_SALES, SALES), str(tmp_path / "states")
    assert order_history.read_history(spark, path).collect() == []
    days = [dt.date(2026, 1, 12) + dt.timedelta(days=i) for i in range(27)]
    for day in [*days, days[1], days[22]]:
        order_history.apply_night(spark, raw, path, day)
    assert periods_of(order_history.read_history(spark, path)) == PERIODS
    order_history.fill_history(raw, str(tmp_path / "filled"))
    assert periods_of(order_history.read_history(spark, str(tmp_path / "filled"))) == PERIODS
    assert periods_of(order_history.read_history(spark, path, at("01-13 03:00:00"))) == [
        ("o1", "COMPLETED", at("01-11 03:00:00"), None)]


def test_restated_revenue_splits_late_sales_and_corrections(spark):
    periods = history.order_periods(history.order_states(frame(spark, COURSE_SALES, SALES)))
    got = [tuple(int(x) if isinstance(x, Decimal) else x for x in r) for r in history.revenue_restatement(periods).collect()]
    # Course A closes with o2 alone; o3 comes late and o1 is paid again. The order without a course was cancelled.
    assert sorted_rows(got) == sorted_rows([(2026, 1, "A", 5, 7, 10, 22), (2026, 1, None, 3, 0, -3, 0)])


def daily(spark, rows):
    return spark.createDataFrame([(d and dt.date.fromisoformat(d), c, r) for d, c, r in rows],
                                 "sale_date date, course_id string, daily_revenue int")


def test_forecast_uses_the_last_month_of_days(spark):
    rows = [("2026-01-01", "A", 30), ("2026-01-20", "A", 16), ("2026-02-15", "A", 15), ("2026-02-16", "B", 9),
            ("2026-04-01", "B", None), (None, "A", 5), ("2026-01-01", None, 5)]
    got = {(r.sale_month, r.course_id): (int(r.revenue_so_far), round(r.forecast_revenue, 6), int(r.actual_revenue))
           for r in forecast.month_end_forecast(daily(spark, rows)).collect()}
    assert got == {(1, "A"): (30, 62.0, 46), (2, "A"): (15, 28.0, 15), (4, "A"): (0, 0.0, 0), (4, "B"): (0, 0.0, 0)}


def test_forecast_beats_the_plain_projection_and_ignores_later_sales(spark, data_dir):
    raw = f"{data_dir}/sf0.01"
    rows = sales_reports.month_end_forecast(spark, raw).collect()
    days = lambda r: (dt.date(r.sale_year + r.sale_month // 12, r.sale_month % 12 + 1, 1) - dt.timedelta(days=1)).day
    error = sum(abs(r.forecast_revenue - float(r.actual_revenue)) for r in rows)
    plain = sum(abs(float(r.revenue_so_far) / 15 * days(r) - float(r.actual_revenue)) for r in rows)
    assert error <= 0.95 * plain
    sold = daily(spark, [("2026-01-03", "A", 4), ("2026-02-03", "A", 6), ("2026-02-20", "A", 8)])
    february = lambda sales: forecast.month_end_forecast(sales).where("sale_month = 2").first().forecast_revenue
    assert february(sold) == february(sold.withColumn("daily_revenue", F.expr(
        "if(sale_date > '2026-02-15', 1000, daily_revenue)")))


def test_recommendations(spark):
    bought = spark.createDataFrame([("u1", "A"), ("u1", "B"), ("u2", "A"), ("u2", "B"), ("u2", "C"), ("u3", "A"), ("u3", "A"),
                                    ("u4", "D"), (None, "A"), ("u5", None)], "user_id string, course_id string")
    got = [(r.user_id, r.recommendation_rank, r.course_id, str(r.score)) for r in recommendations.recommend_courses(bought).collect()]
    assert sorted(got) == [("u1", 1, "C", "0.833333"), ("u3", 1, "B", "0.666667"), ("u3", 2, "C", "0.333333")]


# u1: a cart over two days, left. u2: bought exactly a day later. u3: bought a second too late. u4: bought at once, then
# a new cart. u5: not over yet. One action is logged twice.
ACTIONS = """
1,u1,add_to_cart,2026-01-01 10:00:00
2,u1, ADD_TO_CART ,2026-01-02 10:00:00
3,u1,add_to_cart,2026-01-02 10:00:00
4,u1,add_to_cart,2026-01-03 10:00:01
5,u2,add_to_cart,2026-01-01 10:00:00
6,u2,purchase,2026-01-02 10:00:00
7,u3,add_to_cart,2026-01-01 10:00:00
8,u3,purchase,2026-01-02 10:00:01
9,u4,purchase,2026-01-01 10:00:00
10,u4,add_to_cart,2026-01-01 10:00:00
11,u4,add_to_cart,2026-01-01 11:00:00
12,u5,add_to_cart,2026-01-09 10:00:00
13,,add_to_cart,2026-01-01 10:00:00
14,u6,login,2026-01-10 10:00:00
"""
CARTS = sorted_rows([("u1", at("01-01 10:00:00"), at("01-02 10:00:00"), 2), ("u1", at("01-03 10:00:01"), at("01-03 10:00:01"), 1),
                     ("u3", at("01-01 10:00:00"), at("01-01 10:00:00"), 1), ("u4", at("01-01 11:00:00"), at("01-01 11:00:00"), 1)])


def test_abandoned_carts(spark):
    logs = frame(spark, ACTIVITY_LOGS, ACTIONS)
    latest = logs.agg(F.max("event_time")).scalar()
    assert sorted_rows(activity.abandoned_carts(activity.cart_actions(logs), latest)) == CARTS


def test_abandoned_carts_do_not_depend_on_batches_or_restarts(spark, tmp_path):
    logs, source, root = frame(spark, ACTIVITY_LOGS, ACTIONS), str(tmp_path / "logs"), str(tmp_path / "carts")
    for odd in (1, 0):
        logs.where(F.col("id") % 2 == odd).repartition(3).write.mode("append").parquet(source)
        stream = stream_files(spark, source, "activity_logs", max_files_per_trigger=1)
        live_activity.land_cart_actions(stream, root, f"{root}/checkpoint").awaitTermination()
    assert sorted_rows(live_activity.read_abandoned_carts(spark, root)) == CARTS
