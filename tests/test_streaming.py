"""Streams fed one file per micro-batch; messages below are made up for these tests."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from made_up_rows import frame, sorted_rows
from coursepulse.plans import unified_sales
from coursepulse.schemas import ACTIVITY_LOGS, COURSE_SALES, SALE_EVENTS, STAGED_EVENTS
from coursepulse.sources import store
from coursepulse.sources.tables import read_table
from coursepulse.streaming import activity as live
from coursepulse.streaming import sales as sale_stream
from coursepulse.streaming.sources import stream_files


def _message(order, price, day, status="COMPLETED"):
    return json.dumps({"order_id": order, "course_id": "A", "price": price,
                       "payment_status": status, "sale_date": day}).encode()


BATCHES = [
    [_message("e1", 100, "2026-01-20")],
    [_message("e2", 40, "2026-02-01")],
    [_message("e3", "25", "2026-01-05")],
    [b"{oops", b"{}", _message("e4", True, "2026-01-06"), _message("e5", 1, "2026-02-30")],
]


def _write_batch(spark, folder, index, values):
    rows = [(index, i, dt.datetime(2026, 2, 10, index), v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, SALE_EVENTS).coalesce(1).write.mode("overwrite").parquet(f"{folder}/b{index}")


def _source(spark, folder):
    return spark.readStream.schema(SALE_EVENTS).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", True).parquet(folder)


def test_stream_mtd_corrects_late_sales_and_survives_restart(spark, tmp_path):
    src, root = str(tmp_path / "topic"), str(tmp_path / "live")
    for i, values in enumerate(BATCHES[:2]):
        _write_batch(spark, src, i, values)
    sale_stream.maintain_mtd(_source(spark, src), root, f"{root}/ck").awaitTermination()
    for i, values in enumerate(BATCHES[2:], start=2):
        _write_batch(spark, src, i, values)
    sale_stream.maintain_mtd(_source(spark, src), root, f"{root}/ck").awaitTermination()
    mart = {r.sale_date: r.mtd_cumulative_revenue for r in store.read_month_mart(spark, f"{root}/mart").collect()}
    assert mart == {dt.date(2026, 1, 5): Decimal(25), dt.date(2026, 1, 20): Decimal(125),
                    dt.date(2026, 2, 1): Decimal(40)}
    assert spark.read.parquet(f"{root}/quarantine").count() == 4
    sale_stream.maintain_mtd(_source(spark, src), root, f"{root}/ck").awaitTermination()
    again = store.read_month_mart(spark, f"{root}/mart")
    assert again.count() == 3


def test_invalid_message_stops_a_strict_stream(spark, tmp_path):
    src = str(tmp_path / "topic")
    _write_batch(spark, src, 0, BATCHES[3])
    staged, _ = sale_stream.stage_sale_events(spark.read.parquet(f"{src}/b0"), quarantine=False)
    with pytest.raises(Exception, match="invalid sale event"):
        staged.collect()


def test_append_is_exactly_once_across_restarts(spark, tmp_path, data_dir):
    events = read_table(spark, f"{data_dir}/sf0.001", "sale_events")
    src, root = str(tmp_path / "topic"), str(tmp_path / "landing")
    parts = events.randomSplit([1.0, 1.0, 1.0], seed=7)
    parts[0].write.parquet(f"{src}/p0")
    sale_stream.append_sale_events(_source(spark, src), f"{root}/t", f"{root}/q", f"{root}/ck")
    parts[1].write.parquet(f"{src}/p1")
    parts[2].write.parquet(f"{src}/p2")
    sale_stream.append_sale_events(_source(spark, src), f"{root}/t", f"{root}/q", f"{root}/ck")
    sale_stream.append_sale_events(_source(spark, src), f"{root}/t", f"{root}/q", f"{root}/ck")
    landed = spark.read.parquet(f"{root}/t")
    staged, bad = sale_stream.stage_sale_events(events, quarantine=True)
    assert sorted_rows(landed.select(*staged.columns)) == sorted_rows(staged)
    assert spark.read.parquet(f"{root}/q").count() == bad.count()
    assert landed.count() + bad.count() == events.count()


def test_published_messages_decode_to_their_rows(spark, data_dir):
    raw = read_table(spark, f"{data_dir}/odd", "course_sales")
    from coursepulse.functions.events import encode_sales
    decoded = encode_sales(raw).select(F.from_json(
        F.col("value").cast("string"),
        "order_id string, course_id string, price decimal(18,2), payment_status string, sale_date date").alias("j"))
    cols = ["order_id", "course_id", "price", "payment_status", "sale_date"]
    assert sorted_rows(decoded.select("j.*")) == sorted_rows(raw.select(*cols))
    nulls = encode_sales(raw.filter(F.col("price").isNull())).first().value.decode()
    assert '"price":null' in nulls


def test_live_activity_counts_do_not_depend_on_batching(spark, tmp_path, data_dir):
    logs = read_table(spark, f"{data_dir}/sf0.001", "activity_logs")
    src = str(tmp_path / "logs")
    logs.repartition(4).write.parquet(src)
    root = str(tmp_path / "live")
    live.complete_to_table(live.live_peak_hours(stream_files(spark, src, "activity_logs", 1)),
                            f"{root}/hours", f"{root}/ck1").awaitTermination()
    assert sorted_rows(spark.read.parquet(f"{root}/hours")) == sorted_rows(live.live_peak_hours(logs))
    live.hourly_timeline(stream_files(spark, src, "activity_logs", 1), root, f"{root}/ck2").awaitTermination()
    timeline = live.read_timeline(spark, root)
    exact = logs.groupBy(F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("actions"), F.count_distinct("user_id").alias("unique_users"))
    assert sorted_rows(timeline.select("window_start", "actions", "unique_users")) == sorted_rows(exact)


def test_stream_and_batch_reconcile_on_the_same_rows(spark):
    mart = spark.createDataFrame([(dt.date(2026, 1, 1), "A", Decimal(10))],
                                 "sale_date date, course_id string, daily_revenue decimal(38,9)")
    live_rows = spark.createDataFrame([(dt.date(2026, 1, 1), "A", Decimal(10)),
                                       (dt.date(2026, 1, 2), "A", None)],
                                      "sale_date date, course_id string, revenue decimal(38,9)")
    got = {r.sale_date: (r.difference, r.matched) for r in sale_stream.reconcile(mart, live_rows).collect()}
    assert got == {dt.date(2026, 1, 1): (Decimal(0), True), dt.date(2026, 1, 2): (Decimal(0), True)}


def test_live_approx_users_stay_within_five_percent(spark, tmp_path, data_dir):
    logs = read_table(spark, f"{data_dir}/sf0.01", "activity_logs")
    src, root = str(tmp_path / "logs"), str(tmp_path / "live")
    logs.repartition(3).write.parquet(src)
    live.complete_to_table(live.live_approx_hourly_users(stream_files(spark, src, "activity_logs", 1)),
                            f"{root}/hours", f"{root}/ck").awaitTermination()
    got = spark.read.parquet(f"{root}/hours")
    exact = logs.groupBy(F.hour("event_time").alias("activity_hour")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u"))
    joined = got.join(exact, "activity_hour")
    assert joined.filter(F.col("total_actions") != F.col("n")).count() == 0
    assert joined.select(F.max(F.abs(F.col("approx_users") - F.col("u")) / F.col("u"))).first()[0] < 0.05


def test_stream_table_reads_tables_stored_as_folders(spark, tmp_path, data_dir):
    from coursepulse.streaming.sources import stream_table
    events = read_table(spark, f"{data_dir}/sf0.001", "sale_events")
    tables = tmp_path / "tables"
    events.repartition(3).write.parquet(str(tables / "sale_events.parquet"))
    root = str(tmp_path / "out")
    q = sale_stream.append_stream(stream_table(spark, str(tables), "sale_events"), f"{root}/t", f"{root}/ck")
    q.awaitTermination()
    assert sorted_rows(spark.read.parquet(f"{root}/t")) == sorted_rows(events)


def test_strict_stream_stops_on_the_first_bad_message(spark, data_dir):
    with pytest.raises(Exception):
        sale_stream.stream_stage_sales(spark, f"{data_dir}/odd", quarantine=False)


def test_live_counts_resume_after_a_restart_without_double_counting(spark, tmp_path, data_dir):
    logs = read_table(spark, f"{data_dir}/sf0.001", "activity_logs")
    src, root = str(tmp_path / "logs"), str(tmp_path / "live")
    first, second = logs.randomSplit([1.0, 1.0], seed=3)
    first.write.parquet(f"{src}/a")
    source = spark.readStream.schema(logs.schema).option("recursiveFileLookup", True)
    live.complete_to_table(live.live_peak_hours(source.parquet(src)), f"{root}/hours",
                           f"{root}/ck").awaitTermination()
    second.write.parquet(f"{src}/b")
    live.complete_to_table(live.live_peak_hours(source.parquet(src)), f"{root}/hours",
                           f"{root}/ck").awaitTermination()
    live.complete_to_table(live.live_peak_hours(source.parquet(src)), f"{root}/hours",
                           f"{root}/ck").awaitTermination()
    assert sorted_rows(spark.read.parquet(f"{root}/hours")) == sorted_rows(live.live_peak_hours(logs))


def test_streamed_sales_publish_one_message_per_row(spark, tmp_path, data_dir):
    from coursepulse.functions.events import encode_sales
    from coursepulse.schemas import COURSE_SALES
    raw = read_table(spark, f"{data_dir}/odd", "course_sales")
    src, out = str(tmp_path / "sales"), str(tmp_path / "topic")
    raw.repartition(3).write.parquet(src)
    stream = spark.readStream.schema(COURSE_SALES).option("maxFilesPerTrigger", 1).parquet(src)
    sale_stream.publish_stream(stream, f"{out}_ck", path=out).awaitTermination()
    published = spark.read.parquet(out)
    assert sorted_rows(published) == sorted_rows(encode_sales(raw))


def test_quarantine_health_counts_every_set_aside_message(spark, data_dir):
    events = read_table(spark, f"{data_dir}/odd", "sale_events")
    _, bad = sale_stream.stage_sale_events(events, quarantine=True)
    health = sale_stream.quarantine_health(events, bad)
    assert health.agg(F.sum("messages")).first()[0] == bad.count()
    assert health.filter((F.col("share_of_day") <= 0) | (F.col("share_of_day") > 1)).count() == 0


def test_a_stop_between_the_two_tables_loses_and_repeats_nothing(spark, tmp_path):
    src, root = str(tmp_path / "topic"), tmp_path / "landing"
    for i, values in enumerate(BATCHES):
        _write_batch(spark, src, i, values)
    root.mkdir()
    (root / "q").write_text("a file where the second table belongs")
    land = lambda: sale_stream.append_sale_events(_source(spark, src), f"{root}/t", f"{root}/q", f"{root}/ck")
    with pytest.raises(Exception):
        land()
    assert spark.read.parquet(f"{root}/t").count() == 1
    (root / "q").unlink()
    land()
    landed = spark.read.parquet(f"{root}/t")
    assert sorted(r.order_id for r in landed.collect()) == ["e1", "e2", "e3"]
    assert spark.read.parquet(f"{root}/q").count() == 4


def test_unified_orders_follow_the_nightly_line_where_both_know_them(spark, tmp_path):
    raw = frame(spark, COURSE_SALES, """
e1,u1,A,100,CANCELLED,2026-01-20,,2026-01-21 03:00:00
n1,u1,A,7,COMPLETED,2026-01-21,,2026-01-22 03:00:00
n1,u1,A,7,COMPLETED,2026-01-21,,2026-01-22 03:00:00
n2,u1,,,COMPLETED,2026-01-21,,2026-01-22 03:00:00
n3,u1,A,9,COMPLETED,2026-01-21,,2026-01-22 03:00:00
n3,u1,A,9,REFUNDED,2026-01-21,,2026-01-23 03:00:00
,u1,A,50,COMPLETED,2026-01-21,,2026-01-22 03:00:00
""")
    src = str(tmp_path / "topic")
    for i, values in enumerate([*BATCHES, BATCHES[1]]):
        _write_batch(spark, src, i, values)
    sale_stream.append_sale_events(_source(spark, src), f"{tmp_path}/t", f"{tmp_path}/q", f"{tmp_path}/ck")
    events = sale_stream.read_landed(spark, f"{tmp_path}/t", STAGED_EVENTS)
    mart = unified_sales.build_unified_mart(spark, raw, events, f"{tmp_path}/mart")
    assert sorted_rows(mart.select("sale_date", "course_id", "daily_sales_count", "daily_revenue", "mtd_cumulative_revenue")) == sorted_rows([
        (dt.date(2026, 1, 5), "A", 1, Decimal(25), Decimal(25)), (dt.date(2026, 1, 21), "A", 1, Decimal(7), Decimal(32)),
        (dt.date(2026, 1, 21), None, 1, None, None), (dt.date(2026, 2, 1), "A", 1, Decimal(40), Decimal(40))])
    assert (tmp_path / "mart" / "sale_year=2026" / "sale_month=1" / "sale_date=2026-01-21").is_dir()


def test_late_actions_change_only_their_hour(spark, tmp_path):
    src, root = str(tmp_path / "logs"), str(tmp_path / "live")
    batches = ["1,u1,login,2026-01-31 23:10:00\n2,u1,login,2026-01-31 23:20:00\n3,,login,2026-02-01 00:00:00",
               "4,u2,login,2026-01-31 23:59:59\n5,u1,login,2026-02-01 05:00:00"]
    for i, rows in enumerate(batches):
        frame(spark, ACTIVITY_LOGS, rows).coalesce(1).write.parquet(f"{src}/b{i}")
        logs = spark.readStream.schema(ACTIVITY_LOGS).option("recursiveFileLookup", True).parquet(src)
        live.hourly_timeline(logs, root, f"{root}/ck").awaitTermination()
    assert sorted_rows(live.read_timeline(spark, root).drop("window_end")) == sorted_rows([
        (dt.datetime(2026, 1, 31, 23), 3, 2), (dt.datetime(2026, 2, 1), 1, 0), (dt.datetime(2026, 2, 1, 5), 1, 1)])
    assert spark.read.parquet(f"{root}/timeline/batch_id=1").count() == 2
