"""Sales marts on small hand-made sales rows (made up for these tests)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from made_up_rows import DIRTY, frame, sorted_rows
from coursepulse.operators import sales
from coursepulse.operators.staging import completed, stage_sales
from coursepulse.schemas import COURSE_SALES

# Month and year resets, January in two years, two orders on one day, excluded
# statuses, a course without completed sales and a tie in total revenue.
CLEAN = """
o01,u1,A,100,COMPLETED,2025-12-31,,2026-01-01 03:00:00
o02,u2,A,100,COMPLETED,2026-01-01,,2026-01-02 03:00:00
o03,u3,A,150,COMPLETED,2026-01-01,,2026-01-02 03:00:00
o04,u1,A,900,CANCELLED,2026-01-02,,2026-01-03 03:00:00
o05,u2,A,50,COMPLETED,2026-01-31,,2026-02-01 03:00:00
o06,u3,A,200,COMPLETED,2026-02-01,,2026-02-02 03:00:00
o07,u4,A,30,COMPLETED,2027-01-05,,2027-01-06 03:00:00
o08,u1,B,300,COMPLETED,2026-01-01,,2026-01-02 03:00:00
o09,u2,B,300,COMPLETED,2026-01-15,,2026-01-16 03:00:00
o10,u3,B,700,completed,2026-01-16,,2026-01-17 03:00:00
o11,u5,B,30,COMPLETED,2026-02-01,,2026-02-02 03:00:00
o12,u4,C,400,PENDING,2026-01-10,,2026-01-11 03:00:00
"""



def D(s):
    return dt.date.fromisoformat(s)


def test_mtd_resets_each_month_and_year(spark):
    mart = sales.mtd_mart(frame(spark, COURSE_SALES, CLEAN))
    got = sorted_rows(mart.select("sale_date", "course_id", "daily_sales_count", "daily_revenue",
                                  "mtd_cumulative_revenue", "mtd_cumulative_sales_count"))
    expected = [
        (D("2025-12-31"), "A", 1, 100, 100, 1), (D("2026-01-01"), "A", 2, 250, 250, 2),
        (D("2026-01-31"), "A", 1, 50, 300, 3), (D("2026-02-01"), "A", 1, 200, 200, 1),
        (D("2027-01-05"), "A", 1, 30, 30, 1), (D("2026-01-01"), "B", 1, 300, 300, 1),
        (D("2026-01-15"), "B", 1, 300, 600, 2), (D("2026-02-01"), "B", 1, 30, 30, 1),
    ]
    assert got == sorted_rows([(d, c, n, Decimal(r), Decimal(m), k) for d, c, n, r, m, k in expected])
    assert mart.schema["daily_revenue"].dataType.simpleString() == "decimal(38,9)"


def test_year_to_date_and_running_totals(spark):
    mart = sales.mtd_mart(frame(spark, COURSE_SALES, CLEAN))
    rtd = {(r.sale_date, r.course_id): (r.ytd_revenue, r.running_revenue)
           for r in sales.revenue_to_date(mart).collect()}
    assert rtd[(D("2026-02-01"), "A")] == (Decimal(500), Decimal(600))
    assert rtd[(D("2027-01-05"), "A")] == (Decimal(30), Decimal(630))
    assert rtd[(D("2026-02-01"), "B")] == (Decimal(630), Decimal(630))
    ytd = {(r.sale_date, r.course_id): r.ytd_sales_count for r in sales.ytd_revenue(mart).collect()}
    assert ytd[(D("2026-02-01"), "A")] == 4


def test_popularity_mean_over_days_with_sales(spark):
    mart = sales.mtd_mart(frame(spark, COURSE_SALES, CLEAN))
    got = [tuple(r) for r in sales.course_summary(mart).orderBy(*sales.popularity_order()).collect()]
    assert got == [("A", Decimal(630), 6, 126.0), ("B", Decimal(630), 3, 210.0)]


def test_dirty_rows_follow_sql_grouping(spark):
    mart = sales.mtd_mart(frame(spark, COURSE_SALES, DIRTY))
    got = sorted_rows(mart.select("sale_date", "course_id", "daily_sales_count", "daily_revenue",
                                  "mtd_cumulative_revenue", "mtd_cumulative_sales_count"))
    assert got == sorted_rows([
        (D("2026-01-01"), None, 1, Decimal(7), Decimal(7), 1),
        (D("2026-01-01"), "A", 2, Decimal(30), Decimal(30), 2),
        (D("2026-01-02"), "A", 1, None, Decimal(30), 3),
    ])


def test_staging_keeps_every_row_and_fails_on_bad_values(spark):
    raw = frame(spark, COURSE_SALES, CLEAN)
    staged = stage_sales(raw)
    assert staged.count() == raw.count()
    assert staged.columns == ["order_id", "user_id", "course_id", "price", "payment_status",
                              "sale_date", "sale_year", "sale_month"]
    text = raw.select(*[F.col(c).cast("string") for c in raw.columns])
    bad = text.withColumn("price", F.when(F.col("order_id") == "o03", "12x").otherwise(F.col("price")))
    try:
        stage_sales(bad).collect()
        raise AssertionError("a bad price must stop staging")
    except Exception as err:  # the Spark error names the column
        assert "price" in str(err)


def test_completed_is_exact(spark):
    kept = completed(frame(spark, COURSE_SALES, CLEAN))
    assert {r.order_id for r in kept.collect()} == {"o01", "o02", "o03", "o05", "o06", "o07", "o08", "o09", "o11"}


def test_dense_grid_and_flat_mtd(spark):
    mart = sales.mtd_mart(frame(spark, COURSE_SALES, CLEAN))
    dense = sales.dense_daily_sales(mart, "2026-01-10", "2026-02-03")
    assert dense.count() == 2 * 25
    sums = dense.agg(F.sum("daily_revenue"), F.sum("daily_sales_count")).first()
    assert sums[0] == Decimal(580) and sums[1] == 4
    mtd = {(r.sale_date, r.course_id): r.mtd_cumulative_revenue
           for r in sales.dense_mtd_mart(mart, "2026-01-10", "2026-02-03").collect()}
    # Days before the start still count toward the month.
    assert mtd[(D("2026-01-10"), "A")] == Decimal(250)
    assert mtd[(D("2026-01-31"), "A")] == Decimal(300)
    assert mtd[(D("2026-01-20"), "B")] == Decimal(600)
    assert mtd[(D("2026-02-02"), "B")] == Decimal(30)
    assert mtd[(D("2026-02-03"), "A")] == Decimal(200)


def test_monthly_growth_needs_the_month_just_before(spark):
    mart = sales.mtd_mart(frame(spark, COURSE_SALES, CLEAN))
    growth = {(r.sale_year, r.sale_month, r.course_id): (r.prev_revenue, r.growth_pct)
              for r in sales.monthly_revenue_growth(sales.monthly_course_revenue(mart)).collect()}
    assert growth[(2026, 1, "A")] == (Decimal(100), 200.0)
    assert growth[(2027, 1, "A")] == (None, None)
    assert growth[(2026, 2, "B")][0] == Decimal(600)


def test_revenue_share_sums_to_100(spark):
    share = sales.revenue_share(completed(frame(spark, COURSE_SALES, CLEAN)))
    assert abs(share.agg(F.sum("share_pct")).first()[0] - 100.0) < 1e-9


def test_sales_trend_filters_after_the_mtd_sum(spark):
    mart = sales.mtd_mart(frame(spark, COURSE_SALES, CLEAN))
    rows = sales.sales_trend(mart, "2026-01-15", "2026-01-31").collect()
    got = {(r.sale_date, r.course_id): r.mtd_cumulative_revenue for r in rows}
    assert got == {(D("2026-01-31"), "A"): Decimal(300), (D("2026-01-15"), "B"): Decimal(600)}


def test_top_courses_keep_ties(spark):
    mart = sales.mtd_mart(frame(spark, COURSE_SALES, CLEAN))
    monthly = sales.monthly_course_revenue(mart)
    top1 = sales.top_courses_per_month(monthly, 1).filter("sale_year = 2026 AND sale_month = 1")
    assert {r.course_id for r in top1.collect()} == {"B"}
    top_feb = sales.top_courses_per_month(monthly, 1).filter("sale_year = 2026 AND sale_month = 2")
    assert {r.course_id for r in top_feb.collect()} == {"A"}


def test_mart_laws_on_odd_tables(spark, data_dir):
    from coursepulse.sources.tables import read_table
    raw = read_table(spark, f"{data_dir}/odd", "course_sales")
    mart = sales.mtd_mart(raw)
    monthly = sales.monthly_course_revenue(mart)
    last = mart.filter(F.col("sale_date").isNotNull()).groupBy(
        "sale_year", "sale_month", F.col("course_id").alias("lc")).agg(
        F.max_by("mtd_cumulative_revenue", "sale_date").alias("last_mtd"))
    joined = monthly.join(last, ["sale_year", "sale_month"]).filter(F.col("course_id").eqNullSafe(F.col("lc")))
    assert joined.count() == monthly.count()
    assert joined.filter(~F.col("revenue").eqNullSafe(F.col("last_mtd"))).count() == 0
    kept = completed(raw).agg(F.count("order_id"), F.sum("price")).first()
    totals = mart.agg(F.sum("daily_sales_count"), F.sum("daily_revenue")).first()
    assert totals[0] == kept[0] and totals[1] == kept[1]


def test_partials_of_any_split_rebuild_the_same_mart(spark, data_dir):
    from coursepulse.sources.tables import read_table
    raw = read_table(spark, f"{data_dir}/odd", "course_sales")
    staged = stage_sales(raw, keep=("loaded_at",)).withColumn(
        "batch", (F.xxhash64("order_id", "loaded_at") % 7).cast("int"))
    partials = sales.daily_partials(staged, "batch")
    assert sorted_rows(sales.mtd_from_partials(partials)) == sorted_rows(sales.mtd_mart(raw))


def test_growth_is_null_after_a_zero_or_null_month(spark):
    monthly = spark.createDataFrame(
        [(2026, 1, "A", Decimal(0)), (2026, 2, "A", Decimal(50)), (2026, 3, "A", None),
         (2026, 4, "A", Decimal(10)), (2025, 12, None, Decimal(4)), (2026, 1, None, Decimal(6))],
        "sale_year int, sale_month int, course_id string, revenue decimal(38,9)")
    got = {(r.sale_year, r.sale_month, r.course_id): (r.prev_revenue, r.growth_pct)
           for r in sales.monthly_revenue_growth(monthly).collect()}
    assert got[(2026, 2, "A")] == (Decimal(0), None)
    assert got[(2026, 4, "A")] == (None, None)
    assert got[(2026, 1, None)] == (Decimal(4), 50.0)


def test_late_arrivals_count_loads_after_the_next_night(spark):
    raw = frame(spark, COURSE_SALES, """
l1,u1,A,10,COMPLETED,2026-01-01,2026-01-01 10:00:00,2026-01-02 03:00:00
l2,u1,A,10,COMPLETED,2026-01-01,2026-01-01 10:00:00,2026-01-03 00:00:00
l3,u1,A,10,CANCELLED,2026-01-31,2026-01-31 10:00:00,2026-03-02 04:00:00
l4,u1,A,10,COMPLETED,,2026-01-31 10:00:00,2026-03-02 04:00:00
l5,u1,A,10,COMPLETED,2026-02-01,2026-02-01 10:00:00,2026-02-01 23:00:00
""")
    got = {(r.sale_year, r.sale_month): (r.total_rows, r.late_rows, r.max_delay_days, r.late_share)
           for r in sales.late_arrivals(raw).collect()}
    assert got == {(2026, 1): (3, 2, 30, 2 / 3), (2026, 2): (1, 0, 0, 0.0)}


def test_orphan_ids_compare_exactly(spark):
    from coursepulse.schemas import COURSE_CATALOG
    raw = frame(spark, COURSE_SALES, """
r1,u1,CRS-A,10,COMPLETED,2026-01-01,,2026-01-02 03:00:00
r2,u1,crs-a,20,COMPLETED,2026-01-01,,2026-01-02 03:00:00
r3,u1,CRS-A ,,PENDING,2026-01-01,,2026-01-02 03:00:00
r4,u1,,5,COMPLETED,2026-01-01,,2026-01-02 03:00:00
r5,u1,crs-a,1,CANCELLED,2026-01-01,,2026-01-02 03:00:00
""")
    catalog = frame(spark, COURSE_CATALOG, "CRS-A,Course A,data,10,/courses/1,2025-01-01")
    got = sorted_rows(sales.orphan_course_ids(raw, catalog))
    assert got == sorted_rows([("crs-a", 2, 1, Decimal(21)), ("CRS-A ", 1, 0, None)])


def test_shares_are_null_for_a_zero_total_or_null_revenue(spark):
    free = frame(spark, COURSE_SALES, """
f1,u1,A,0,COMPLETED,2026-01-01,,2026-01-02 03:00:00
f2,u1,B,0,COMPLETED,2026-01-01,,2026-01-02 03:00:00
f3,u1,C,,COMPLETED,2026-01-01,,2026-01-02 03:00:00
""")
    got = {r.course_id: (r.revenue, r.share_pct) for r in sales.revenue_share(completed(free)).collect()}
    assert got == {"A": (Decimal(0), None), "B": (Decimal(0), None), "C": (None, None)}
    paid = frame(spark, COURSE_SALES, """
p1,u1,A,30,COMPLETED,2026-01-01,,2026-01-02 03:00:00
p2,u1,,10,COMPLETED,2026-01-01,,2026-01-02 03:00:00
p3,u1,C,,COMPLETED,2026-01-01,,2026-01-02 03:00:00
""")
    got = {r.course_id: r.share_pct for r in sales.revenue_share(completed(paid)).collect()}
    assert got == {"A": 75.0, None: 25.0, "C": None}
