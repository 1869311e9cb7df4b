"""Named sales reports over raw course payments.

Each function takes ``(spark, tables_dir)`` plus optional parameters and returns
a lazy DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL
over views named like the raw tables; the tests compare the two.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators import dedup, forecast, quality, ranking, recommendations, sales
from coursepulse.operators.staging import completed, stage_sales
from coursepulse.plans.sql import MART_COLUMNS, with_mart
from coursepulse.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "course_sales")


def mart_of(spark: SparkSession, tables_dir: str, first_day=None, last_day=None) -> DataFrame:
    """The daily MTD mart computed from the raw sales table.

    With ``first_day``, only sales of its month and later ones are read, so that MTD values from
    that day on are complete; with ``last_day``, none after it.
    """
    raw = _raw(spark, tables_dir)
    if first_day is not None:
        raw = raw.filter(F.col("sale_date") >= F.trunc(F.lit(first_day).cast("date"), "month"))
    if last_day is not None:
        raw = raw.filter(F.col("sale_date") <= F.lit(last_day).cast("date"))
    return sales.mtd_mart(raw)


def stage_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sales, every raw row kept, with sale year and month; staging test failures are logged."""
    raw = _raw(spark, tables_dir)
    quality.report_failures(quality.sales_data_tests(raw), "course_sales staging tests")
    return stage_sales(raw)


STAGE_SALES_SQL = """
SELECT order_id, user_id, course_id, CAST(price AS DECIMAL(38,9)) AS price, payment_status, sale_date,
       CAST(year(sale_date) AS INTEGER) AS sale_year, CAST(month(sale_date) AS INTEGER) AS sale_month
FROM course_sales
"""

MTD_MART_SQL = with_mart(f"SELECT {MART_COLUMNS} FROM mart")


def sales_trend_report(spark: SparkSession, tables_dir: str, start="2026-01-01",
                       as_of=None) -> DataFrame:
    """Daily and MTD revenue per course from ``start`` through ``as_of`` (default today)."""
    return sales.sales_trend(mart_of(spark, tables_dir, start, as_of), start, as_of).orderBy(
        *sales.course_date_order())


SALES_TREND_REPORT_SQL = with_mart("""
SELECT sale_date, course_id, daily_revenue, mtd_cumulative_revenue FROM mart
WHERE sale_date BETWEEN DATE '2026-01-01' AND current_date
ORDER BY course_id NULLS FIRST, sale_date
""")


def running_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time running revenue and sales per course, never restarting."""
    return sales.running_totals(mart_of(spark, tables_dir))


RUNNING_TOTALS_SQL = with_mart("""
SELECT sale_date, course_id, daily_sales_count, daily_revenue,
       CAST(sum(daily_revenue) OVER w AS DECIMAL(38,9)) AS running_revenue,
       CAST(sum(daily_sales_count) OVER w AS BIGINT) AS running_sales_count
FROM mart WHERE sale_date IS NOT NULL
WINDOW w AS (PARTITION BY course_id ORDER BY sale_date)
""")


def ytd_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date revenue and sales per course, restarting each 1 January."""
    return sales.ytd_revenue(mart_of(spark, tables_dir))


YTD_REVENUE_SQL = with_mart("""
SELECT sale_date, sale_year, course_id, daily_revenue,
       CAST(sum(daily_revenue) OVER w AS DECIMAL(38,9)) AS ytd_revenue,
       CAST(sum(daily_sales_count) OVER w AS BIGINT) AS ytd_sales_count
FROM mart WHERE sale_date IS NOT NULL
WINDOW w AS (PARTITION BY course_id, sale_year ORDER BY sale_date)
""")


def revenue_to_date_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue beside month-, year- and all-time running revenue per course."""
    return sales.revenue_to_date(mart_of(spark, tables_dir))


REVENUE_TO_DATE_SQL = with_mart("""
SELECT sale_date, course_id, daily_revenue, mtd_cumulative_revenue AS mtd_revenue,
       CAST(sum(daily_revenue) OVER (PARTITION BY course_id, sale_year ORDER BY sale_date)
            AS DECIMAL(38,9)) AS ytd_revenue,
       CAST(sum(daily_revenue) OVER (PARTITION BY course_id ORDER BY sale_date)
            AS DECIMAL(38,9)) AS running_revenue
FROM mart WHERE sale_date IS NOT NULL
""")


def revenue_by_course_report(spark: SparkSession, tables_dir: str, start="2026-01-01",
                             end="2026-06-30") -> DataFrame:
    """Revenue, sales and days with sales per course over a date range (the chart's data)."""
    return sales.revenue_by_course(mart_of(spark, tables_dir, start, end), start, end)


REVENUE_BY_COURSE_SQL = with_mart("""
SELECT course_id, CAST(sum(daily_revenue) AS DECIMAL(38,9)) AS revenue,
       CAST(sum(daily_sales_count) AS BIGINT) AS sales_count, count(*) AS days_with_sales
FROM mart WHERE sale_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
GROUP BY course_id
""")


def revenue_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each course's completed revenue and its percentage of the total."""
    return sales.revenue_share(completed(_raw(spark, tables_dir)))


REVENUE_SHARE_SQL = """
WITH per AS (SELECT course_id, CAST(sum(price) AS DECIMAL(38,9)) AS revenue
             FROM course_sales WHERE payment_status = 'COMPLETED' GROUP BY course_id),
tot AS (SELECT sum(revenue) AS t FROM per)
SELECT course_id, revenue,
       CASE WHEN t <> 0 THEN CAST(revenue AS DOUBLE) * 100.0 / CAST(t AS DOUBLE) END AS share_pct
FROM per, tot
"""


def course_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time popularity: totals and mean daily revenue per course, best first."""
    return sales.course_summary(mart_of(spark, tables_dir)).orderBy(*sales.popularity_order())


POPULARITY_SQL = with_mart("""
SELECT course_id, CAST(sum(daily_revenue) AS DECIMAL(38,9)) AS total_revenue,
       CAST(sum(daily_sales_count) AS BIGINT) AS total_sales_count,
       CASE WHEN count(daily_revenue) > 0
            THEN CAST(sum(daily_revenue) AS DOUBLE) / count(daily_revenue) END AS avg_daily_revenue
FROM mart GROUP BY course_id
""")


def best_and_worst_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courses with the highest and the lowest total completed revenue, ties kept."""
    summary = sales.course_summary(mart_of(spark, tables_dir)).filter(F.col("course_id").isNotNull())
    return ranking.extremes(summary, "total_revenue", ("best", "worst"),
                            ["course_id", "total_revenue"])


BEST_AND_WORST_COURSES_SQL = with_mart("""
, tot AS (SELECT course_id, CAST(sum(daily_revenue) AS DECIMAL(38,9)) AS total_revenue
          FROM mart WHERE course_id IS NOT NULL GROUP BY course_id),
c AS (SELECT * FROM tot WHERE total_revenue IS NOT NULL)
SELECT 'best' AS extreme, course_id, total_revenue FROM c
WHERE total_revenue = (SELECT max(total_revenue) FROM c)
UNION ALL
SELECT 'worst', course_id, total_revenue FROM c WHERE total_revenue = (SELECT min(total_revenue) FROM c)
""")


def monthly_course_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue, sales and days with sales per course and calendar month."""
    return sales.monthly_course_revenue(mart_of(spark, tables_dir))


_MONTHLY = """
monthly AS (SELECT sale_year, sale_month, course_id,
                   CAST(sum(daily_revenue) AS DECIMAL(38,9)) AS revenue,
                   CAST(sum(daily_sales_count) AS BIGINT) AS sales_count,
                   count(*) AS days_with_sales
            FROM mart WHERE sale_date IS NOT NULL GROUP BY sale_year, sale_month, course_id)
"""

MONTHLY_COURSE_REVENUE_SQL = with_mart(
    f", {_MONTHLY.strip()}\nSELECT * FROM monthly")


def monthly_revenue_growth_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per course beside the previous month's, with the percentage change."""
    return sales.monthly_revenue_growth(sales.monthly_course_revenue(mart_of(spark, tables_dir)))


MONTHLY_REVENUE_GROWTH_SQL = with_mart(f""", {_MONTHLY.strip()}
SELECT m.sale_year, m.sale_month, m.course_id, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(m.revenue - p.revenue AS DOUBLE) * 100.0
            / CAST(p.revenue AS DOUBLE) END AS growth_pct
FROM monthly m LEFT JOIN monthly p
  ON m.course_id IS NOT DISTINCT FROM p.course_id
 AND m.sale_year * 12 + m.sale_month - 1 = p.sale_year * 12 + p.sale_month
""")


def monthly_top_courses(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The top-earning courses of each calendar month (three by default), ties at the cut kept."""
    monthly = sales.monthly_course_revenue(mart_of(spark, tables_dir))
    return sales.top_courses_per_month(monthly, n)


MONTHLY_TOP_COURSES_SQL = with_mart(f""", {_MONTHLY.strip()},
ranked AS (SELECT sale_year, sale_month, course_id, revenue,
                  CAST(rank() OVER (PARTITION BY sale_year, sale_month ORDER BY revenue DESC)
                       AS INTEGER) AS revenue_rank
           FROM monthly WHERE revenue IS NOT NULL)
SELECT * FROM ranked WHERE revenue_rank <= 3
""")


def month_popularity_rank(spark: SparkSession, tables_dir: str, year: int | None = None,
                          month: int | None = None) -> DataFrame:
    """Popularity of one calendar month (default: the current month) with a revenue rank."""
    if year is None or month is None:
        year, month = sales.default_month()
    first_day = dt.date(year, month, 1)
    last_day = first_day.replace(day=calendar.monthrange(year, month)[1])
    month_mart = mart_of(spark, tables_dir, first_day, last_day)
    ranked = ranking.rank_desc(sales.course_summary(month_mart), "total_revenue", "popularity_rank")
    return ranked.orderBy("popularity_rank", F.col("course_id").asc_nulls_first())


def month_popularity_rank_sql(year: int, month: int) -> str:
    return with_mart(f"""
, tot AS (SELECT course_id, CAST(sum(daily_revenue) AS DECIMAL(38,9)) AS total_revenue,
                 CAST(sum(daily_sales_count) AS BIGINT) AS total_sales_count,
                 CASE WHEN count(daily_revenue) > 0
                      THEN CAST(sum(daily_revenue) AS DOUBLE) / count(daily_revenue) END AS avg_daily_revenue
          FROM mart WHERE sale_year = {year} AND sale_month = {month} GROUP BY course_id)
SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS popularity_rank
FROM tot
""")


def dense_daily_sales(spark: SparkSession, tables_dir: str, start="2025-01-01",
                      end="2026-06-30") -> DataFrame:
    """Every course for every day of a range, zeros where nothing was sold."""
    return sales.dense_daily_sales(mart_of(spark, tables_dir), start, end)


_GRID = """
grid AS (SELECT c.course_id, CAST(d.sale_date AS DATE) AS sale_date
         FROM (SELECT DISTINCT course_id FROM mart WHERE course_id IS NOT NULL) c,
              (SELECT unnest(generate_series(DATE '{first}', DATE '{end}', INTERVAL 1 DAY)) AS sale_date) d),
dense AS (SELECT g.sale_date, CAST(year(g.sale_date) AS INTEGER) AS sale_year,
                 CAST(month(g.sale_date) AS INTEGER) AS sale_month, g.course_id,
                 CAST(coalesce(m.daily_sales_count, 0) AS BIGINT) AS daily_sales_count,
                 CAST(coalesce(m.daily_revenue, 0) AS DECIMAL(38,9)) AS daily_revenue
          FROM grid g LEFT JOIN mart m ON m.sale_date = g.sale_date AND m.course_id = g.course_id)
"""

DENSE_DAILY_SALES_SQL = with_mart(", " + _GRID.format(first="2025-01-01", end="2026-06-30").strip()
                                  + "\nSELECT * FROM dense")


def dense_mtd_mart(spark: SparkSession, tables_dir: str, start="2025-01-01",
                   end="2026-06-30") -> DataFrame:
    """The MTD mart over the dense course-by-day grid, flat on days without sales."""
    return sales.dense_mtd_mart(mart_of(spark, tables_dir), start, end)


DENSE_MTD_MART_SQL = with_mart(", " + _GRID.format(first="2025-01-01", end="2026-06-30").strip() + """
SELECT sale_date, sale_year, sale_month, course_id, daily_sales_count, daily_revenue,
       CAST(sum(daily_revenue) OVER w AS DECIMAL(38,9)) AS mtd_cumulative_revenue,
       CAST(sum(daily_sales_count) OVER w AS BIGINT) AS mtd_cumulative_sales_count
FROM dense WHERE sale_date >= DATE '2025-01-01'
WINDOW w AS (PARTITION BY course_id, sale_year, sale_month ORDER BY sale_date)
""")


def status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and amounts per month, course and payment status.

    Shows what the completed-only filter of the marts leaves out.
    """
    return sales.status_breakdown(_raw(spark, tables_dir))


STATUS_BREAKDOWN_SQL = """
SELECT CAST(year(sale_date) AS INTEGER) AS sale_year, CAST(month(sale_date) AS INTEGER) AS sale_month,
       course_id, payment_status, count(*) AS row_count, CAST(sum(price) AS DECIMAL(38,9)) AS amount
FROM course_sales GROUP BY ALL
"""


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale month, rows loaded after the next night's batch and the longest delay."""
    return sales.late_arrivals(_raw(spark, tables_dir))


LATE_ARRIVALS_SQL = """
SELECT CAST(year(sale_date) AS INTEGER) AS sale_year, CAST(month(sale_date) AS INTEGER) AS sale_month,
       count(*) AS total_rows,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - sale_date > 1) AS late_rows,
       CAST(max(CAST(loaded_at AS DATE) - sale_date) AS INTEGER) AS max_delay_days,
       CAST(count(*) FILTER (WHERE CAST(loaded_at AS DATE) - sale_date > 1) AS DOUBLE) / count(*) AS late_share
FROM course_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2
"""


def orphan_course_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course ids in raw sales that match no catalog course, with counts and amounts."""
    catalog = read_table(spark, tables_dir, "course_catalog")
    return sales.orphan_course_ids(_raw(spark, tables_dir), catalog)


ORPHAN_COURSE_IDS_SQL = """
SELECT course_id, count(*) AS row_count,
       count(*) FILTER (WHERE payment_status = 'COMPLETED') AS completed_rows,
       CAST(sum(price) AS DECIMAL(38,9)) AS amount
FROM course_sales s
WHERE course_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM course_catalog c WHERE c.course_id = s.course_id)
GROUP BY course_id
"""


def latest_order_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's current state: its most recently loaded raw row."""
    return dedup.latest_order_state(_raw(spark, tables_dir))


LATEST_ORDER_STATE_SQL = """
SELECT order_id, user_id, course_id, price, payment_status, sale_date, created_at, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC,
      payment_status ASC NULLS LAST, course_id ASC NULLS LAST, price ASC NULLS LAST,
      user_id ASC NULLS LAST, sale_date ASC NULLS LAST, created_at ASC NULLS LAST) AS rn
  FROM course_sales WHERE order_id IS NOT NULL) t
WHERE rn = 1
"""


def category_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue, sales and courses per catalog category and calendar month."""
    monthly = sales.monthly_course_revenue(mart_of(spark, tables_dir))
    return sales.category_monthly_revenue(monthly, read_table(spark, tables_dir, "course_catalog"))


CATEGORY_MONTHLY_REVENUE_SQL = with_mart(f""", {_MONTHLY.strip()}
SELECT m.sale_year, m.sale_month, c.category, CAST(sum(m.revenue) AS DECIMAL(38,9)) AS revenue,
       CAST(sum(m.sales_count) AS BIGINT) AS sales_count, count(*) AS courses
FROM monthly m LEFT JOIN course_catalog c ON c.course_id = m.course_id
GROUP BY 1, 2, 3
""")


def launch_performance(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Each catalog course's completed revenue and sales in its first 30 days, and days to first sale."""
    catalog = read_table(spark, tables_dir, "course_catalog")
    return sales.launch_performance(mart_of(spark, tables_dir), catalog, days)


LAUNCH_PERFORMANCE_SQL = with_mart("""
, s AS (SELECT m.course_id, m.sale_date, m.daily_revenue, m.daily_sales_count, c.launched_on
        FROM mart m JOIN course_catalog c ON c.course_id = m.course_id
        WHERE m.sale_date IS NOT NULL AND m.sale_date >= c.launched_on),
p AS (SELECT course_id,
             sum(daily_revenue) FILTER (WHERE sale_date <= launched_on + INTERVAL 29 DAY) AS r,
             sum(daily_sales_count) FILTER (WHERE sale_date <= launched_on + INTERVAL 29 DAY) AS n,
             min(sale_date) AS first_sale
      FROM s GROUP BY course_id)
SELECT c.course_id, c.launched_on, CAST(coalesce(p.r, 0) AS DECIMAL(38,9)) AS window_revenue,
       CAST(coalesce(p.n, 0) AS BIGINT) AS window_sales,
       CAST(p.first_sale - c.launched_on AS INTEGER) AS days_to_first_sale
FROM course_catalog c LEFT JOIN p ON p.course_id = c.course_id
""")


def month_end_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each course's revenue expected at mid-month for the whole month, beside the actual one, for all past months."""
    sold = completed(_raw(spark, tables_dir))
    return forecast.month_end_forecast(sales.daily_sales(sold))


def course_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to three catalog courses for each buyer, from what buyers of the same courses bought."""
    catalog = read_table(spark, tables_dir, "course_catalog").select("course_id").distinct()
    bought = completed(dedup.latest_order_state(_raw(spark, tables_dir))).join(catalog, "course_id", "left_semi")
    return recommendations.recommend_courses(bought)


COURSE_RECOMMENDATIONS_SQL = f"""
WITH latest AS ({LATEST_ORDER_STATE_SQL.strip()}),
p AS (SELECT DISTINCT user_id, course_id FROM latest WHERE payment_status = 'COMPLETED' AND user_id IS NOT NULL
      AND course_id IN (SELECT course_id FROM course_catalog)),
n AS (SELECT course_id, count(*) AS n FROM p GROUP BY 1),
pairs AS (SELECT a.course_id AS a, b.course_id AS b, count(*) AS both_n
          FROM p a JOIN p b ON a.user_id = b.user_id AND a.course_id <> b.course_id GROUP BY 1, 2),
overlap AS (SELECT a, b, (2000000 * both_n + x.n + y.n - both_n) // (2 * (x.n + y.n - both_n)) AS v
            FROM pairs JOIN n x ON x.course_id = a JOIN n y ON y.course_id = b),
scores AS (SELECT p.user_id, b AS course_id, sum(v) AS s FROM p JOIN overlap ON a = p.course_id
           WHERE NOT EXISTS (SELECT 1 FROM p o WHERE o.user_id = p.user_id AND o.course_id = b) GROUP BY 1, 2 HAVING sum(v) > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY s DESC, course_id) AS r FROM scores)
SELECT user_id, CAST(r AS INTEGER) AS recommendation_rank, course_id,
       CAST(CAST(s AS DECIMAL(38,6)) * 0.000001 AS DECIMAL(38,6)) AS score
FROM ranked WHERE r <= 3
"""
