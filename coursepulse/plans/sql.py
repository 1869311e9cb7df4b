"""SQL shared by the statements that state each named query's result.

The statements run on DuckDB over views named like the raw tables; each named
query keeps its complete statement as a constant beside its code.
"""

# The daily MTD mart from raw sales, as a CTE named ``mart``.
MART_CTE = """
kept AS (SELECT * FROM course_sales WHERE payment_status = 'COMPLETED'),
daily AS (
    SELECT sale_date, course_id,
           count(order_id) AS daily_sales_count,
           CAST(sum(price) AS DECIMAL(38,9)) AS daily_revenue
    FROM kept GROUP BY sale_date, course_id),
mart AS (
    SELECT sale_date,
           CAST(year(sale_date) AS INTEGER) AS sale_year,
           CAST(month(sale_date) AS INTEGER) AS sale_month,
           course_id,
           CAST(daily_sales_count AS BIGINT) AS daily_sales_count,
           daily_revenue,
           CAST(sum(daily_revenue) OVER (PARTITION BY course_id, year(sale_date), month(sale_date)
                ORDER BY sale_date) AS DECIMAL(38,9)) AS mtd_cumulative_revenue,
           CAST(sum(daily_sales_count) OVER (PARTITION BY course_id, year(sale_date), month(sale_date)
                ORDER BY sale_date) AS BIGINT) AS mtd_cumulative_sales_count
    FROM daily)
"""

MART_COLUMNS = ("sale_date, sale_year, sale_month, course_id, daily_sales_count, daily_revenue, "
                "mtd_cumulative_revenue, mtd_cumulative_sales_count")


def with_mart(select: str) -> str:
    """A statement whose ``WITH`` clause defines the mart, followed by ``select``."""
    return f"WITH {MART_CTE.strip()}\n{select.strip()}"
