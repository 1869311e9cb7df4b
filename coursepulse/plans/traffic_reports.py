"""Named traffic and activity reports over visits and activity logs.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame; the
``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators import activity, attribution, dedup, quality, ranking, sales, sessions, traffic
from coursepulse.operators.staging import completed, stage_connections
from coursepulse.plans.sales_reports import LATEST_ORDER_STATE_SQL
from coursepulse.sources.tables import read_table


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_connections")


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "activity_logs")


def stage_connections_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed visits, one row per raw row, with the hour of the visit time."""
    return stage_connections(_visits(spark, tables_dir))


STAGE_CONNECTIONS_SQL = """
SELECT connection_id, user_id, visit_time, CAST(hour(visit_time) AS INTEGER) AS visit_hour,
       device, viewed_page FROM user_connections
"""


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per hour of day, busiest first."""
    return traffic.hourly_traffic(_visits(spark, tables_dir)).orderBy(*traffic.traffic_order())


HOURLY_TRAFFIC_SQL = """
SELECT CAST(hour(visit_time) AS INTEGER) AS visit_hour, count(*) AS total_visits
FROM user_connections GROUP BY 1 ORDER BY total_visits DESC, visit_hour
"""


def peak_time_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and distinct users per hour of day, busiest first."""
    return traffic.hourly_audience(_visits(spark, tables_dir)).orderBy(*traffic.peak_order())


PEAK_TIME_REPORT_SQL = """
SELECT CAST(hour(visit_time) AS INTEGER) AS connection_hour, count(connection_id) AS total_views,
       count(DISTINCT user_id) AS unique_users
FROM user_connections GROUP BY 1 ORDER BY total_views DESC, connection_hour
"""


def hourly_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and distinct users per hour of day and device, busiest first."""
    return traffic.hourly_audience(_visits(spark, tables_dir), by=["device"]).orderBy(
        *traffic.device_order())


HOURLY_BY_DEVICE_SQL = """
SELECT CAST(hour(visit_time) AS INTEGER) AS connection_hour, device, count(connection_id) AS total_views,
       count(DISTINCT user_id) AS unique_users
FROM user_connections GROUP BY 1, 2
"""


def peak_and_trough_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest and the quietest hours of day by visits, ties kept."""
    hourly = traffic.hourly_traffic(_visits(spark, tables_dir))
    return ranking.extremes(hourly, "total_visits", ("peak", "trough"), ["visit_hour", "total_visits"])


PEAK_AND_TROUGH_HOURS_SQL = """
WITH h AS (SELECT CAST(hour(visit_time) AS INTEGER) AS visit_hour, count(*) AS total_visits
           FROM user_connections GROUP BY 1)
SELECT 'peak' AS extreme, visit_hour, total_visits FROM h WHERE total_visits = (SELECT max(total_visits) FROM h)
UNION ALL
SELECT 'trough', visit_hour, total_visits FROM h WHERE total_visits = (SELECT min(total_visits) FROM h)
"""


def weekday_hour_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and distinct users per weekday and hour: the grid behind a viewing heat map."""
    return traffic.weekday_hour_traffic(_visits(spark, tables_dir))


WEEKDAY_HOUR_TRAFFIC_SQL = """
SELECT CAST(isodow(visit_time) AS INTEGER) AS weekday, CAST(hour(visit_time) AS INTEGER) AS visit_hour,
       count(*) AS total_visits, count(DISTINCT user_id) AS unique_users
FROM user_connections GROUP BY 1, 2
"""


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and exact distinct visitors per calendar day."""
    return traffic.daily_active_users(_visits(spark, tables_dir))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(visit_time AS DATE) AS visit_date, count(*) AS total_visits,
       count(DISTINCT user_id) AS active_users
FROM user_connections GROUP BY 1
"""


def hourly_traffic_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and distinct users per clock hour along the timeline."""
    return traffic.hourly_timeline(_visits(spark, tables_dir))


HOURLY_TRAFFIC_TIMELINE_SQL = """
SELECT date_trunc('hour', visit_time) AS hour_start, count(*) AS total_visits,
       count(DISTINCT user_id) AS unique_users
FROM user_connections GROUP BY 1
"""


def approx_hourly_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per hour of day with a sketch-based distinct-user estimate for very large logs."""
    return traffic.approx_hourly_audience(_visits(spark, tables_dir))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per day with a sketch-based estimate of distinct visitors."""
    return traffic.approx_daily_active_users(_visits(spark, tables_dir))


def hourly_activity_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User actions and distinct users per hour of day and action type."""
    return activity.hourly_activity_by_type(_logs(spark, tables_dir))


HOURLY_ACTIVITY_BY_TYPE_SQL = """
SELECT CAST(hour(event_time) AS INTEGER) AS activity_hour, event_type, count(*) AS actions,
       count(DISTINCT user_id) AS unique_users
FROM activity_logs GROUP BY 1, 2
"""


def dedup_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One visit per visit id, the earliest, so the id can be the visits table's primary key."""
    return dedup.dedup_connections(_visits(spark, tables_dir))


DEDUP_CONNECTIONS_SQL = """
SELECT connection_id, user_id, visit_time, connection_hour, device, viewed_page FROM (
  SELECT *, row_number() OVER (PARTITION BY connection_id ORDER BY visit_time NULLS FIRST,
      user_id NULLS FIRST, device NULLS FIRST, viewed_page NULLS FIRST, connection_hour NULLS FIRST) AS rn
  FROM user_connections WHERE connection_id IS NOT NULL) t
WHERE rn = 1
"""


def dedup_activity_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Double-logged actions removed, keeping the first-logged (smallest id) row of each."""
    return dedup.dedup_activity_logs(_logs(spark, tables_dir))


DEDUP_ACTIVITY_LOGS_SQL = """
SELECT min(id) AS id, user_id, event_type, event_time FROM activity_logs GROUP BY user_id, event_type, event_time
"""


def check_connection_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the visit id can be a primary key: null ids, repeated ids, extra rows, exact copies."""
    return quality.connection_key_check(_visits(spark, tables_dir))


CHECK_CONNECTION_KEYS_SQL = """
WITH ids AS (SELECT connection_id, count(*) AS n FROM user_connections
             WHERE connection_id IS NOT NULL GROUP BY 1),
copies AS (SELECT count(*) AS n FROM user_connections
           GROUP BY connection_id, user_id, visit_time, connection_hour, device, viewed_page)
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE connection_id IS NULL) AS null_ids,
       (SELECT count(*) FROM ids WHERE n > 1) AS repeated_ids,
       count(*) - count(*) FILTER (WHERE connection_id IS NULL) - (SELECT count(*) FROM ids) AS extra_rows,
       CAST((SELECT coalesce(sum(n - 1), 0) FROM copies) AS BIGINT) AS exact_copies
FROM user_connections
"""


def visits_daily_extract(spark: SparkSession, tables_dir: str, run_date="2026-03-01") -> DataFrame:
    """Visits of the day before ``run_date`` (half-open), every column as stored."""
    from coursepulse.operators.staging import extract_day
    return extract_day(_visits(spark, tables_dir), "visit_time", run_date)


VISITS_DAILY_EXTRACT_SQL = """
SELECT * FROM user_connections
WHERE visit_time >= TIMESTAMP '2026-02-28 00:00:00' AND visit_time < TIMESTAMP '2026-03-01 00:00:00'
"""


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "course_catalog")


def sales_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily page views of each catalog course beside its daily completed sales."""
    mart = sales.mtd_mart(read_table(spark, tables_dir, "course_sales"))
    return traffic.sales_engagement(mart, _visits(spark, tables_dir), _catalog(spark, tables_dir))


def course_views_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog courses ranked by all-time page views, with distinct viewers and sales."""
    mart = sales.mtd_mart(read_table(spark, tables_dir, "course_sales"))
    return traffic.course_views_rank(mart, _visits(spark, tables_dir), _catalog(spark, tables_dir))


SALES_ENGAGEMENT_SQL = """
WITH kept AS (SELECT * FROM course_sales WHERE payment_status = 'COMPLETED'),
sold AS (SELECT sale_date, course_id, count(order_id) AS daily_sales_count,
                CAST(sum(price) AS DECIMAL(38,9)) AS daily_revenue
         FROM kept GROUP BY sale_date, course_id),
viewed AS (SELECT CAST(v.visit_time AS DATE) AS activity_date, c.course_id, count(*) AS views
           FROM user_connections v JOIN course_catalog c
             ON split_part(v.viewed_page, '?', 1) = c.detail_page
           GROUP BY 1, 2)
SELECT coalesce(w.activity_date, s.sale_date) AS activity_date,
       CASE WHEN w.activity_date IS NOT NULL THEN w.course_id ELSE s.course_id END AS course_id,
       CAST(coalesce(w.views, 0) AS BIGINT) AS views,
       CAST(coalesce(s.daily_sales_count, 0) AS BIGINT) AS daily_sales_count,
       CASE WHEN s.sale_date IS NULL THEN CAST(0 AS DECIMAL(38,9)) ELSE s.daily_revenue END AS daily_revenue,
       CASE WHEN coalesce(w.views, 0) <> 0
            THEN CAST(coalesce(s.daily_sales_count, 0) AS DOUBLE) / w.views END AS sales_per_view
FROM viewed w FULL OUTER JOIN sold s
  ON w.activity_date = s.sale_date AND w.course_id IS NOT DISTINCT FROM s.course_id
WHERE coalesce(w.activity_date, s.sale_date) IS NOT NULL
"""

COURSE_VIEWS_RANK_SQL = """
WITH kept AS (SELECT * FROM course_sales WHERE payment_status = 'COMPLETED'),
sold AS (SELECT course_id, count(order_id) AS n, CAST(sum(price) AS DECIMAL(38,9)) AS revenue
         FROM kept GROUP BY course_id),
pages AS (SELECT split_part(viewed_page, '?', 1) AS page, count(*) AS views,
                 count(DISTINCT user_id) AS unique_viewers
          FROM user_connections WHERE viewed_page IS NOT NULL GROUP BY 1),
base AS (SELECT c.course_id, c.title, CAST(coalesce(p.views, 0) AS BIGINT) AS views,
                CAST(coalesce(p.unique_viewers, 0) AS BIGINT) AS unique_viewers,
                CAST(coalesce(s.n, 0) AS BIGINT) AS total_sales_count,
                CAST(coalesce(s.revenue, 0) AS DECIMAL(38,9)) AS total_revenue
         FROM course_catalog c LEFT JOIN pages p ON p.page = c.detail_page
         LEFT JOIN sold s ON s.course_id = c.course_id)
SELECT *, CAST(rank() OVER (ORDER BY views DESC) AS INTEGER) AS views_rank FROM base
"""


def activity_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily distinct users at each step from course view to cart to purchase, with rates."""
    return activity.daily_funnel(_logs(spark, tables_dir))


ACTIVITY_FUNNEL_SQL = """
WITH t AS (SELECT DISTINCT CAST(event_time AS DATE) AS activity_date, lower(trim(event_type)) AS step, user_id
           FROM activity_logs
           WHERE user_id IS NOT NULL AND lower(trim(event_type)) IN ('view_course', 'add_to_cart', 'purchase')),
c AS (SELECT activity_date, count(*) FILTER (WHERE step = 'view_course') AS viewers,
             count(*) FILTER (WHERE step = 'add_to_cart') AS cart_users,
             count(*) FILTER (WHERE step = 'purchase') AS buyers
      FROM t GROUP BY activity_date)
SELECT activity_date, viewers, cart_users, buyers,
       CASE WHEN viewers > 0 THEN CAST(cart_users AS DOUBLE) / viewers END AS cart_rate,
       CASE WHEN viewers > 0 THEN CAST(buyers AS DOUBLE) / viewers END AS purchase_rate
FROM c
"""


def visit_sessions(spark: SparkSession, tables_dir: str, gap: dt.timedelta = sessions.PAUSE) -> DataFrame:
    """When each user starts and stops watching: visits at most ``gap`` apart, grouped into sessions."""
    return sessions.visit_sessions(_visits(spark, tables_dir), gap)


_SESSIONS_CTE = """
v AS (SELECT user_id, visit_time, lag(visit_time) OVER (PARTITION BY user_id ORDER BY visit_time) AS before
      FROM user_connections WHERE user_id <> 'GUEST'),
n AS (SELECT user_id, visit_time, sum(CASE WHEN visit_time - before <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
             OVER (PARTITION BY user_id ORDER BY visit_time RANGE UNBOUNDED PRECEDING) AS session FROM v),
sessions AS (SELECT user_id, min(visit_time) AS session_start, max(visit_time) AS session_end, count(*) AS visits
             FROM n GROUP BY user_id, session)
"""

VISIT_SESSIONS_SQL = f"""
WITH {_SESSIONS_CTE.strip()}
SELECT user_id, session_start, session_end, visits,
       CAST(epoch(session_end - session_start) AS BIGINT) AS duration_seconds FROM sessions
"""


def peak_users_online(spark: SparkSession, tables_dir: str, idle: dt.timedelta = sessions.PAUSE) -> DataFrame:
    """The most users online at one moment of each clock hour, to size the platform for its peaks."""
    return sessions.peak_users_online(_visits(spark, tables_dir), idle)


PEAK_USERS_ONLINE_SQL = f"""
WITH {_SESSIONS_CTE.strip()},
hours AS (SELECT session_start AS s, session_end + INTERVAL 30 MINUTE AS e, unnest(generate_series(
              date_trunc('hour', session_start),
              date_trunc('hour', session_end + INTERVAL 30 MINUTE - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS h
          FROM sessions),
changes AS (SELECT h, greatest(s, h) AS t, 1 AS d FROM hours
            UNION ALL SELECT h, e, -1 FROM hours WHERE e < h + INTERVAL 1 HOUR),
moments AS (SELECT h, t, sum(sum(d)) OVER (PARTITION BY h ORDER BY t) AS users FROM changes GROUP BY h, t)
SELECT h AS hour_start, CAST(max(users) AS BIGINT) AS peak_users, arg_max(t, (users, -epoch_us(t))) AS peak_time
FROM moments GROUP BY h
"""


def learner_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohorts of users by first visit, with the share that comes back in each later month."""
    return sessions.learner_retention(_visits(spark, tables_dir))


LEARNER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', visit_time) AS DATE) AS month
           FROM user_connections WHERE user_id <> 'GUEST'),
c AS (SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM m),
sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(*) AS active_users, count(*) / cohort_size AS retention
FROM c JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
"""


def views_before_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each completed order, how often and when its buyer had viewed the course's page before buying."""
    orders = completed(dedup.latest_order_state(read_table(spark, tables_dir, "course_sales")))
    return attribution.views_before_purchase(orders, _visits(spark, tables_dir), _catalog(spark, tables_dir))


VIEWS_BEFORE_PURCHASE_SQL = f"""
WITH latest AS ({LATEST_ORDER_STATE_SQL.strip()}),
bought AS (SELECT order_id, user_id, l.course_id, created_at, detail_page
           FROM latest l LEFT JOIN course_catalog c ON c.course_id = l.course_id WHERE payment_status = 'COMPLETED')
SELECT b.order_id, b.user_id, b.course_id, b.created_at, count(v.visit_time) AS views_before,
       min(v.visit_time) AS first_view_time, max(v.visit_time) AS last_view_time
FROM bought b LEFT JOIN user_connections v
  ON v.user_id = b.user_id AND v.user_id <> 'GUEST' AND split_part(v.viewed_page, '?', 1) = b.detail_page
  AND v.visit_time <= b.created_at
GROUP BY 1, 2, 3, 4
"""
