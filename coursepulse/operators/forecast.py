"""Forecasts of a month's revenue from its first half."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.columns import month_of, year_of
from coursepulse.schemas import MONEY

#: Last day of a month whose sales a forecast of that month knows.
FORECAST_DAY = 15


def month_end_forecast(daily: DataFrame) -> DataFrame:
    """Each course's expected revenue of every month, as of its 15th, beside the actual revenue.

    ``daily`` has ``sale_date``, ``course_id`` and ``daily_revenue``. The rest of a month is expected to
    sell like the month of days before it, from the 16th of the previous month on; days before the
    first month of the table are unknown and don't count. Half a month alone is too short for courses that sell rarely; a longer
    past lags behind courses that grow. Months without any sale, and courses not yet sold by the 15th,
    have no row. Everything after the scan works on one row per course and month.
    """
    early = F.dayofmonth("sale_date") <= FORECAST_DAY
    revenue = F.coalesce("daily_revenue", F.lit(0)).cast(MONEY)
    sold = (daily.where("sale_date IS NOT NULL AND course_id IS NOT NULL")
            .groupBy("course_id", F.trunc("sale_date", "month").alias("month"))
            .agg(F.sum(F.when(early, revenue).otherwise(0)).cast(MONEY).alias("so_far"),
                 F.sum(revenue).cast(MONEY).alias("actual"), F.min("sale_date").alias("first_sale")))
    # Every course in every month from its first one on, also those without a sale.
    span = sold.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    courses = sold.groupBy("course_id").agg(F.min("first_sale").alias("first_sale"))
    months = F.sequence(F.trunc("first_sale", "month"), "last_month", F.expr("INTERVAL 1 MONTH"))
    dense = (courses.withColumn("first_month", span.select("first").scalar())
             .withColumn("last_month", span.select("last").scalar())
             .select("course_id", "first_sale", "first_month", F.explode(months).alias("month"))
             .join(sold.drop("first_sale"), ["course_id", "month"], "left")
             .fillna(0, ["so_far", "actual"]))
    before = F.coalesce(F.lag(F.col("actual") - F.col("so_far")).over(
        Window.partitionBy("course_id").orderBy("month")), F.lit(0))
    known_until = F.date_add("month", FORECAST_DAY - 1)
    known_from = F.greatest(F.date_add(F.add_months("month", -1), FORECAST_DAY), "first_month")
    per_day = (before + F.col("so_far")).cast("double") / (F.datediff(known_until, known_from) + 1)
    days_left = F.dayofmonth(F.last_day("month")) - FORECAST_DAY
    return (dense.withColumn("forecast", F.when(F.col("first_sale") <= known_until,
                                                F.col("so_far").cast("double") + per_day * days_left))
            .where("forecast IS NOT NULL").join(sold.select("month").distinct(), "month", "left_semi")
            .select(year_of(F.col("month")).alias("sale_year"), month_of(F.col("month")).alias("sale_month"), "course_id",
                    F.col("so_far").alias("revenue_so_far"), F.col("forecast").alias("forecast_revenue"),
                    F.col("actual").alias("actual_revenue")))
