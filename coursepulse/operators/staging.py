"""Staging models: typed raw sales and visits, and the completed-sales filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.functions.columns import hour_of_day, month_of, strict_cast, year_of
from coursepulse.schemas import MONEY

COMPLETED = "COMPLETED"

_SALE_TYPES = [
    ("order_id", T.StringType()),
    ("user_id", T.StringType()),
    ("course_id", T.StringType()),
    ("price", None),
    ("payment_status", T.StringType()),
    ("sale_date", T.DateType()),
]


def stage_sales(raw: DataFrame, money_type: T.DataType | None = MONEY,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed sales: every raw row kept, text unchanged, with ``sale_year`` and ``sale_month``.

    Columns are found by name.  A value that cannot be typed stops the job.
    ``money_type=None`` keeps the stored price type, which lets aggregates sum
    the narrower decimal and widen once afterwards.
    """
    types = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for name, target in _SALE_TYPES:
        target = target or money_type or types[name]
        cols.append(strict_cast(F.col(name), types[name], target, name))
    staged = raw.select(*cols, *keep)
    return staged.select(*[n for n, _ in _SALE_TYPES],
                         year_of(F.col("sale_date")).alias("sale_year"),
                         month_of(F.col("sale_date")).alias("sale_month"), *keep)


def completed(sales: DataFrame) -> DataFrame:
    """Sales whose status is exactly ``COMPLETED`` (case and spaces matter)."""
    return sales.filter(F.col("payment_status") == F.lit(COMPLETED))


def stage_connections(raw: DataFrame, time_format: str | None = None) -> DataFrame:
    """Typed visits, one row per raw row, with ``visit_hour`` taken from ``visit_time``.

    The client's own ``connection_hour`` is not used.  A ``visit_time`` that
    does not parse stops the job; text times follow ``time_format`` when given
    (a Spark datetime pattern), ISO text otherwise.
    """
    types = {f.name: f.dataType for f in raw.schema.fields}
    if time_format and isinstance(types["visit_time"], T.StringType):
        text = F.col("visit_time")
        parsed = F.to_timestamp_ntz(text, F.lit(time_format))
        visit_time = F.when(text.isNotNull() & parsed.isNull(), F.raise_error(
            F.concat(F.lit("cannot parse visit_time: "), text))).otherwise(parsed).alias("visit_time")
    else:
        visit_time = strict_cast(F.col("visit_time"), types["visit_time"], T.TimestampNTZType(),
                                 "visit_time")
    staged = raw.select(
        strict_cast(F.col("connection_id"), types["connection_id"], T.StringType(), "connection_id"),
        strict_cast(F.col("user_id"), types["user_id"], T.StringType(), "user_id"),
        visit_time,
        strict_cast(F.col("device"), types["device"], T.StringType(), "device"),
        strict_cast(F.col("viewed_page"), types["viewed_page"], T.StringType(), "viewed_page"),
    )
    return staged.select("connection_id", "user_id", "visit_time",
                         hour_of_day(F.col("visit_time")).alias("visit_hour"),
                         "device", "viewed_page")


def extract_day(df: DataFrame, time_col: str, run_date) -> DataFrame:
    """Rows of the day before ``run_date``: ``run_date - 1 day <= time_col < run_date``."""
    run = F.lit(run_date).cast("date")
    return df.filter((F.col(time_col) >= F.date_sub(run, 1).cast("timestamp_ntz"))
                     & (F.col(time_col) < run.cast("timestamp_ntz")))
