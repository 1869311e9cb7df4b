"""Scalar column expressions: strict casts, calendar parts, page paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def strict_cast(col: Column, source: T.DataType, target: T.DataType, name: str) -> Column:
    """Cast ``col`` to ``target``, stopping the job on any non-null value that does not convert.

    This holds whatever the session's ANSI setting is: the conversion uses
    ``try_cast`` and a failed conversion raises an error naming the column.
    """
    if source == target:
        return col.alias(name)
    converted = col.try_cast(target)
    failure = F.raise_error(F.concat(
        F.lit(f"cannot convert column {name} to {target.simpleString()}: "),
        col.cast("string")))
    return F.when(col.isNotNull() & converted.isNull(), failure).otherwise(converted).alias(name)


def year_of(col: Column) -> Column:
    return F.year(col).cast("int")


def month_of(col: Column) -> Column:
    return F.month(col).cast("int")


def hour_of_day(col: Column) -> Column:
    """Hour 0 to 23 of a wall-clock timestamp."""
    return F.hour(col).cast("int")


def weekday_of(col: Column) -> Column:
    """Day of week, 1 for Monday through 7 for Sunday."""
    return (F.weekday(col) + 1).cast("int")


def hour_start(col: Column) -> Column:
    """A wall-clock timestamp truncated to the start of its hour, without time-zone shifts."""
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col),
                                F.lit(0), F.lit(0))


def page_path(col: Column) -> Column:
    """A visited page without its query string: everything before the first '?'."""
    return F.substring_index(col, "?", 1)


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return year * 12 + month - 1


def share_pct(part: Column, whole: Column) -> Column:
    """100 x part / whole as a double; null when either is null or whole is 0."""
    return F.when(whole != 0, part.cast("double") * 100.0 / whole.cast("double"))


def wall_clock_micros(col: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp, computed field by field.

    Unlike casts through the session time zone, this never shifts a wall time
    that a daylight-saving change skips or repeats, so it orders exactly as the
    stored values do.
    """
    days = F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), col)
    return (days * 86_400_000_000 + F.hour(col).cast("bigint") * 3_600_000_000
            + F.minute(col).cast("bigint") * 60_000_000 + (seconds * 1_000_000).cast("bigint"))
