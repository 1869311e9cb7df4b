"""Small tables made up for the tests, and helpers to write and compare them."""

import datetime as dt
import decimal

from pyspark.sql import types as T

# Repeated order ids, null ids, a null course and a null price.
DIRTY = """
d1,u1,A,10,COMPLETED,2026-01-01,,2026-01-02 03:00:00
d1,u1,A,10,COMPLETED,2026-01-01,,2026-01-02 03:00:00
,u2,A,5,COMPLETED,2026-01-01,,2026-01-02 03:00:00
,u2,A,5,COMPLETED,2026-01-01,,2026-01-02 03:00:00
d3,u3,,7,COMPLETED,2026-01-01,,2026-01-02 03:00:00
d4,u4,A,,COMPLETED,2026-01-02,,2026-01-03 03:00:00
"""


def _parse(text: str, dtype: T.DataType):
    if text == "":
        return None
    if isinstance(dtype, T.DecimalType):
        return decimal.Decimal(text)
    if isinstance(dtype, T.DateType):
        return dt.date.fromisoformat(text)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return dt.datetime.fromisoformat(text)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return int(text)
    return text


def frame(spark, schema: T.StructType, csv_text: str):
    """A DataFrame from CSV lines (no header); an empty field is null."""
    rows = []
    for line in csv_text.strip().splitlines():
        parts = line.split(",")
        rows.append(tuple(_parse(p, f.dataType) for p, f in zip(parts, schema.fields)))
    return spark.createDataFrame(rows, schema)


def sorted_rows(df_or_rows):
    rows = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return sorted([tuple(r) for r in rows], key=lambda r: tuple((x is None, str(x)) for x in r))
