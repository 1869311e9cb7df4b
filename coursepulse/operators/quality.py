"""Data-quality checks on raw sales, visits and the stored mart.

Every check reports counts and never stops a job by itself; callers decide.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# The four data tests declared on the sales staging model: (test, column).
SALES_TESTS = [("unique", "order_id"), ("not_null", "order_id"),
               ("not_null", "course_id"), ("not_null", "price")]


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` that occur in more than one row, with their row counts."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("n_rows"))
    return counts.filter(F.col("n_rows") > 1)


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: ``total_rows`` and ``null_<column>`` for each column."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns])


def sales_data_tests(raw_sales: DataFrame, tests=SALES_TESTS, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per test with its failure count and whether it passed.

    With ``by``, the rows of each combination of these columns are tested by themselves, and
    the report has them as its first columns.

    All tests come from one scan: rows are aggregated per value of the
    uniqueness column (combined map-side, so a null or repeated id is reduced
    before the shuffle) while counting nulls of the other tested columns, and
    one small global aggregate then yields every failure count.
    """
    unique_cols = [c for t, c in tests if t == "unique"]
    null_cols = sorted({c for t, c in tests if t == "not_null"})
    key = unique_cols[0] if unique_cols else null_cols[0]
    per_key = raw_sales.groupBy(*by, key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in null_cols if c != key])
    null_failures = {c: F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0)) if c == key
                     else F.sum(f"_null_{c}") for c in null_cols}
    unique_failures = F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1))
    totals = per_key.groupBy(*by).agg(
        unique_failures.alias("_unique"), *[v.alias(f"_nulls_{c}") for c, v in null_failures.items()])
    rows = []
    for test, column in tests:
        failures = F.col("_unique") if test == "unique" else F.col(f"_nulls_{column}")
        rows.append(F.struct(F.lit(test).alias("test_name"), F.lit(column).alias("column_name"),
                             F.coalesce(failures, F.lit(0)).cast("bigint").alias("failures")))
    report = totals.select(*by, F.explode(F.array(*rows)).alias("t")).select(*by, "t.*")
    return report.withColumn("passed", F.col("failures") == 0)


def report_failures(report: DataFrame, what: str) -> list[tuple]:
    """Log failed tests of a report (four small rows per tested group) and return them."""
    failed = [tuple(r) for r in report.filter(~F.col("passed")).drop("passed").collect()]
    for *group, test, column, failures in failed:
        log.warning("%s: %s test on %s failed for %d values", " ".join([what, *map(str, group)]), test, column, failures)
    return failed


def connection_key_check(visits: DataFrame) -> DataFrame:
    """Whether ``connection_id`` can be a primary key: nulls, repeats, extra rows and exact copies.

    One scan: rows are first grouped whole (which finds exact copies), those
    groups are rolled up per id, and a final global aggregate gives the counts.
    """
    whole = visits.groupBy(*visits.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = whole.groupBy("connection_id").agg(F.sum("_n").alias("_rows"),
                                                F.sum(F.col("_n") - 1).alias("_copies"))
    has_id = F.col("connection_id").isNotNull()
    totals = per_id.agg(
        F.sum("_rows").alias("total_rows"),
        F.sum(F.when(~has_id, F.col("_rows")).otherwise(0)).alias("null_ids"),
        F.count_if(has_id & (F.col("_rows") > 1)).alias("repeated_ids"),
        F.sum(F.when(has_id, F.col("_rows") - 1).otherwise(0)).alias("extra_rows"),
        F.sum("_copies").alias("exact_copies"))
    return totals.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                           ["total_rows", "null_ids", "repeated_ids", "extra_rows", "exact_copies"]])


_NUMBER = r"^[+-]?(\d*)(?:\.(\d*))?(?:[eE]([+-]?\d+))?$"


def _fraction_digits(text):
    """Fractional digits a decimal text needs once its exponent is applied (0E-9 needs 9)."""
    digits = F.length(F.regexp_extract(text, _NUMBER, 2))
    exponent = F.coalesce(F.regexp_extract(text, _NUMBER, 3).try_cast("int"), F.lit(0))
    return F.greatest(digits - exponent, F.lit(0))


def fits(text, dtype: T.DataType):
    """Whether non-empty ``text`` converts strictly to ``dtype`` (no rounding, real dates)."""
    if isinstance(dtype, T.StringType):
        return F.lit(True)
    if isinstance(dtype, T.DateType):
        return text.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    if isinstance(dtype, T.DecimalType):
        return (text.rlike(_NUMBER) & text.rlike(r"\d")
                & (_fraction_digits(text) <= dtype.scale)
                & text.try_cast(dtype).isNotNull())
    return text.try_cast(dtype).isNotNull()


def declared_name(dtype: T.DataType) -> str:
    return "NUMERIC" if isinstance(dtype, T.DecimalType) else dtype.simpleString().upper()


def conform_report(text_mart: DataFrame, declared: dict[str, T.DataType]) -> DataFrame:
    """Count empty and non-convertible values of a text mart against declared column types.

    Conversion is strict: decimals with more fractional digits than the declared
    scale are bad, nothing is rounded.  Empty text and nulls are null values.
    """
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for name, dtype in declared.items():
        text = F.col(name).cast("string")
        empty = text.isNull() | (text == "")
        aggs.append(F.count_if(empty).alias(f"{name}__null"))
        aggs.append(F.count_if(~empty & ~fits(text, dtype)).alias(f"{name}__bad"))
    counts = text_mart.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("column_name"),
                     F.lit(declared_name(dtype)).alias("declared_type"),
                     F.col("total_rows").alias("total_rows"),
                     F.col(f"{name}__null").alias("null_values"),
                     F.col(f"{name}__bad").alias("bad_values"))
            for name, dtype in declared.items()]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def conform(text_mart: DataFrame, declared: dict[str, T.DataType]) -> DataFrame:
    """The text mart in its declared types; empty or non-fitting values become null."""
    cols = []
    for c in text_mart.columns:
        if c in declared:
            text = F.col(c).cast("string")
            ok = text.isNotNull() & (text != "") & fits(text, declared[c])
            cols.append(F.when(ok, text.try_cast(declared[c])).alias(c))
        else:
            cols.append(F.col(c))
    return text_mart.select(*cols)
