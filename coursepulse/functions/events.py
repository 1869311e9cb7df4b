"""JSON sale events: encoding rows as messages and validating messages as sales.

Validation runs on Spark's variant type, so the JSON kind of every field is
checked JVM-side without a Python UDF: text fields must be JSON strings, the
price a number, numeric text, null or absent, and the sale date real
``YYYY-MM-DD`` text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.columns import month_of, year_of
from coursepulse.schemas import MONEY

EVENT_KEYS = ["order_id", "course_id", "price", "payment_status", "sale_date"]
REQUIRED_TEXT = ["order_id", "course_id", "payment_status"]


def encode_sales(df: DataFrame) -> DataFrame:
    """One JSON message per sale row: ``value`` holds UTF-8 bytes, null fields kept as null."""
    body = F.to_json(F.struct(*[F.col(k) for k in EVENT_KEYS]), {"ignoreNullFields": "false"})
    return df.select(F.encode(body, "UTF-8").alias("value"))


def _kind(v: Column, key: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{key}", "variant"))


def json_value(message: Column) -> Column:
    """The JSON value that a message's bytes hold, or null unless they are UTF-8 and exactly one value.

    Parsing alone would ignore text after the value. Such text can't also be valid both
    inside an array and as the value of a field.
    """
    text = message.cast("string")
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(F.is_valid_utf8(text) & named.isNotNull(), F.try_variant_get(listed, "$[0]", "variant"))


def parse_sale_events(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded sale fields and a ``reason`` that is null for valid messages."""
    parsed = df.withColumn("_v", json_value(F.col(value_col)))
    v = F.col("_v")
    kinds = {k: _kind(v, k) for k in REQUIRED_TEXT + ["price"]}
    date_text = F.try_variant_get(v, "$.sale_date", "string")
    real_date = F.when(date_text.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                       F.try_to_date(date_text, "yyyy-MM-dd"))
    price_kind = kinds["price"]
    price = F.try_variant_get(v, "$.price", MONEY.simpleString())
    numeric_kind = price_kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)") | (
        price_kind == "STRING")
    price_ok = price_kind.isNull() | (price_kind == "VOID") | (numeric_kind & price.isNotNull())
    reason = F.when(v.isNull(), F.lit("not valid JSON"))
    reason = reason.when(~F.schema_of_variant(v).startswith("OBJECT"), F.lit("not a JSON object"))
    for key in REQUIRED_TEXT:
        reason = reason.when(kinds[key].isNull() | (kinds[key] == "VOID"),
                             F.lit(f"{key} missing or null"))
        reason = reason.when(kinds[key] != "STRING", F.lit(f"{key} is not text"))
    reason = reason.when(real_date.isNull(), F.lit("sale_date is not a YYYY-MM-DD date"))
    reason = reason.when(~price_ok, F.lit("price is not a number"))
    return parsed.select(
        "*",
        F.try_variant_get(v, "$.order_id", "string").alias("order_id"),
        F.try_variant_get(v, "$.user_id", "string").alias("user_id"),
        F.try_variant_get(v, "$.course_id", "string").alias("course_id"),
        F.when(price_ok, price).alias("price"),
        F.try_variant_get(v, "$.payment_status", "string").alias("payment_status"),
        real_date.alias("sale_date"),
        reason.alias("reason"),
    ).drop("_v")


def staged_event_columns(meta: list[str]) -> list[Column]:
    """Columns of a staged sale event, after the message's own identifying columns."""
    return [F.col(c) for c in meta] + [
        F.col("order_id"), F.col("user_id"), F.col("course_id"), F.col("price"),
        F.col("payment_status"), F.col("sale_date"),
        year_of(F.col("sale_date")).alias("sale_year"),
        month_of(F.col("sale_date")).alias("sale_month"),
    ]
