"""Message and column checks; the damaged messages are made up for these tests."""

import json

import pytest
from pyspark.sql import functions as F

from coursepulse.functions.events import parse_sale_events
from coursepulse.schemas import COURSE_SALES
from coursepulse.sources.tables import MissingColumnError, read_csv, read_table

GOOD = json.dumps({"order_id": "o", "course_id": "c", "price": 1, "payment_status": "COMPLETED",
                   "sale_date": "2026-01-01"}).encode()


def test_a_message_is_exactly_one_object(spark):
    values = [GOOD, b" " + GOOD + b"\n", GOOD + b" garbage", GOOD + b'{"x":1}', GOOD + b"," + GOOD, GOOD + b"]",
              GOOD.replace(b'"o"', b'"\xff"'), b"", b"[1]", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    valid = {r.i for r in parse_sale_events(df).where(F.col("reason").isNull()).collect()}
    assert valid == {0, 1}


def test_missing_columns_stop_the_job(spark, tmp_path):
    row = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in COURSE_SALES.fields])
    row.drop("user_id").write.parquet(str(tmp_path / "fine.parquet"))
    assert read_table(spark, str(tmp_path), "fine", COURSE_SALES).count() == 1
    row.drop("price").write.parquet(str(tmp_path / "course_sales.parquet"))
    row.drop("price").write.option("header", True).csv(str(tmp_path / "csv"))
    with pytest.raises(MissingColumnError, match="price"):
        read_table(spark, str(tmp_path), "course_sales")
    with pytest.raises(MissingColumnError, match="price"):
        read_csv(spark, str(tmp_path / "csv"), COURSE_SALES)
