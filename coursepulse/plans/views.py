"""Named views for serving SQL: raw tables, staging models and marts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from coursepulse.operators import sales
from coursepulse.operators.staging import stage_connections, stage_sales
from coursepulse.schemas import RAW_TABLES
from coursepulse.sources.tables import read_table


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Expose the raw tables, the staging models and the marts by name to ``spark.sql``.

    Views: every raw table under its own name; ``stg_course_sales`` (typed
    sales) and ``user_connection_hourly`` (typed visits with their hour);
    ``daily_course_sales_mtd`` (the MTD mart) and ``course_popularity_rank``.
    Views are lazy plans over the tables, so serving SQL on them is optimised
    together with the models (filters reach the scans).  Returns the names.
    """
    raw = {name: read_table(spark, tables_dir, name) for name in RAW_TABLES}
    mart = sales.mtd_mart(raw["course_sales"])
    views = dict(raw)
    views["stg_course_sales"] = stage_sales(raw["course_sales"])
    views["user_connection_hourly"] = stage_connections(raw["user_connections"])
    views["daily_course_sales_mtd"] = mart
    views["course_popularity_rank"] = sales.course_summary(mart)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
