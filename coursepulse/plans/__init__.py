"""End-to-end jobs and named queries over a folder of raw tables.

Every named query takes ``(spark, tables_dir)`` where ``tables_dir`` holds one
Parquet table per raw table (``course_sales.parquet`` and so on), and returns a
DataFrame.  Jobs that store tables write under the session's checkpoint folder.
"""
