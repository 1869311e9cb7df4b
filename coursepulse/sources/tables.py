"""Raw tables: Parquet tables by name, headered CSV files, and input checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.functions.columns import strict_cast
from coursepulse.schemas import RAW_TABLES
from coursepulse.sources.paths import path_exists, table_path


class MissingInputError(FileNotFoundError):
    """An input a job needs does not exist; the job stops before writing anything."""


class MissingColumnError(ValueError):
    """A table or file lacks a column that its schema requires."""


#: Columns that a source may lack; they are read as null.
OPTIONAL_COLUMNS = frozenset({"user_id"})


def require_columns(present: list[str], schema: T.StructType, path: str) -> None:
    """Raise :class:`MissingColumnError` unless every column but the optional ones is present."""
    missing = [f.name for f in schema.fields if f.name not in present and f.name not in OPTIONAL_COLUMNS]
    if missing:
        raise MissingColumnError(f"{path} lacks columns: {', '.join(missing)}")


def require_inputs(spark: SparkSession, *paths: str) -> None:
    """Raise :class:`MissingInputError` unless every path exists."""
    missing = [p for p in paths if not path_exists(spark, p)]
    if missing:
        raise MissingInputError(f"missing input: {', '.join(missing)}")


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables with its declared schema.

    Columns are matched by name; a stored column of another type fails the read
    instead of being coerced, and a missing required column stops the job.  Filters and projections push down to the scan.
    """
    schema = schema or RAW_TABLES[name]
    path = table_path(base_dir, name)
    require_inputs(spark, path)
    require_columns(spark.read.parquet(path).columns, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headered CSV file or folder of parts.

    Without a schema every column is text.  With one, columns are found by header
    name (not position) and cast strictly: a value that does not convert stops
    the job instead of becoming null.
    """
    require_inputs(spark, path)
    text = spark.read.option("header", True).option("inferSchema", False).csv(path)
    if schema is None:
        return text
    require_columns(text.columns, schema, path)
    present = set(text.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(strict_cast(F.col(field.name), T.StringType(), field.dataType, field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return text.select(*cols)


def write_csv(df: DataFrame, path: str, order_by: list | None = None) -> None:
    """Overwrite ``path`` with ``df`` as headered CSV parts, optionally globally ordered.

    An ordered write range-partitions the rows, so part files follow one another
    in order without funnelling the mart through a single task.  Decimals are
    written as plain text (``0.000000000``, never ``0E-9``) so any loader reads
    them exactly.  Text is written as stored: Spark's default trimming of
    leading and trailing spaces on write is switched off.
    """
    if order_by:
        df = df.orderBy(*order_by)
    df = df.select(*[F.col(f.name).cast("string").alias(f.name)
                     if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
                     for f in df.schema.fields])
    (df.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))

