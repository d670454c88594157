"""Tables partitioned by reference month.

Rows are stored under one folder per ``month_ref`` value (NULL in its own
folder), so a read filtered on a month touches only that folder (partition
pruning), and a month can be republished alone: dynamic partition overwrite
replaces exactly the months present in the new rows.

Rows are rebalanced by month before writing: adaptive execution splits a large
month over many tasks and merges small ones, so a month has a few files of
good size instead of one from every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH_COLUMN = "month_ref"


def write_by_month(df: DataFrame, path: str, column: str = MONTH_COLUMN) -> None:
    """Replace the whole table with ``df``, one folder per month."""
    df.hint("rebalance", column).write.mode("overwrite").partitionBy(column).parquet(path)


def replace_months(df: DataFrame, path: str, column: str = MONTH_COLUMN) -> None:
    """Replace only the months present in ``df``; other months stay as they are."""
    df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def read_months(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table with its month column typed as in ``schema``."""
    return spark.read.schema(schema).parquet(path)


def read_month(spark: SparkSession, path: str, schema: T.StructType, month, column: str = MONTH_COLUMN) -> DataFrame:
    """The rows of one month (``None`` for the NULL month), reading only its folder."""
    table = read_months(spark, path, schema)
    cond = F.col(column).isNull() if month is None else F.col(column) == F.lit(month).cast(schema[column].dataType)
    return table.where(cond)


def rows_per_month(table: DataFrame, column: str = MONTH_COLUMN) -> DataFrame:
    """One row per month present (NULL included) with its row count."""
    return table.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
