"""Profiles and reconciliations that show what typing kept and lost.

Each profile is a single aggregation pass over its input (partial aggregation
per task), reshaped afterwards into one row per column or check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.config import NULL_TIME_TEXT, TIME_COLUMNS
from skyledger.functions import lenient_timestamp

PLAIN_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
FRACTION_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,9}$"


def _melt(df: DataFrame, columns: Sequence[str], value_name: str = "value") -> DataFrame:
    """One row per input row and column: (column_name, value)."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias(value_name)) for c in columns])
    ).alias("p")
    return df.select(pairs).select("p.*")


def per_column_counts(df: DataFrame, columns: Sequence[str], measures: Mapping[str, callable]) -> DataFrame:
    """For each column c, the aggregates ``measures[name](col(c))``, computed in
    one pass and returned as one row per column (column_name first)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        for name, fn in measures.items():
            aggs.append(fn(F.col(c)).alias(f"__{i}_{name}"))
    totals = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    *[F.col(f"__{i}_{name}").alias(name) for name in measures],
                )
                for i, c in enumerate(columns)
            ]
        )
    ).alias("r")
    return totals.select(F.col("__rows").alias("rows"), rows).select("r.column_name", "rows", *[f"r.{n}" for n in measures])


def sentinel_profile(raw: DataFrame, columns: Sequence[str] = TIME_COLUMNS) -> DataFrame:
    """Rows, real NULLs, the text 'null' and values containing a dot, per raw
    time column."""
    return per_column_counts(
        raw,
        columns,
        {
            "real_nulls": lambda c: F.count_if(c.isNull()),
            "null_text": lambda c: F.count_if(c == F.lit(NULL_TIME_TEXT)),
            "with_dot": lambda c: F.count_if(c.contains(".")),
        },
    )


def cast_success_profile(typed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-NULL count of each typed or derived column, with the row total."""
    out = per_column_counts(typed, columns, {"non_null": lambda c: F.count(c)})
    return out.select("column_name", "non_null", F.col("rows").alias("total"))


def time_shape(c: Column) -> Column:
    """The text shape of a raw time value."""
    return (
        F.when(c.isNull(), F.lit("null_value"))
        .when(c == F.lit(NULL_TIME_TEXT), F.lit("null_text"))
        .when(c.rlike(r"^\s*$"), F.lit("empty"))
        .when(c.rlike(PLAIN_TIME_SHAPE), F.lit("plain"))
        .when(c.rlike(FRACTION_TIME_SHAPE), F.lit("fraction"))
        .otherwise(F.lit("other"))
    )


def timestamp_format_profile(raw: DataFrame, columns: Sequence[str] = TIME_COLUMNS) -> DataFrame:
    """Count raw time values per column and text shape, with how many of them
    the typing step turns into a time."""
    melted = _melt(raw, columns)
    v = F.col("value")
    return melted.groupBy("column_name", time_shape(v).alias("shape")).agg(
        F.count(F.lit(1)).alias("values"),
        F.count_if(lenient_timestamp(v).isNotNull()).alias("parsed"),
    )


def count_reconciliation(pairs: Mapping[str, tuple[Sequence[DataFrame], DataFrame]]) -> DataFrame:
    """For each target name, the sum of its input row counts against its output
    row count. All counts come from one union of column-free scans."""
    parts = []
    for name, (inputs, output) in pairs.items():
        for src in inputs:
            parts.append(src.select(F.lit(name).alias("target"), F.lit(1).alias("s"), F.lit(0).alias("t")))
        parts.append(output.select(F.lit(name).alias("target"), F.lit(0).alias("s"), F.lit(1).alias("t")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    order = {name: i for i, name in enumerate(pairs)}
    counted = union.groupBy("target").agg(
        F.sum("s").cast("long").alias("source_rows"), F.sum("t").cast("long").alias("target_rows")
    )
    rank = F.create_map(*[x for n, i in order.items() for x in (F.lit(n), F.lit(i))])
    return (
        counted.withColumn("difference", F.col("target_rows") - F.col("source_rows"))
        .withColumn("matches", F.col("difference") == 0)
        .orderBy(rank[F.col("target")])
    )


def key_coverage(df: DataFrame, key: str, by: str) -> DataFrame:
    """Rows and rows with a non-NULL, non-empty key, per value of ``by``
    (no trimming: a blank key counts as present)."""
    k = F.col(key)
    return (
        df.groupBy(by)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(k.isNotNull() & (k != "")).alias("with_code"))
        .orderBy(by)
    )
