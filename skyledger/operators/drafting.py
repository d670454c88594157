"""Drafts of missing column descriptions, for human review.

A draft is composed from the column name (split into words and expanded with
a small glossary of the platform's abbreviations), its data type and, when
the column also exists in the raw flight table, a profile of its values
(non-NULL count, approximate distinct count, smallest and largest value).
Profiles are single-pass aggregates with bounded state (HyperLogLog for the
distinct count), so drafting costs one scan of the flight table however
large it is. Every draft is marked for review before publishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Abbreviations used in column names and the words they stand for.
GLOSSARY = {
    "sched": "scheduled",
    "dep": "departure",
    "arr": "arrival",
    "min": "in minutes",
    "hhmm": "clock time (HH:mm)",
    "icao": "ICAO code",
    "iata": "IATA code",
    "dest": "destination",
    "no": "number",
    "auth": "authorisation",
    "dms": "in degrees, minutes and seconds",
    "m": "in metres",
    "at": "time",
    "ref": "reference",
    "pct": "percent",
    "obt": "wide table",
}


def value_profiles(table: DataFrame) -> DataFrame:
    """Per column of ``table``: non-NULL values, approximate distinct values,
    smallest and largest value (as text), from one aggregation."""
    aggs = []
    for c in table.columns:
        v = F.col(c).cast("string")
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.approx_count_distinct(v, 0.05).alias(f"{c}__d"),
            F.min(v).alias(f"{c}__lo"),
            F.max(v).alias(f"{c}__hi"),
        ]
    one = table.agg(*aggs)
    rows = F.explode(
        F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__n").alias("non_null"),
                F.col(f"{c}__d").alias("distinct_approx"),
                F.col(f"{c}__lo").alias("lowest"),
                F.col(f"{c}__hi").alias("highest"),
            )
            for c in table.columns
        ])
    ).alias("p")
    return one.select(rows).select("p.*")


def draft_descriptions(undocumented: DataFrame, profiles: DataFrame) -> DataFrame:
    """A draft description per undocumented column (columns table_schema,
    table_name, column_name, data_type), using the value profile of a
    same-named profiled column when there is one."""
    glossary = F.create_map(*[x for k, v in GLOSSARY.items() for x in (F.lit(k), F.lit(v))])
    parts = F.split(F.col("column_name"), "_")
    spelled = F.array_join(F.transform(parts, lambda p: F.coalesce(glossary[p], p)), " ")
    # One profile row per column of the flight table: a fixed, small lookup.
    joined = undocumented.join(F.broadcast(profiles), "column_name", "left")
    profile = F.when(
        F.col("non_null").isNotNull(),
        F.format_string(
            " In the raw flight table: %d values, about %d distinct, from '%s' to '%s'.",
            F.col("non_null"), F.col("distinct_approx"), F.col("lowest"), F.col("highest"),
        ),
    ).otherwise(F.lit(""))
    draft = F.concat(
        F.upper(F.substring(spelled, 1, 1)), F.substring(spelled, 2, 1000),
        F.lit(" ("), F.lower(F.col("data_type")), F.lit(")."), profile,
    )
    return joined.select(
        "table_schema", "table_name", "column_name", "data_type",
        draft.alias("draft_description"), F.lit(True).alias("needs_review"),
    )
