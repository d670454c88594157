"""Audits over catalog exports: documentation coverage and tags.

They take ordinary DataFrames (a catalog export of any size) and are single
filtered aggregations or projections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROJECT_CATALOG = "flightops"
PUBLISHED_LAYERS = ("silver", "gold")
ALL_LAYERS = ("bronze", "silver", "quality", "gold")


def documentation_coverage(
    columns: DataFrame, catalog: str = PROJECT_CATALOG, schemas: Sequence[str] = PUBLISHED_LAYERS
) -> DataFrame:
    """Per table: columns, columns whose comment is NULL or empty, and the percent
    documented to one decimal (halves away from zero). A blank comment counts
    as documented."""
    comment = F.col("comment")
    per_table = (
        columns.where((F.col("table_catalog") == F.lit(catalog)) & F.col("table_schema").isin(*schemas))
        .groupBy("table_schema", "table_name")
        .agg(
            F.count(F.lit(1)).alias("columns"),
            F.count_if(comment.isNull() | (comment == "")).alias("undocumented"),
        )
    )
    documented = (F.col("columns") - F.col("undocumented")).cast("decimal(20,0)") * 100
    pct = F.round(documented / F.col("columns"), 1).cast("double")
    return per_table.withColumn("pct_documented", pct).orderBy("table_schema", "table_name")


def undocumented_columns(
    columns: DataFrame, catalog: str = PROJECT_CATALOG, schemas: Sequence[str] = ALL_LAYERS
) -> DataFrame:
    """Columns whose comment is NULL ('null'), empty ('empty') or only white
    space ('blank'), ordered by table and position."""
    comment = F.col("comment")
    problem = (
        F.when(comment.isNull(), F.lit("null"))
        .when(comment == "", F.lit("empty"))
        .when(comment.rlike(r"^\s+$"), F.lit("blank"))
    )
    return (
        columns.where((F.col("table_catalog") == F.lit(catalog)) & F.col("table_schema").isin(*schemas))
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("table_schema", "table_name", "column_name", "ordinal_position", "problem")
        .orderBy("table_schema", "table_name", "ordinal_position")
    )


def tag_listing(tags: DataFrame, catalog: str = PROJECT_CATALOG, schema: str = "gold") -> DataFrame:
    """The tags of one layer's tables, sorted by table then tag name (exact,
    binary order)."""
    return (
        tags.where((F.col("catalog_name") == F.lit(catalog)) & (F.col("schema_name") == F.lit(schema)))
        .select("table_name", "tag_name", "tag_value")
        .orderBy("table_name", "tag_name")
    )
