"""Documentation, tag and lineage audits over the catalog exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import governance as G
from skyledger.operators.drafting import draft_descriptions, value_profiles
from skyledger.operators import lineage as LN
from skyledger.sources.tables import RawTables

PROJECT_PREFIX = "flightops."
DEFAULT_IMPACT_START = "flightops.bronze.flights"


def documentation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per published table, undocumented columns and percent documented."""
    return G.documentation_coverage(RawTables(spark, folder).catalog_columns)


def undocumented_columns_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every project column lacking a description, with the kind of gap."""
    return G.undocumented_columns(RawTables(spark, folder).catalog_columns)


def tag_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Tags of the gold layer's tables."""
    return G.tag_listing(RawTables(spark, folder).table_tags)


def lineage_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct edges written into the project catalog in the last week."""
    return LN.recent_edges(RawTables(spark, folder).lineage_events)


def table_last_lineage_activity(spark: SparkSession, folder: str) -> DataFrame:
    """First and last write, writes, runs and sources per written table."""
    return LN.last_activity(RawTables(spark, folder).lineage_events)


def lineage_downstream_impact(spark: SparkSession, folder: str, start: str = DEFAULT_IMPACT_START) -> DataFrame:
    """Every table downstream of ``start``, with its distance."""
    return LN.downstream(LN.table_edges(RawTables(spark, folder).lineage_events), start)


def lineage_upstream_origins(spark: SparkSession, folder: str, prefix: str = PROJECT_PREFIX) -> DataFrame:
    """Every upstream table and file input of each project table."""
    edges = LN.labelled_edges(RawTables(spark, folder).lineage_events)
    targets = edges.where(F.col("dst").startswith(prefix)).select(F.col("dst").alias("table_name")).distinct()
    return LN.upstream(edges, targets)


def column_description_drafts(spark: SparkSession, folder: str) -> DataFrame:
    """Draft descriptions for the project's undocumented columns, for review."""
    raw = RawTables(spark, folder)
    project = raw.catalog_columns.where(F.col("table_catalog") == F.lit(G.PROJECT_CATALOG))
    gaps = G.undocumented_columns(raw.catalog_columns).join(
        project.select("table_schema", "table_name", "column_name", "data_type"),
        ["table_schema", "table_name", "column_name"],
    )
    return draft_descriptions(gaps, value_profiles(raw.flight_legs))
