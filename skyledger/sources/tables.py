"""Access to the raw tables of one data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "flight_legs",
    "airports",
    "national_airlines",
    "foreign_airlines",
    "operation_codes",
    "catalog_columns",
    "table_tags",
    "lineage_events",
    "multistop_legs",
    "aircraft_assignments",
    "airport_clock_offsets",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the session has task
    slots (a few large unsplittable files) over all of them before CPU-heavy
    work. A scan of many files already has enough splits and is returned as
    it is, with no shuffle added."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


class RawTables:
    """The raw inputs of the flight platform found in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def flight_legs(self) -> DataFrame:
        return self.table("flight_legs")

    @cached_property
    def airports(self) -> DataFrame:
        return self.table("airports")

    @cached_property
    def national_airlines(self) -> DataFrame:
        return self.table("national_airlines")

    @cached_property
    def foreign_airlines(self) -> DataFrame:
        return self.table("foreign_airlines")

    @cached_property
    def operation_codes(self) -> DataFrame:
        return self.table("operation_codes")

    @cached_property
    def catalog_columns(self) -> DataFrame:
        return self.table("catalog_columns")

    @cached_property
    def table_tags(self) -> DataFrame:
        return self.table("table_tags")

    @cached_property
    def lineage_events(self) -> DataFrame:
        return self.table("lineage_events")

    @cached_property
    def multistop_legs(self) -> DataFrame:
        return self.table("multistop_legs")

    @cached_property
    def aircraft_assignments(self) -> DataFrame:
        return self.table("aircraft_assignments")

    @cached_property
    def airport_clock_offsets(self) -> DataFrame:
        return self.table("airport_clock_offsets")
