"""A folder of named Parquet tables on shared storage.

Writes replace a table whole (``overwrite``) and return a DataFrame over what
was written, so later steps read the stored result instead of recomputing its
lineage. Parquet overwrite is idempotent but not atomic; versioned tables
(see ``versions``) add atomic visibility.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.session import work_folder

log = logging.getLogger(__name__)


class TableStore:
    """Named tables stored as Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_written: dict[str, int] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, name: str = "tables") -> "TableStore":
        """A fresh store under the session's shared checkpoint folder."""
        return cls(spark, work_folder(spark, name))

    def path(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def overwrite(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace table ``name`` (data and schema) with ``df``; return it read
        back. The number of rows written is observed during the write (no
        second pass) and kept in ``rows_written[name]``."""
        observation = Observation(f"write_{name}")
        writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self.rows_written[name] = observation.get["rows"]
        log.info("wrote %d rows to %s", self.rows_written[name], name)
        if partition_by:
            return self.read(name, df.schema).select(*df.columns)
        return self.read(name)

    def read(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))
