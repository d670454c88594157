"""Intermediate tables of one run, on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import work_folder
from skyledger.sources.paths import remove_own


class Scratch:
    """Tables written once and read by later steps, in a fresh folder under
    the one that ``spark.checkpoint.dir`` names. They outlive lost executors.
    Leaving the ``with`` block removes every table except those in ``keep``,
    which the returned DataFrames still read."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_folder(spark, name)
        self.keep: set[str] = set()
        self._made: list[str] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_error) -> None:
        for name in list(self._made):
            if name not in self.keep:
                self.drop(name)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def folder(self, name: str, keep: bool = False) -> str:
        """Path of a folder that the caller fills; removed or kept like a table."""
        self._made.append(name)
        if keep:
            self.keep.add(name)
        return self.path(name)

    def store(self, df: DataFrame, name: str, keep: bool = False) -> DataFrame:
        """Write ``df`` as table ``name`` and return the written table."""
        df.write.parquet(self.path(name))
        self._made.append(name)
        if keep:
            self.keep.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, name: str) -> None:
        remove_own(self.spark, self.path(name))
        self._made.remove(name)
