"""Continuous ingest of monthly flight files as they land.

A Structured Streaming text source watches the landing folder and records
which files it has handed over in its checkpoint, so a restarted job resumes
without loss or repeats. Each micro-batch names its new files; they are read
with the batch file reader (header check per file, preamble and header
dropped by position) and appended to the raw table under the batch's id with
dynamic partition overwrite, so a replayed batch rewrites only itself. A file
landing again under a name already loaded is skipped.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.ingest import FLIGHT_RAW_COLUMNS, read_flight_files
from skyledger.sources.paths import path_exists


def landed_files(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of the paths of files landing in ``landing``, oldest first."""
    return (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing)
        .select(F.col("_metadata.file_path").alias("path"))
    )


class FileIngest:
    """``foreachBatch`` sink loading each batch's new flight files."""

    def __init__(self, table_path: str):
        self.table_path = table_path
        self.log_path = f"{table_path.rstrip('/')}_files"

    def loaded_names(self, spark: SparkSession, before_batch: int) -> set[str]:
        """Names of the files that earlier batches loaded, from a small log."""
        if not path_exists(spark, self.log_path):
            return set()
        log = spark.read.schema("source_file string, batch_id long").parquet(self.log_path)
        return {r[0] for r in log.where(F.col("batch_id") < before_batch).select("source_file").distinct().collect()}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        paths = sorted({r["path"] for r in batch.select("path").distinct().collect()})
        done = self.loaded_names(spark, batch_id)
        todo = [p for p in paths if posixpath.basename(p) not in done]
        if not todo:
            return
        names = spark.createDataFrame([(posixpath.basename(p),) for p in todo], "source_file string").coalesce(1)
        # The log comes last: a batch that fails before it is loaded again whole.
        for rows, path in ((read_flight_files(spark, todo), self.table_path), (names, self.log_path)):
            (
                rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(path)
            )

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.table_path).select(*FLIGHT_RAW_COLUMNS)
