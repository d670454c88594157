"""Questions about paths, answered by the file system that holds them.

Every path, with or without a scheme, resolves through Hadoop's file system
layer exactly as Spark's readers and writers resolve it, so a path means the
same storage here and there. Only a definite "no such file" counts as absent;
any other error (permissions, network) reaches the caller.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there."""
    file_system, hadoop_path = _resolve(spark, path)
    return bool(file_system.exists(hadoop_path))


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself in this run."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.delete(hadoop_path, True)


def subfolders(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(name, path) of the folders in a folder."""
    file_system, hadoop_path = _resolve(spark, path)
    found = [status for status in file_system.listStatus(hadoop_path) if status.isDirectory()]
    return sorted((status.getPath().getName(), status.getPath().toString()) for status in found)
