"""Session helpers: a local session for development and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``; it must be shared storage visible to every
executor, so that a lost executor never takes a written step with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "skyledger", cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with the settings the jobs expect (UTC clock, AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a ``_checkpoints`` folder under the SQL
    warehouse (the cluster's shared table storage) is set as the checkpoint
    directory, never a machine-local temporary folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            root = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/skyledger/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used before a result is both counted (to prove a broadcast bound) and
    joined, so the source is not scanned twice.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


class IterationState:
    """Holds the state of an iterative job between steps.

    Each step's result is persisted (memory, spilling to disk) and the
    previous one released; every ``every`` steps the lineage is cut with a
    reliable checkpoint to the shared checkpoint folder, so a lost executor
    recomputes at most ``every`` steps and plans never grow long.
    """

    def __init__(self, every: int = 5):
        self.every = every
        self.step = 0
        self._held: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        from pyspark import StorageLevel

        self.step += 1
        if self.step % self.every == 0:
            checkpoint_root(df.sparkSession)
            kept = df.checkpoint(eager=True)
        else:
            kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._held.append(kept)
        return kept

    def release(self, keep_last: int = 2) -> None:
        """Unpersist all but the newest ``keep_last`` states."""
        while len(self._held) > keep_last:
            self._held.pop(0).unpersist()

    def close(self) -> None:
        for df in self._held:
            df.unpersist()
        self._held.clear()
