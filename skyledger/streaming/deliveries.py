"""Continuous processing of flight deliveries.

Deliveries (files of raw flight rows) land in a folder; a Structured
Streaming file source picks them up in arrival order and records its progress
in a checkpoint folder, so a stopped job resumes where it left off. Each
micro-batch is handled in ``foreachBatch`` and written to the ``batch_id=N``
folder of its stores: replaying a batch after a failure rewrites exactly that
batch's output, so nothing is lost or doubled.

Batches are short, so compiling counts. What differs between them (their id and
time) is kept out of the expressions, and Spark then runs the code that it
compiled for the first batches again.

* ``FactUpsert`` keeps the flight fact current: a batch's legs are typed and
  enriched as in the batch fact, and a leg whose eleven-column key (NULLs
  equal) is already stored by an earlier batch is not inserted again. The
  fact store is partitioned by batch and month, and the key lookup reads only
  the months the batch touches.
* The same sink keeps hourly partial sums for the legs it inserts, so the
  hourly punctuality view counts each distinct leg once, however late or
  often it is delivered.
* ``QuarantineAppend`` types, flags and checks each batch and appends the
  failing rows to the quarantine store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skyledger.config import DEFAULT_POLICY, LEG_KEY, PunctualityPolicy
from skyledger.functions import month_start
from skyledger.operators import conform, model, quality
from skyledger.sources.paths import path_exists
from skyledger.sources.tables import spread

HOURLY_SUMS = ("legs", "delay_sum", "delay_count", "on_time", "on_time_known")


def delivery_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Raw flight rows from Parquet deliveries landing in ``landing``, oldest
    first, ``files_per_batch`` deliveries per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/batch_id={batch_id}")


def _stamped(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with the current time in ``columns``. The time is part of the code
    that Spark generates, so only a short last step may hold it: counting the
    rows parts that step from all earlier ones."""
    rows = df.drop(*columns).observe("batch", F.count(F.lit(1)).alias("rows"))
    return rows.withColumns({column: F.current_timestamp() for column in columns}).select(*df.columns)


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None


def _stored_schema(columns: T.StructType) -> T.StructType:
    """``columns`` of the fact with those that its folders are named after."""
    folders = {"month_ref": T.TimestampNTZType(), "batch_id": T.LongType()}
    return T.StructType([f for f in columns if f.name not in folders] + [T.StructField(*f) for f in folders.items()])


class FactUpsert:
    """``foreachBatch`` sink merging delivered legs into a fact store by key."""

    def __init__(
        self,
        root: str,
        survivors: DataFrame,
        codes: DataFrame,
        policy: PunctualityPolicy = DEFAULT_POLICY,
        broadcast_lookups: bool = False,
    ):
        self.fact_path = f"{root.rstrip('/')}/fact"
        self.hourly_path = f"{root.rstrip('/')}/hourly"
        self.survivors = survivors
        self.codes = codes
        self.policy = policy
        self.broadcast_lookups = broadcast_lookups

    def _unseen(self, legs: DataFrame, batch_id: int) -> DataFrame:
        """The distinct leg keys of a delivery that no earlier batch stored. One
        aggregation over both takes out repeats and known legs together."""
        spark = legs.sparkSession
        stored = _read_or_none(spark, self.fact_path, _stored_schema(legs.schema))
        if stored is None:
            return legs
        # The months of one delivery are few; reading only those
        # partitions bounds the key lookup by the delivery, not the fact.
        month = month_start(F.col("sched_dep").cast("date"))
        months = [r[0] for r in legs.select(month.alias("month")).distinct().collect()]
        known = [m for m in months if m is not None]
        in_months = F.col("month_ref").isin(known) if known else F.lit(False)
        if None in months:
            in_months = in_months | F.col("month_ref").isNull()
        earlier = stored.where((F.col("batch_id") < batch_id) & in_months).select(*LEG_KEY, F.lit(True).alias("stored"))
        both = legs.withColumn("stored", F.lit(False)).unionByName(earlier)
        return both.groupBy(*LEG_KEY).agg(F.bool_or("stored").alias("stored")).where("NOT stored").drop("stored")

    def __call__(self, raw_batch: DataFrame, batch_id: int) -> None:
        spark = raw_batch.sparkSession
        typed = conform.silver_flights(spread(raw_batch)).select(*LEG_KEY).persist()
        try:
            new = model.flight_fact(
                self._unseen(typed, batch_id), self.survivors, self.codes, self.policy, check_codes=False, broadcast=self.broadcast_lookups
            )
            _write_batch(_stamped(new, "processed_at"), self.fact_path, batch_id, ("month_ref",))
        finally:
            typed.unpersist()
        written = spark.read.schema(_stored_schema(new.schema)).parquet(self.fact_path).where(F.col("batch_id") == batch_id)
        _write_batch(hourly_partials(written), self.hourly_path, batch_id)

    def fact(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The merged fact (without the batch id)."""
        return spark.read.schema(_stored_schema(schema)).parquet(self.fact_path).select(*schema.fieldNames())

    def hourly(self, spark: SparkSession) -> DataFrame:
        """Hourly departure punctuality over every leg merged so far."""
        return hourly_view(spark.read.parquet(self.hourly_path))


def hour_start(ts: str) -> Column:
    """The wall-clock hour starting at or before a ``timestamp_ntz``, built from
    its fields so no session time zone (or daylight-saving shift) is involved."""
    c = F.col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def hourly_partials(legs: DataFrame) -> DataFrame:
    """Per scheduled clock hour, additive sums over the given distinct legs."""
    return (
        legs.where(F.col("sched_dep").isNotNull())
        .groupBy(hour_start("sched_dep").alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.sum("dep_delay_min").cast("long").alias("delay_sum"),
            F.count("dep_delay_min").alias("delay_count"),
            F.count_if(F.col("dep_on_time")).alias("on_time"),
            F.count("dep_on_time").alias("on_time_known"),
        )
    )


def hourly_view(partials: DataFrame) -> DataFrame:
    """Combine partial sums into legs, mean delay and on-time rate per hour."""
    summed = partials.groupBy("window_start").agg(*[F.sum(c).cast("long").alias(c) for c in HOURLY_SUMS])
    return summed.select(
        "window_start",
        "legs",
        F.try_divide(F.col("delay_sum"), F.col("delay_count")).cast("double").alias("avg_dep_delay"),
        F.try_divide(F.col("on_time"), F.col("on_time_known")).cast("double").alias("dep_on_time_rate"),
    )


class QuarantineAppend:
    """``foreachBatch`` sink appending each batch's failing rows to the quarantine store."""

    def __init__(self, root: str, airports: DataFrame, national: DataFrame, foreign: DataFrame, broadcast_lookups: bool = False):
        self.path = f"{root.rstrip('/')}/quarantine"
        self.airports = airports
        self.national = national
        self.foreign = foreign
        self.broadcast_lookups = broadcast_lookups

    def __call__(self, raw_batch: DataFrame, batch_id: int) -> None:
        silver = conform.silver_flights(spread(raw_batch))
        flagged = quality.reference_flags(
            silver, self.airports, self.national, self.foreign, broadcast=self.broadcast_lookups
        )
        _write_batch(_stamped(quality.quarantine(flagged), "transformed_at", "quarantined_at"), self.path, batch_id)

    def table(self, spark: SparkSession) -> DataFrame:
        stored = spark.read.parquet(self.path)
        return stored.drop("batch_id")


def run_until_caught_up(stream: DataFrame, sink, checkpoint: str) -> StreamingQuery:
    """Process everything that has landed, then stop; progress is kept in
    ``checkpoint`` so the next run resumes after the last completed batch."""
    query = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query

