"""Bounded-memory estimates and robust statistics over legs.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``) and
distinct counts HyperLogLog++ (``approx_count_distinct``): both aggregate
partially per task, so a hot airline costs one small sketch per task.

Route outliers need an exact lower median and median absolute deviation. The
masked delays are integers in a fixed range, so each route's delays are first
reduced to a histogram (route, delay, count) with map-side combine; the
order statistics are then read from the cumulative counts of that histogram,
which holds at most a few thousand rows per route however many legs it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import maybe_broadcast


def delay_quantiles(
    wide: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 1_000
) -> DataFrame:
    """Per airline: exact count of measured departure delays and approximate
    quantiles with rank error at most 1/accuracy; each is a value of the data."""
    measured = wide.where(F.col("airline").isNotNull() & F.col("dep_delay_min").isNotNull())
    q = F.percentile_approx("dep_delay_min", list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    out = measured.groupBy("airline").agg(F.count(F.lit(1)).alias("measured"), q.alias("q"))
    return out.select("airline", "measured", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def distinct_flight_numbers(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per airline: exact legs and an estimate of distinct flight numbers with
    relative standard deviation ``rsd``."""
    return (
        flights.where(F.col("airline").isNotNull())
        .groupBy("airline")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.approx_count_distinct("flight_no", rsd).alias("flight_numbers"),
        )
    )


def route_counts(wide: DataFrame) -> DataFrame:
    """Legs per route (NULL route included as one row), partially aggregated
    per task; at most one row per airport pair."""
    return wide.groupBy("route_icao").agg(F.count(F.lit(1)).alias("legs"))


def heavy_routes(counts: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of all legs. The total is one scalar
    summed from the per-route counts."""
    total = counts.agg(F.sum("legs")).first()[0] or 0
    return (
        counts.where(F.col("route_icao").isNotNull() & (F.col("legs") >= F.lit(share * total)))
        .select("route_icao", "legs")
    )


def _kth_smallest(hist: DataFrame, key: str, value: str, count: str, k: str) -> DataFrame:
    """The ``k``-th smallest value per key of a histogram (key, value, count),
    where ``k`` is a column of the histogram constant per key."""
    running = F.sum(count).over(Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    return (
        hist.withColumn("__cum", running)
        .where(F.col("__cum") >= F.col(k))
        .groupBy(key)
        .agg(F.min(value).alias("__kth"))
    )


def measured_route_delays(wide: DataFrame) -> DataFrame:
    """Legs with a route and a departure delay."""
    return wide.where(F.col("route_icao").isNotNull() & F.col("dep_delay_min").isNotNull())


def route_delay_stats(rows: DataFrame, min_legs: int = 20) -> DataFrame:
    """Per route with at least ``min_legs`` measured legs: the lower median
    (the ceil(n/2)-th smallest delay) and the lower median of the absolute
    deviations from it. One row per route."""
    hist = rows.groupBy("route_icao", F.col("dep_delay_min").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    sizes = hist.groupBy("route_icao").agg(F.sum("c").alias("n")).where(F.col("n") >= min_legs)
    sizes = sizes.withColumn("k", F.ceil(F.col("n") / 2))
    hist = hist.join(sizes, "route_icao")
    med = _kth_smallest(hist, "route_icao", "v", "c", "k").withColumnRenamed("__kth", "med")
    dev = (
        hist.join(med, "route_icao")
        .groupBy("route_icao", F.abs(F.col("v") - F.col("med")).alias("d"), "k")
        .agg(F.sum("c").alias("c"))
    )
    mad = _kth_smallest(dev, "route_icao", "d", "c", "k").withColumnRenamed("__kth", "mad")
    return med.join(mad, "route_icao")


def flag_outliers(rows: DataFrame, stats: DataFrame, spread: float = 5.0, broadcast: bool = False) -> DataFrame:
    """Legs more than ``spread`` robust deviations (at least one minute) from
    their route's median."""
    flagged = rows.join(maybe_broadcast(stats, broadcast), "route_icao").where(
        F.abs(F.col("dep_delay_min") - F.col("med")) > spread * F.greatest(F.col("mad"), F.lit(1))
    )
    return flagged.select(
        "route_icao",
        "airline",
        "flight_no",
        "sched_dep",
        "dep_delay_min",
        F.col("med").cast("int").alias("route_median"),
        F.col("mad").cast("int").alias("route_mad"),
    )


def route_delay_outliers(wide: DataFrame, min_legs: int = 20, spread: float = 5.0) -> DataFrame:
    """Legs whose departure delay is more than ``spread`` robust deviations from
    the lower median of their route (routes with at least ``min_legs``
    measured legs): |delay - med| > spread * max(mad, 1)."""
    rows = measured_route_delays(wide)
    return flag_outliers(rows, route_delay_stats(rows, min_legs), spread)
