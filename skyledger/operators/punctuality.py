"""Punctuality reports over the wide flight table.

Every report is one grouped aggregation with map-side partial aggregation, so
a hot airline, airport or hour costs one partial row per task, never a group
held in one place. Averages skip NULL delays, and a NULL on-time flag is never
counted as late: rates divide by the rows where the flag is known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rate(flag: str) -> Column:
    """Rows with ``flag`` true over rows with it non-NULL; NULL when none."""
    return F.try_divide(F.count_if(F.col(flag)), F.count(F.col(flag))).cast("double")


def punctuality_measures() -> list[Column]:
    """Volume, cancellations, mean delays and on-time rates of a group of legs."""
    return [
        F.count(F.lit(1)).alias("legs"),
        F.count_if(F.col("is_completed")).alias("completed_legs"),
        F.count_if(F.col("is_cancelled")).alias("cancelled_legs"),
        (F.count_if(F.col("is_cancelled")) / F.count(F.lit(1))).cast("double").alias("cancel_rate"),
        F.avg("dep_delay_min").cast("double").alias("avg_dep_delay"),
        F.avg("arr_delay_min").cast("double").alias("avg_arr_delay"),
        rate("dep_on_time").alias("dep_on_time_rate"),
        rate("arr_on_time").alias("arr_on_time_rate"),
    ]


MEASURE_COLUMNS = (
    "legs", "completed_legs", "cancelled_legs", "cancel_rate",
    "avg_dep_delay", "avg_arr_delay", "dep_on_time_rate", "arr_on_time_rate",
)


def punctuality_by(wide: DataFrame, keys: Sequence[str], labels: Sequence[str] = ()) -> DataFrame:
    """The punctuality measures per value of ``keys`` (NULL is its own group).
    ``labels`` are columns constant per key, carried along."""
    label_aggs = [F.max(c).alias(c) for c in labels]
    out = wide.groupBy(*keys).agg(*label_aggs, *punctuality_measures())
    return out.select(*keys, *labels, *MEASURE_COLUMNS)


def delay_by_hour(wide: DataFrame) -> DataFrame:
    """Legs, mean departure delay and on-time rate per scheduled hour."""
    return (
        wide.where(F.col("sched_hour").isNotNull())
        .groupBy("sched_hour")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.avg("dep_delay_min").cast("double").alias("avg_dep_delay"),
            rate("dep_on_time").alias("dep_on_time_rate"),
        )
        .orderBy("sched_hour")
    )


def critical_hours(hourly: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` hours with the highest mean departure delay (ties to the lower
    hour). The input has at most 24 rows."""
    w = Window.orderBy(F.col("avg_dep_delay").desc(), F.col("sched_hour").asc())
    return (
        hourly.where(F.col("avg_dep_delay").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("rank", "sched_hour", "legs", "avg_dep_delay", "dep_on_time_rate")
        .orderBy("rank")
    )


def weekday_hour_grid(wide: DataFrame) -> DataFrame:
    """Legs, mean departure delay and on-time rate per weekday and hour."""
    return (
        wide.where(F.col("sched_hour").isNotNull())
        .groupBy("weekday", "sched_hour")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.avg("dep_delay_min").cast("double").alias("avg_dep_delay"),
            rate("dep_on_time").alias("dep_on_time_rate"),
        )
    )


def airport_punctuality(wide: DataFrame, role: str) -> DataFrame:
    """Departure (role 'origin') or arrival (role 'dest') punctuality per
    airport, ordered by legs descending, then code."""
    side = "dep" if role == "origin" else "arr"
    code = F.col(role)
    return (
        wide.where(code.isNotNull() & (code != ""))
        .groupBy(code.alias("airport_icao"))
        .agg(
            F.max(f"{role}_airport_name").alias("airport_name"),
            F.max(f"{role}_country").alias("airport_country"),
            F.count(F.lit(1)).alias("legs"),
            (F.count_if(F.col("is_cancelled")) / F.count(F.lit(1))).cast("double").alias("cancel_rate"),
            F.avg(f"{side}_delay_min").cast("double").alias("avg_delay"),
            rate(f"{side}_on_time").alias("on_time_rate"),
        )
        .orderBy(F.col("legs").desc(), F.col("airport_icao"))
    )


def worst_routes(wide: DataFrame, k: int = 10, min_legs: int = 50) -> DataFrame:
    """Routes with the worst mean arrival delay among routes with at least
    ``min_legs`` measured legs. The ranking window runs over one row per route
    after aggregation and keeps only k rows per task before its exchange."""
    per_route = (
        wide.where(F.col("route_icao").isNotNull())
        .groupBy("route_icao")
        .agg(
            F.max("route_municipalities").alias("route_municipalities"),
            F.count(F.lit(1)).alias("legs"),
            F.count("arr_delay_min").alias("measured"),
            F.avg("arr_delay_min").cast("double").alias("avg_arr_delay"),
        )
        .where(F.col("measured") >= min_legs)
    )
    w = Window.orderBy(F.col("avg_arr_delay").desc(), F.col("route_icao").asc())
    return (
        per_route.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("rank", "route_icao", "route_municipalities", "legs", "measured", "avg_arr_delay")
        .orderBy("rank")
    )


def recovery_breakdown(wide: DataFrame, late_min: int = 15) -> DataFrame:
    """Among legs that recovered minutes in flight, how many still arrived late."""
    arr = F.col("arr_delay_min")
    return wide.where(F.col("recovered_min") > 0).agg(
        F.count(F.lit(1)).alias("recovered_legs"),
        F.count_if(arr <= 0).alias("arrived_early_or_on_schedule"),
        F.count_if(arr > 0).alias("arrived_late"),
        F.count_if(arr > late_min).alias("late_over_15"),
    )


def null_flags_by_status(wide: DataFrame) -> DataFrame:
    """Legs, NULL departure on-time flags and NULL months per status."""
    return wide.groupBy("status").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(F.col("dep_on_time").isNull()).alias("null_dep_on_time"),
        F.count_if(F.col("month_ref").isNull()).alias("null_month"),
    )


def airport_daily_movements(wide: DataFrame) -> DataFrame:
    """Scheduled departures and arrivals per airport and day. Each leg yields up
    to two movements (one per side) from a single scan."""
    sides = F.explode(
        F.array(
            F.struct(F.col("origin").alias("code"), F.col("sched_dep").cast("date").alias("day"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
            F.struct(F.col("dest").alias("code"), F.col("sched_arr").cast("date").alias("day"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
        )
    ).alias("m")
    moves = wide.select(sides).select("m.*").where(
        F.col("code").isNotNull() & (F.col("code") != "") & F.col("day").isNotNull()
    )
    return moves.groupBy(F.col("code").alias("airport_icao"), "day").agg(
        F.sum("dep").cast("long").alias("departures"),
        F.sum("arr").cast("long").alias("arrivals"),
        F.count(F.lit(1)).alias("movements"),
    )


def airport_peak_hour(wide: DataFrame) -> DataFrame:
    """Each origin airport's busiest scheduled hour and its share of departures.
    Aggregates to (airport, hour) first, so the per-airport choice runs over at
    most 24 rows per airport."""
    code = F.col("origin")
    per_hour = (
        wide.where(code.isNotNull() & (code != "") & F.col("sched_hour").isNotNull())
        .groupBy(code.alias("airport_icao"), "sched_hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_hour.groupBy("airport_icao").agg(
        F.sum("n").cast("long").alias("departures"),
        F.max_by("sched_hour", F.struct(F.col("n"), -F.col("sched_hour"))).alias("peak_hour"),
        F.max("n").alias("peak_departures"),
    ).select(
        "airport_icao",
        "departures",
        F.col("peak_hour").cast("int"),
        "peak_departures",
        (F.col("peak_departures") / F.col("departures")).cast("double").alias("peak_share"),
    )


def delay_histogram(wide: DataFrame, width: int = 15) -> DataFrame:
    """Departure and arrival delays in ``width``-minute buckets, with each
    bucket's share of that kind's non-NULL delays."""
    kinds = F.explode(
        F.array(
            F.struct(F.lit("dep").alias("kind"), F.col("dep_delay_min").alias("delay")),
            F.struct(F.lit("arr").alias("kind"), F.col("arr_delay_min").alias("delay")),
        )
    ).alias("k")
    buckets = (
        wide.select(kinds)
        .select("k.*")
        .where(F.col("delay").isNotNull())
        .groupBy("kind", (F.floor(F.col("delay") / width) * width).cast("int").alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("legs"))
    )
    # At most a few hundred buckets per kind reach this window.
    total = F.sum("legs").over(Window.partitionBy("kind"))
    return buckets.withColumn("share", (F.col("legs") / total).cast("double"))


def scheduled_block_time(wide: DataFrame) -> DataFrame:
    """Scheduled block time (sched_arr - sched_dep, whole minutes toward zero)
    per route."""
    block = F.timestamp_diff("MINUTE", F.col("sched_dep"), F.col("sched_arr")).cast("int")
    rows = wide.where(
        F.col("route_icao").isNotNull() & F.col("sched_dep").isNotNull() & F.col("sched_arr").isNotNull()
    ).select("route_icao", block.alias("block_min"))
    return rows.groupBy("route_icao").agg(
        F.count(F.lit(1)).alias("legs"),
        F.avg("block_min").cast("double").alias("avg_block_min"),
        F.min("block_min").alias("min_block_min"),
        F.max("block_min").alias("max_block_min"),
        F.count_if(F.col("block_min") <= 0).alias("nonpositive"),
    )


def recovered_minutes_by_route(wide: DataFrame, late_min: int = 15) -> DataFrame:
    """Mean recovered minutes per route and how often any time is recovered."""
    rec = F.col("recovered_min")
    return (
        wide.where(F.col("route_icao").isNotNull() & rec.isNotNull())
        .groupBy("route_icao")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.avg(rec).cast("double").alias("avg_recovered_min"),
            (F.count_if(rec > 0) / F.count(F.lit(1))).cast("double").alias("recovered_share"),
            (F.count_if((rec > 0) & (F.col("arr_delay_min") > late_min)) / F.count(F.lit(1)))
            .cast("double")
            .alias("still_late_share"),
        )
    )


def route_monthly_trend(wide: DataFrame) -> DataFrame:
    """Per route and reference month: legs, departure and arrival on-time
    rates, and the change of the departure rate from the route's previous
    month with data. The lag window runs over the aggregated rows, at most one
    per month for each route."""
    monthly = (
        wide.where(F.col("route_icao").isNotNull() & F.col("month_ref").isNotNull())
        .groupBy("route_icao", "month_ref")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            rate("dep_on_time").alias("dep_on_time_rate"),
            rate("arr_on_time").alias("arr_on_time_rate"),
        )
    )
    previous = F.lag("dep_on_time_rate").over(Window.partitionBy("route_icao").orderBy("month_ref"))
    return monthly.withColumn("dep_rate_change", (F.col("dep_on_time_rate") - previous).cast("double"))
