"""Service over time: periods in which routes were flown, and days on which an
airport's departures broke down. Legs are counted per day first; windows only
run over those counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def service_periods(legs: DataFrame, pause_days: int = 30) -> DataFrame:
    """The periods in which each airline served each route. A new period starts
    when more than ``pause_days`` days lie between two dates of flights. Legs
    need an airline, a route and a date; others are left out."""
    known = legs.where("airline IS NOT NULL AND route IS NOT NULL AND sched_dep_date IS NOT NULL")
    days = known.groupBy("airline", "route", "sched_dep_date").agg(F.count(F.lit(1)).alias("legs"))
    in_order = Window.partitionBy("airline", "route").orderBy("sched_dep_date")
    gap = F.date_diff("sched_dep_date", F.lag("sched_dep_date").over(in_order))
    days = days.withColumn("gap", gap).withColumn("starts", F.coalesce((F.col("gap") > pause_days).cast("int"), F.lit(1)))
    days = days.withColumn("period_no", F.sum("starts").over(in_order).cast("int"))
    return days.groupBy("airline", "route", "period_no").agg(
        F.min("sched_dep_date").alias("first_date"),
        F.max("sched_dep_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.sum("legs").alias("legs"),
        F.max(F.when(F.col("starts") == 1, F.col("gap"))).alias("pause_days"),
    )


def disruption_days(legs: DataFrame, late_min: int = 60, least_legs: int = 10, times: int = 2, usual_days: int = 28) -> DataFrame:
    """Days on which the share of disrupted departures (cancelled, or more than
    ``late_min`` minutes late) was over ``times`` the airport's share in the
    ``usual_days`` calendar days before. Days without legs add nothing to the
    usual level; an airport's first day has none and never appears."""
    known = legs.where("sched_dep_date IS NOT NULL AND coalesce(origin, '') != ''")
    disrupted = F.coalesce(F.col("is_cancelled"), F.lit(False)) | F.coalesce(F.col("dep_delay_min") > late_min, F.lit(False))
    days = known.groupBy(F.col("origin").alias("airport_icao"), F.col("sched_dep_date").alias("day")).agg(
        F.count(F.lit(1)).alias("legs"), F.count_if(disrupted).alias("disrupted")
    )
    before = Window.partitionBy("airport_icao").orderBy(F.unix_date("day")).rangeBetween(-usual_days, -1)
    days = days.withColumns({f"usual_{c}": F.sum(c).over(before) for c in ("legs", "disrupted")})
    worse = F.col("disrupted") * F.col("usual_legs") > times * F.col("usual_disrupted") * F.col("legs")
    return days.where((F.col("legs") >= least_legs) & worse)
