"""Knock-on delays: what a late arrival does to the next departure.

Both views order events in time within a small group (an aircraft, or a flight
number at an airport) and look back one step, so no leg is paired with more
than one other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.config import LEG_KEY
from skyledger.functions import minutes_between

ASSIGNED_LEG = ("airline", "flight_no", "origin", "sched_dep")


def latest_assignments(assignments: DataFrame) -> DataFrame:
    """The registration that was assigned last to each leg; withdrawn ones are
    left out. ``sched_dep`` is typed already."""
    latest = F.max_by("registration", F.struct("assigned_at", "assignment_id")).alias("registration")
    return assignments.groupBy(*ASSIGNED_LEG).agg(latest).where("registration IS NOT NULL")


def delay_propagation(legs: DataFrame, turnaround_min: int = 30) -> DataFrame:
    """Add ``connected``, ``knock_on_min`` and ``cascade_depth`` to the legs of
    aircraft (``registration``, ``sched_dep_utc`` and the fact's columns).

    A leg is connected when the aircraft's leg before it ended at its origin.
    Its knock-on delay is how far that arrival plus ``turnaround_min`` reaches
    beyond the scheduled departure, at most the leg's own delay. The depth
    counts legs in a row with a knock-on delay."""
    flown = Window.partitionBy("registration").orderBy("sched_dep_utc", *[F.col(c).asc_nulls_first() for c in LEG_KEY])
    before = {c: F.lag(c).over(flown) for c in ("dest", "sched_arr", "arr_delay_min")}
    out = legs.withColumns({f"__{c}": value for c, value in before.items()} | {"__n": F.row_number().over(flown)})
    ready = F.timestamp_add("MINUTE", F.col("__arr_delay_min") + turnaround_min, F.col("__sched_arr"))
    late = minutes_between(F.col("sched_dep"), ready)
    out = out.withColumn("connected", F.coalesce(F.col("__dest") == F.col("origin"), F.lit(False)))
    known = F.col("connected") & late.isNotNull() & F.col("dep_delay_min").isNotNull()
    out = out.withColumn("knock_on_min", F.when(known, F.greatest(F.least(late, F.col("dep_delay_min")), F.lit(0))).otherwise(0))
    start = F.max(F.when(F.col("knock_on_min") == 0, F.col("__n"))).over(flown)
    return out.withColumn("cascade_depth", F.col("__n") - start).drop("__n", *[f"__{c}" for c in before])


def with_inbound(legs: DataFrame, within_min: int = 720) -> DataFrame:
    """Add ``inbound_on_time`` to the legs that have an inbound: the last other
    leg of the same airline and flight number that was due at the leg's origin
    up to ``within_min`` minutes before its departure. Other legs are left out.

    Arrivals and departures at an airport are put in one time line; a departure
    takes the last arrival on it. A leg that returns to its own origin could
    find itself there and then takes the arrival before."""
    rest = [c for c in LEG_KEY if c not in ("airline", "flight_no")]
    itself = F.when(F.col("origin") == F.col("dest"), F.struct(*rest))
    group = ("airline", "flight_no", "airport")

    def events(airport: str, time: str, kind: int):
        return legs.select(
            "airline", "flight_no", F.col(airport).alias("airport"), F.col(time).alias("time"), F.lit(kind).alias("departs"),
            "arr_delay_min", "arr_on_time", "dep_on_time", itself.alias("itself"),
        ).where(" AND ".join(f"coalesce({c}, '') != ''" for c in group) + " AND time IS NOT NULL")

    line = [F.col("time"), F.col("departs"), F.col("arr_delay_min").asc_nulls_first()]
    due = Window.partitionBy(*group).orderBy(*line)
    arrival = F.struct("time", "arr_on_time", "itself")
    arrivals = events("dest", "sched_arr", 0).withColumn("last", arrival)
    arrivals = arrivals.withColumn("earlier", F.lag("last").over(due))
    departures = events("origin", "sched_dep", 1)
    both = arrivals.unionByName(departures, allowMissingColumns=True)
    last = F.last(F.when(F.col("departs") == 0, F.struct("last", "earlier")), ignorenulls=True).over(due)
    found = both.withColumn("found", last).where("departs = 1")
    own = F.col("itself").isNotNull() & F.col("found.last.itself").eqNullSafe(F.col("itself"))
    found = found.withColumn("inbound", F.when(own, F.col("found.earlier")).otherwise(F.col("found.last")))
    near = F.col("inbound.time") >= F.timestamp_add("MINUTE", F.lit(-within_min), F.col("time"))
    return found.where(near).select(F.col("airport").alias("origin"), "dep_on_time", F.col("inbound.arr_on_time").alias("inbound_on_time"))


def turnaround_punctuality(followed: DataFrame) -> DataFrame:
    """Departure punctuality per airport, over all legs with an inbound and
    apart for late and punctual ones."""
    on_time = F.col("dep_on_time").cast("double")
    return followed.groupBy(F.col("origin").alias("airport_icao")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(~F.col("inbound_on_time")).alias("late_inbound_legs"),
        F.avg(on_time).alias("dep_on_time_rate"),
        F.avg(F.when(~F.col("inbound_on_time"), on_time)).alias("rate_after_late"),
        F.avg(F.when(F.col("inbound_on_time"), on_time)).alias("rate_after_on_time"),
    )
