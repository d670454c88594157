"""Jobs on how flights follow each other: clocks, rotations, service periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.config import LEG_KEY
from skyledger.functions import lenient_timestamp
from skyledger.operators import clocks, conform, model, rotations, service
from skyledger.operators.joins import MAX_BROADCAST_ROWS
from skyledger.plans.model import FlightModel
from skyledger.sources.tables import spread


def _few_offsets(flights: FlightModel) -> bool:
    return flights.raw.airport_clock_offsets.count() <= MAX_BROADCAST_ROWS


def flight_utc_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed leg with its times in UTC, so that block times and the order
    of departure and arrival also hold across time zones."""
    flights = FlightModel(spark, folder)
    legs = flights.silver_flights.select(*LEG_KEY, "source_file")
    timed = clocks.elapsed(clocks.with_utc_times(legs, flights.raw.airport_clock_offsets, broadcast=_few_offsets(flights)))
    return timed.select(
        *legs.columns, *[f"{t}_utc" for t in clocks.UTC_TIMES], "sched_block_min", "actual_block_min", "sched_order_ok", "actual_order_ok"
    )


def aircraft_delay_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Completed legs in the order in which each aircraft flew them, with the
    part of their delay that comes from the aircraft's late arrival."""
    flights = FlightModel(spark, folder)
    legs = flights.flight_fact.where("is_completed").select(*LEG_KEY, "dep_delay_min", "arr_delay_min")
    assigned = flights.raw.aircraft_assignments.withColumn("sched_dep", lenient_timestamp("sched_dep"))
    legs = legs.join(rotations.latest_assignments(assigned), list(rotations.ASSIGNED_LEG))
    timed = clocks.with_utc_times(legs, flights.raw.airport_clock_offsets, ("sched_dep",), broadcast=_few_offsets(flights))
    found = rotations.delay_propagation(timed.where("sched_dep_utc IS NOT NULL"))
    return found.select(*LEG_KEY, "registration", "dep_delay_min", "connected", "knock_on_min", "cascade_depth")


def airport_turnaround_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Departure punctuality after late and after punctual arrivals of the same
    flight number, per airport."""
    raw = FlightModel(spark, folder).raw
    typed = conform.silver_flights(spread(raw.flight_legs.unionByName(raw.multistop_legs)))
    legs = model.outcome_flags(model.mask_implausible(conform.delay_metrics(model.distinct_legs(typed))))
    return rotations.turnaround_punctuality(rotations.with_inbound(legs))


def route_service_periods(spark: SparkSession, folder: str) -> DataFrame:
    """When each airline started, paused and stopped flying each route."""
    return service.service_periods(FlightModel(spark, folder).flight_fact.where("is_completed"))


def airport_disruption_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which an airport's departures broke down against its own usual level."""
    return service.disruption_days(FlightModel(spark, folder).report_input())
