"""Jobs over the flight model, each taking a session and the folder of raw
tables and returning the result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import punctuality as P
from skyledger.plans.model import FlightModel


def delay_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """How departure delay and punctuality change through the day."""
    return P.delay_by_hour(FlightModel(spark, folder).report_input())


def critical_hours(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The scheduled hours with the worst mean departure delay."""
    return P.critical_hours(P.delay_by_hour(FlightModel(spark, folder).report_input()), k)


def airline_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, cancellations, delays and on-time rates per airline."""
    out = P.punctuality_by(FlightModel(spark, folder).report_input(), ["airline"], ["airline_name"])
    return out.orderBy(out["legs"].desc(), out["airline"].asc())


def punctuality_by_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Punctuality measures per domestic/international scope."""
    return P.punctuality_by(FlightModel(spark, folder).report_input(), ["flight_scope"])


def punctuality_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Punctuality measures per route."""
    return P.punctuality_by(FlightModel(spark, folder).report_input(), ["route_icao"])


def punctuality_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Punctuality measures per day of the week."""
    return P.punctuality_by(FlightModel(spark, folder).report_input(), ["weekday"])


def punctuality_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Punctuality measures per reference month."""
    return P.punctuality_by(FlightModel(spark, folder).report_input(), ["month_ref"])


def auth_code_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Punctuality measures per authorisation code."""
    return P.punctuality_by(FlightModel(spark, folder).report_input(), ["auth_code"], ["auth_description"])


def airline_month_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Punctuality measures per airline and month."""
    wide = FlightModel(spark, folder).report_input()
    out = P.punctuality_by(wide, ["airline", "month_ref"], ["airline_name"])
    return out.select("airline", "airline_name", "month_ref", *P.MEASURE_COLUMNS)


def recovery_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Legs that recovered minutes in flight and how many still arrived late."""
    return P.recovery_breakdown(FlightModel(spark, folder).report_input())


def ontime_nulls_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Legs and NULL on-time flags per status."""
    return P.null_flags_by_status(FlightModel(spark, folder).report_input())


def airport_departure_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Departure punctuality per origin airport."""
    return P.airport_punctuality(FlightModel(spark, folder).report_input(airports=True), "origin")


def airport_arrival_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival punctuality per destination airport."""
    return P.airport_punctuality(FlightModel(spark, folder).report_input(airports=True), "dest")


def worst_routes_top_k(spark: SparkSession, folder: str, k: int = 10, min_legs: int = 50) -> DataFrame:
    """Routes with the worst mean arrival delay among busy routes."""
    return P.worst_routes(FlightModel(spark, folder).report_input(airports=True), k, min_legs)


def weekday_hour_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Departure punctuality per weekday and scheduled hour."""
    return P.weekday_hour_grid(FlightModel(spark, folder).report_input())


def airport_daily_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled departures and arrivals per airport per day."""
    return P.airport_daily_movements(FlightModel(spark, folder).report_input())


def airport_peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Each airport's busiest scheduled departure hour."""
    return P.airport_peak_hour(FlightModel(spark, folder).report_input())


def delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of masked delays in fifteen-minute buckets."""
    return P.delay_histogram(FlightModel(spark, folder).report_input())


def scheduled_block_time_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled block time per route."""
    return P.scheduled_block_time(FlightModel(spark, folder).report_input())


def recovered_minutes_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Delay recovered in flight per route."""
    return P.recovered_minutes_by_route(FlightModel(spark, folder).report_input())


def route_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """On-time rates per route and month, with the month-over-month change."""
    return P.route_monthly_trend(FlightModel(spark, folder).report_input())
