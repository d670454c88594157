"""Network, estimate and outlier jobs over the flight model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import estimates as E
from skyledger.operators import network as N
from skyledger.plans.model import FlightModel
from skyledger.operators.joins import MAX_BROADCAST_ROWS
from skyledger.session import materialize
from skyledger.sources.store import TableStore


def route_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected parts of the route network."""
    links = materialize(N.route_links(FlightModel(spark, folder).report_input()))
    return N.connected_components(links)


def airport_hub_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Random-surfer hub score and rank of each airport."""
    links = materialize(N.route_links(FlightModel(spark, folder).report_input()))
    return N.hub_scores(links)


def approx_delay_quantiles_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile departure delay per airline."""
    return E.delay_quantiles(FlightModel(spark, folder).report_input())


def approx_distinct_flights_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct flight numbers per airline."""
    return E.distinct_flight_numbers(FlightModel(spark, folder).silver_flights)


def approx_top_routes(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Routes carrying at least one percent of all legs."""
    counts = E.route_counts(FlightModel(spark, folder).report_input())
    return E.heavy_routes(materialize(counts), share)


def route_delay_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Legs far outside their route's usual departure delay. The narrow
    measured legs are written once and read twice, for the statistics and for
    the final join; the per-route statistics (one row per route) are written and broadcast to the
    legs when their count is within the bound, so a hot route causes no skewed
    join."""
    store = TableStore.scratch(spark, "route_delays")
    rows = store.overwrite(E.measured_route_delays(FlightModel(spark, folder).report_input()), "measured_legs")
    stats = store.overwrite(E.route_delay_stats(rows), "route_delay_stats")
    small = store.rows_written["route_delay_stats"] <= MAX_BROADCAST_ROWS
    return E.flag_outliers(rows, stats, broadcast=small)
