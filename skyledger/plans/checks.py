"""Typed-layer jobs, profiles, reconciliations and registry checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.config import TIME_COLUMNS
from skyledger.operators import legs as L
from skyledger.operators import model as M
from skyledger.operators import profile as PR
from skyledger.operators import registry as RG
from skyledger.plans.model import FlightModel
from skyledger.plans.refresh import ReconciliationError
from skyledger.sources.seed import publish_code_seed
from skyledger.sources.store import TableStore
from skyledger.sources.tables import RawTables


def silver_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed flight table (one row per raw row), check its row count
    against the raw table and return it."""
    model = FlightModel(spark, folder)
    store = TableStore.scratch(spark, "silver")
    typed = store.overwrite(model.silver_flights, "silver.flights")
    raw_rows = model.raw.table("flight_legs").count()
    if store.rows_written["silver.flights"] != raw_rows:
        raise ReconciliationError(f"typed flights hold {store.rows_written['silver.flights']} rows, raw {raw_rows}")
    return typed


def silver_airlines(spark: SparkSession, folder: str) -> DataFrame:
    """Write both airline registries as one labelled table, check its row count
    against the two inputs and return it."""
    model = FlightModel(spark, folder)
    store = TableStore.scratch(spark, "silver")
    typed = store.overwrite(model.silver_airlines, "silver.airlines")
    expected = model.lookup_sizes["national_airlines"][0] + model.lookup_sizes["foreign_airlines"][0]
    if store.rows_written["silver.airlines"] != expected:
        raise ReconciliationError(f"typed airlines hold {store.rows_written['silver.airlines']} rows, inputs {expected}")
    return typed


def silver_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed airport registry and return it."""
    store = TableStore.scratch(spark, "silver")
    return store.overwrite(FlightModel(spark, folder).silver_airports, "silver.airports")


def silver_operation_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code seed with a transform timestamp."""
    return FlightModel(spark, folder).silver_operation_codes


def airport_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write the airport dimension and return it."""
    store = TableStore.scratch(spark, "gold")
    return store.overwrite(FlightModel(spark, folder).airport_dimension_lazy, "gold.airport_dimension")


def flight_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the flight fact and return it."""
    store = TableStore.scratch(spark, "gold")
    return store.overwrite(FlightModel(spark, folder).flight_fact, "gold.flight_fact")


def flight_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the wide flight table and return it."""
    store = TableStore.scratch(spark, "gold")
    return store.overwrite(FlightModel(spark, folder).wide, "gold.flight_wide")


def bronze_silver_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each typed table's row count against the sum of its raw inputs."""
    m = FlightModel(spark, folder)
    raw = m.raw
    return PR.count_reconciliation(
        {
            "flights": ([raw.flight_legs], m.silver_flights),
            "airlines": ([raw.national_airlines, raw.foreign_airlines], m.silver_airlines),
            "airports": ([raw.airports], m.silver_airports),
            "operation_codes": ([raw.operation_codes], m.silver_operation_codes),
        }
    )


def sentinel_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Real NULLs, 'null' texts and fractional seconds per raw time column."""
    return PR.sentinel_profile(RawTables(spark, folder).flight_legs)


CAST_PROFILE_COLUMNS = (
    *TIME_COLUMNS,
    *[f"{t}_date" for t in TIME_COLUMNS],
    *[f"{t}_hhmm" for t in TIME_COLUMNS],
    "dep_delay_min",
    "arr_delay_min",
    "recovered_min",
    "reason_code",
)


def cast_success_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Non-NULL counts of the typed and derived flight columns."""
    return PR.cast_success_profile(FlightModel(spark, folder).silver_flights, CAST_PROFILE_COLUMNS)


def timestamp_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Raw time values per text shape, with how many typing keeps."""
    return PR.timestamp_format_profile(RawTables(spark, folder).flight_legs)


def airline_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows and rows with a usable code, per registry."""
    return PR.key_coverage(FlightModel(spark, folder).silver_airlines, "icao", "registry_origin")


def rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows and latest load time per source file."""
    return L.rows_per_file(RawTables(spark, folder).flight_legs)


def distinct_airport_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank airport code used as origin or destination."""
    return M.flown_airport_codes(FlightModel(spark, folder).silver_flights)


def exact_duplicate_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Legs recorded more than once, before deduplication."""
    return L.exact_duplicate_legs(FlightModel(spark, folder).silver_flights)


def late_reported_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Legs delivered in another month's file."""
    return L.late_reported_legs(FlightModel(spark, folder).silver_flights)


def cancellations_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled legs per airline and justification code."""
    return L.cancellations_by_reason(FlightModel(spark, folder).silver_flights)


def earliest_scheduled_legs(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The first legs by scheduled departure."""
    return L.earliest_scheduled_legs(FlightModel(spark, folder).silver_flights, k)


def fact_grain_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Grain checks of the gold tables in one row."""
    m = FlightModel(spark, folder)
    return L.grain_reconciliation(
        m.silver_flights, m.flight_fact, m.wide, m.airport_dimension, M.flown_airport_codes(m.silver_flights)
    )


def dimension_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """How many fact legs resolve to the airport dimension, by role."""
    m = FlightModel(spark, folder)
    return L.dimension_coverage(m.flight_fact, m.airport_dimension, broadcast=m.dimension_small)


def unregistered_airports_flown(spark: SparkSession, folder: str) -> DataFrame:
    """Airport codes flown but absent from the registry."""
    m = FlightModel(spark, folder)
    return RG.unregistered_airports_flown(m.silver_flights, m.raw.airports, broadcast=m.registries_small)


def unregistered_airlines_flown(spark: SparkSession, folder: str) -> DataFrame:
    """Airline codes flown that no registry knows."""
    m = FlightModel(spark, folder)
    return RG.unregistered_airlines_flown(
        m.silver_flights, m.raw.national_airlines, m.raw.foreign_airlines, broadcast=m.registries_small
    )


def registry_duplicate_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Registry codes held by more than one row."""
    raw = RawTables(spark, folder)
    return RG.registry_duplicate_codes(raw.airports, raw.national_airlines, raw.foreign_airlines)


# Codes of the busiest Brazilian airports, the usual spot-check list.
SPOT_CHECK_AIRPORTS = ("SBGR", "SBSP", "SBRJ", "SBGL", "SBBR", "SBKP", "SBCF", "SBPA")


def registry_key_lookup(
    spark: SparkSession, folder: str, kind: str = "airport", codes: Sequence[str] = SPOT_CHECK_AIRPORTS
) -> DataFrame:
    """Registry rows for a list of codes."""
    m = FlightModel(spark, folder)
    return RG.registry_key_lookup(m.silver_airports, m.silver_airlines, kind, codes)


def operation_code_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and publish the code seed; fails on NULL fields or repeated codes."""
    store = TableStore.scratch(spark, "bronze")
    return publish_code_seed(RawTables(spark, folder).operation_codes, store)


def airline_survivors(spark: SparkSession, folder: str) -> DataFrame:
    """One airline registry row per code."""
    return FlightModel(spark, folder).airline_survivors



def airline_reason_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation reasons per airline and month."""
    return L.cancellation_reasons_by_month(FlightModel(spark, folder).silver_flights)
