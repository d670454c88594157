"""Typed mirrors of the raw tables: same grain and row count, typed columns.

All are narrow projections (no shuffle): each output row comes from exactly one
input row, so they scale with the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.config import (
    NO_REASON_TEXT,
    REGISTRY_FOREIGN,
    REGISTRY_NATIONAL,
    TIME_COLUMNS,
)
from skyledger.functions import (
    clock_text,
    decimal_comma,
    lenient_timestamp,
    minutes_between,
    sentinel_to_null,
)

SILVER_FLIGHT_COLUMNS = (
    "airline", "flight_no", "auth_code", "line_type", "origin", "dest",
    "sched_dep", "sched_dep_date", "sched_dep_hhmm",
    "actual_dep", "actual_dep_date", "actual_dep_hhmm",
    "sched_arr", "sched_arr_date", "sched_arr_hhmm",
    "actual_arr", "actual_arr_date", "actual_arr_hhmm",
    "status", "reason_code", "dep_delay_min", "arr_delay_min", "recovered_min",
    "source_file", "ingested_at", "transformed_at",
)

AIRLINE_COLUMNS = ("icao", "iata_code", "legal_name", "service", "city", "state", "status")


def run_time(at: Column | None = None) -> Column:
    """The stamp used for audit columns: the given literal, else the query's clock."""
    return at if at is not None else F.current_timestamp()


def delay_columns() -> dict[str, Column]:
    """Departure and arrival delay in whole minutes and the minutes recovered in
    flight (departure delay minus arrival delay), from the typed times."""
    dep = minutes_between("sched_dep", "actual_dep")
    arr = minutes_between("sched_arr", "actual_arr")
    return {"dep_delay_min": dep, "arr_delay_min": arr, "recovered_min": dep - arr}


def delay_metrics(df: DataFrame) -> DataFrame:
    """Add the delay columns of ``delay_columns`` in one projection."""
    return df.withColumns(delay_columns())


def silver_flights(raw: DataFrame, stamp: Column | None = None) -> DataFrame:
    """Type raw flight rows one to one.

    The four times are parsed leniently (bad text becomes NULL, the row stays),
    each gets a date and an ``HH:mm`` clock text, and delays are computed.
    Codes pass unchanged; a reason code of exactly 'N/A' becomes NULL.
    """
    typed = raw.select(
        "airline", "flight_no", "auth_code", "line_type", "origin", "dest",
        *[lenient_timestamp(t).alias(t) for t in TIME_COLUMNS],
        "status",
        sentinel_to_null("reason_code", NO_REASON_TEXT).alias("reason_code"),
        "source_file",
        "ingested_at",
    )
    derived: dict[str, Column] = {}
    for t in TIME_COLUMNS:
        derived[f"{t}_date"] = F.col(t).cast("date")
        derived[f"{t}_hhmm"] = clock_text(t)
    derived.update(delay_columns())
    derived["transformed_at"] = run_time(stamp)
    return typed.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in SILVER_FLIGHT_COLUMNS])


def union_with_origin(labelled: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Stack same-shaped tables, adding the label of the table each row came
    from. Nothing is filtered or deduplicated."""
    parts = [df.withColumn(label_column, F.lit(label)) for label, df in labelled.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def silver_airlines(national: DataFrame, foreign: DataFrame, stamp: Column | None = None) -> DataFrame:
    """Both airline registries in one table, labelled 'nacional' or 'estrangeira'."""
    stacked = union_with_origin(
        {
            REGISTRY_NATIONAL: national.select(*AIRLINE_COLUMNS),
            REGISTRY_FOREIGN: foreign.select(*AIRLINE_COLUMNS),
        },
        "registry_origin",
    )
    return stacked.withColumn("transformed_at", run_time(stamp))


def silver_airports(airports: DataFrame, stamp: Column | None = None) -> DataFrame:
    """The airport registry with clarified names and a numeric altitude."""
    return airports.select(
        "icao",
        "ciad",
        "name",
        "municipality",
        F.col("state").alias("state_name"),
        "served_municipality",
        F.col("served_state").alias("served_state_name"),
        F.col("latitude").alias("latitude_dms"),
        F.col("longitude").alias("longitude_dms"),
        decimal_comma("altitude").alias("altitude_m"),
        "status",
        run_time(stamp).alias("transformed_at"),
    )


def silver_operation_codes(codes: DataFrame, stamp: Column | None = None) -> DataFrame:
    """The code seed with a transform timestamp."""
    return codes.select("domain", "code", "description", run_time(stamp).alias("transformed_at"))


class MissingColumnsError(ValueError):
    """Expected source columns are absent."""


def rename_checked(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the mapped source columns as text under their new names. Fails,
    listing them, when any source column is missing; unmapped columns are
    dropped."""
    missing = [src for src in mapping if src not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing columns: {missing}")
    return df.select(*[F.col(f"`{src}`").cast("string").alias(dst) for src, dst in mapping.items()])
