"""Checks of flight codes against the airport and airline registries.

Flight-side work is aggregated first (one row per code) and only then
compared with the registry keys, so the anti-join runs over a table bounded
by the number of codes, with the registry side broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.config import AIRLINE_ACTIVE, AIRPORT_ACTIVE
from skyledger.functions import country_of_airport
from skyledger.operators.joins import distinct_codes, maybe_broadcast


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def unregistered_airports_flown(flights: DataFrame, airports: DataFrame, broadcast: bool = False) -> DataFrame:
    """Airport codes used by flights but absent from the registry, with
    departures, arrivals and a Brazilian-or-foreign class."""
    sides = F.explode(
        F.array(
            F.struct(F.col("origin").alias("code"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
            F.struct(F.col("dest").alias("code"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
        )
    ).alias("s")
    per_code = (
        flights.select(sides)
        .select("s.*")
        .where(~_blank("code"))
        .groupBy("code")
        .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
    )
    known = maybe_broadcast(distinct_codes(airports, "icao", "code"), broadcast)
    return per_code.join(known, "code", "left_anti").select(
        F.col("code").alias("airport_icao"),
        "departures",
        "arrivals",
        country_of_airport("code").alias("country"),
    )


def unregistered_airlines_flown(
    flights: DataFrame, national: DataFrame, foreign: DataFrame, broadcast: bool = False
) -> DataFrame:
    """Airline codes no registry knows, with legs and first/last scheduled
    departure."""
    per_code = (
        flights.where(~_blank("airline"))
        .groupBy("airline")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.min("sched_dep").alias("first_sched_dep"),
            F.max("sched_dep").alias("last_sched_dep"),
        )
    )
    known = maybe_broadcast(
        distinct_codes(national.select("icao").unionByName(foreign.select("icao")), "icao", "airline"), broadcast
    )
    return per_code.join(known, "airline", "left_anti")


def registry_duplicate_codes(airports: DataFrame, national: DataFrame, foreign: DataFrame) -> DataFrame:
    """Codes held by two or more rows of the same registry kind, with the
    distinct names and the count of active rows. Registries are small, fixed
    tables, so the per-code name sets are small."""
    rows = airports.select(
        F.lit("airport").alias("kind"), "icao", F.col("name").alias("name"),
        (F.col("status") == F.lit(AIRPORT_ACTIVE)).alias("active"),
    ).unionByName(
        national.select("icao", "legal_name", "status")
        .unionByName(foreign.select("icao", "legal_name", "status"))
        .select(
            F.lit("airline").alias("kind"), "icao", F.col("legal_name").alias("name"),
            (F.col("status") == F.lit(AIRLINE_ACTIVE)).alias("active"),
        )
    )
    return (
        rows.where(~_blank("icao"))
        .groupBy("kind", "icao")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set("name")).alias("names"),
            F.count_if(F.col("active")).alias("active_rows"),
        )
        .where(F.col("rows") >= 2)
    )


def registry_key_lookup(
    silver_airports: DataFrame, silver_airlines: DataFrame, kind: str, codes: Sequence[str]
) -> DataFrame:
    """Registry rows whose code equals one of ``codes`` exactly, for spot
    checks. Repeated registry rows all appear."""
    if kind == "airport":
        rows = silver_airports.select(
            F.lit("airport").alias("kind"), "icao", "name", F.col("municipality").alias("place"),
            "status", F.lit(None).cast("string").alias("registry_origin"),
        )
    elif kind == "airline":
        rows = silver_airlines.select(
            F.lit("airline").alias("kind"), "icao", F.col("legal_name").alias("name"),
            F.col("city").alias("place"), "status", "registry_origin",
        )
    else:
        raise ValueError(f"kind must be 'airport' or 'airline', not {kind!r}")
    return rows.where(F.col("icao").isin(*codes)).orderBy("icao", "name")
