"""Dimensional model: registry survivors, airport dimension, flight fact and the
denormalised wide table.

The fact is the one full-width shuffle of the model: legs are deduplicated on
their eleven typed key columns with a hash aggregate, so copies of a hot key
collapse map-side before the exchange. Only the key columns travel through
the shuffle; every other fact column is a function of them and is derived
after it. All enrichments are left joins to bounded lookups (see ``joins``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from skyledger.config import (
    AIRLINE_ACTIVE,
    DEFAULT_POLICY,
    DOMAIN_AUTH,
    DOMAIN_LINE,
    LEG_KEY,
    STATUS_CANCELLED,
    STATUS_COMPLETED,
    UNKNOWN_AIRLINE_PREFIX,
    UNKNOWN_AIRPORT_PREFIX,
    UNKNOWN_CODE_PREFIX,
    PunctualityPolicy,
)
from skyledger.functions import (
    clock_text,
    country_of_airport,
    flight_scope,
    month_start,
    weekday_name,
    with_fallback,
)
from skyledger.operators.conform import delay_metrics, run_time
from skyledger.operators.joins import distinct_codes, maybe_broadcast

FACT_COLUMNS = (
    "airline", "airline_name", "airline_registry", "flight_no", "auth_code", "auth_description",
    "line_type", "line_description", "flight_scope", "origin", "dest", "route",
    "sched_dep", "sched_dep_date", "sched_dep_hhmm", "sched_hour", "weekday", "month_ref",
    "actual_dep", "sched_arr", "actual_arr", "dep_delay_min", "arr_delay_min", "recovered_min",
    "delay_out_of_range", "dep_on_time", "arr_on_time", "status", "is_cancelled", "is_completed",
    "processed_at",
)

DIMENSION_COLUMNS = (
    "airport_icao", "airport_name", "airport_municipality", "airport_state",
    "airport_country", "in_registry", "processed_at",
)

WIDE_COLUMNS = (
    "airline", "airline_name", "flight_no", "auth_code", "auth_description", "line_type",
    "line_description", "flight_scope", "origin", "dest", "sched_dep", "sched_dep_date",
    "sched_dep_hhmm", "sched_hour", "weekday", "month_ref", "actual_dep", "sched_arr",
    "actual_arr", "dep_delay_min", "arr_delay_min", "recovered_min", "delay_out_of_range",
    "dep_on_time", "arr_on_time", "status", "is_cancelled", "is_completed", "route_icao",
    "route_municipalities", "origin_airport_name", "origin_municipality", "origin_state",
    "origin_country", "dest_airport_name", "dest_municipality", "dest_state", "dest_country",
    "processed_at",
)

ROLE_ATTRIBUTES = (
    ("airport_name", "airport_name"),
    ("airport_municipality", "municipality"),
    ("airport_state", "state"),
    ("airport_country", "country"),
)


class DuplicateCodeError(ValueError):
    """The code seed repeats a (domain, code) pair, which would multiply facts."""


def first_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Keep one row per ``key`` value: the first under ``order``."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def airline_survivors(silver_airlines: DataFrame, active: str = AIRLINE_ACTIVE) -> DataFrame:
    """One airline registry row per non-blank code: active rows first, then by
    legal name (NULL first) and the remaining columns as tie-breakers. A code
    known only from inactive rows still survives."""
    coded = silver_airlines.where(F.col("icao").isNotNull() & (F.col("icao") != ""))
    order = [
        F.when(F.col("status") == F.lit(active), 0).otherwise(1),
        *[F.col(c).asc_nulls_first() for c in ("legal_name", "registry_origin", "iata_code", "service", "city", "state")],
    ]
    return first_per_key(coded, "icao", order).select("icao", "legal_name", "registry_origin", "status")


def airport_survivors(silver_airports: DataFrame) -> DataFrame:
    """One airport registry row per non-blank code: smallest name (NULL first),
    ties by registry id. Prevents join fan-out on repeated codes."""
    coded = silver_airports.where(F.col("icao").isNotNull() & (F.col("icao") != ""))
    return first_per_key(coded, "icao", [F.col("name").asc_nulls_first(), F.col("ciad").asc_nulls_first()])


def flown_airport_codes(flights: DataFrame) -> DataFrame:
    """Distinct non-blank codes used as origin or destination, from one scan."""
    both = flights.select(F.explode(F.array("origin", "dest")).alias("airport_icao"))
    return distinct_codes(both, "airport_icao")


def airport_dimension(
    flights: DataFrame, silver_airports: DataFrame, stamp: Column | None = None, broadcast: bool = False
) -> DataFrame:
    """Airports actually flown, enriched from the registry. Unregistered codes
    get a fallback name; registry airports never flown are left out.
    ``broadcast`` hints the registry side once its size bound is proven."""
    keys = flown_airport_codes(flights)
    registry = maybe_broadcast(
        airport_survivors(silver_airports).select(
            F.col("icao").alias("__icao"), "name", "municipality", "state_name"
        ),
        broadcast,
    )
    joined = keys.join(registry, keys["airport_icao"] == registry["__icao"], "left")
    return joined.select(
        "airport_icao",
        with_fallback("name", UNKNOWN_AIRPORT_PREFIX, "airport_icao").alias("airport_name"),
        F.col("municipality").alias("airport_municipality"),
        F.col("state_name").alias("airport_state"),
        country_of_airport("airport_icao").alias("airport_country"),
        F.col("__icao").isNotNull().alias("in_registry"),
        run_time(stamp).alias("processed_at"),
    )


def check_unique_codes(codes: DataFrame) -> None:
    """Fail when the code seed repeats a (domain, code) pair."""
    repeated = (
        codes.groupBy("domain", "code").count().where(F.col("count") > 1).limit(20).collect()
    )
    if repeated:
        pairs = ", ".join(f"({r['domain']}, {r['code']})" for r in repeated)
        raise DuplicateCodeError(f"operation code seed repeats (domain, code): {pairs}")


def distinct_legs(flights: DataFrame) -> DataFrame:
    """One row per distinct eleven-column leg key (NULLs equal) with its number
    of ``copies``, as a hash aggregate with map-side combine."""
    return flights.groupBy(*LEG_KEY).agg(F.count(F.lit(1)).alias("copies"))


def mask_implausible(df: DataFrame, policy: PunctualityPolicy = DEFAULT_POLICY) -> DataFrame:
    """Flag a leg when either delay lies outside the plausible range and then
    null all three delay metrics of that leg. The flag is never NULL."""
    lo, hi = policy.delay_min, policy.delay_max
    out_dep = F.coalesce(~F.col("dep_delay_min").between(lo, hi), F.lit(False))
    out_arr = F.coalesce(~F.col("arr_delay_min").between(lo, hi), F.lit(False))
    flagged = df.withColumn("delay_out_of_range", out_dep | out_arr)
    return flagged.withColumns(
        {c: F.when(~F.col("delay_out_of_range"), F.col(c)) for c in ("dep_delay_min", "arr_delay_min", "recovered_min")}
    )


def outcome_flags(df: DataFrame, policy: PunctualityPolicy = DEFAULT_POLICY) -> DataFrame:
    """Three-valued on-time flags (NULL when the delay is missing or masked) and
    the cancelled/completed flags (NULL for a NULL status)."""
    return df.withColumns(
        {
            "dep_on_time": F.col("dep_delay_min") <= policy.on_time_min,
            "arr_on_time": F.col("arr_delay_min") <= policy.on_time_min,
            "is_cancelled": F.col("status") == F.lit(STATUS_CANCELLED),
            "is_completed": F.col("status") == F.lit(STATUS_COMPLETED),
        }
    )


def decode_lookup(codes: DataFrame, domain: str, code_alias: str, desc_alias: str) -> DataFrame:
    """The (code, description) pairs of one seed domain, renamed for a join."""
    return codes.where(F.col("domain") == F.lit(domain)).select(
        F.col("code").alias(code_alias), F.col("description").alias(desc_alias)
    )


def flight_fact(
    flights: DataFrame,
    survivors: DataFrame,
    codes: DataFrame,
    policy: PunctualityPolicy = DEFAULT_POLICY,
    stamp: Column | None = None,
    check_codes: bool = True,
    broadcast: bool = False,
    copies: Observation | None = None,
    by_month: bool = False,
) -> DataFrame:
    """One row per distinct leg with airline and code descriptions inlined,
    scope, route, calendar, masked delays and three-valued on-time flags.

    ``check_codes`` refuses a seed with a repeated (domain, code); pass False
    only when the caller has already checked it. ``broadcast`` hints the
    airline and code lookups once their size bound is proven. ``copies``
    observes, as ``legs``, how many flights the rows stand for. ``by_month``
    brings the legs of a month together, to be stored by month, while they
    consist of their key columns only."""
    if check_codes:
        check_unique_codes(codes)
    legs = distinct_legs(flights)
    if by_month:
        legs = legs.withColumn("__month", month_start(F.col("sched_dep").cast("date"))).hint("rebalance", "__month")
    legs = delay_metrics(legs)
    legs = outcome_flags(mask_implausible(legs, policy), policy)

    airlines = maybe_broadcast(
        survivors.select(
            F.col("icao").alias("__airline"),
            F.col("legal_name").alias("__legal_name"),
            F.col("registry_origin").alias("airline_registry"),
        ),
        broadcast,
    )
    auth = maybe_broadcast(decode_lookup(codes, DOMAIN_AUTH, "__auth", "__auth_desc"), broadcast)
    line = maybe_broadcast(decode_lookup(codes, DOMAIN_LINE, "__line", "__line_desc"), broadcast)
    joined = (
        legs.join(airlines, legs["airline"] == airlines["__airline"], "left")
        .join(auth, F.col("auth_code") == auth["__auth"], "left")
        .join(line, F.col("line_type") == line["__line"], "left")
    )
    if copies is not None:
        joined = joined.observe(copies, F.coalesce(F.sum("copies"), F.lit(0)).alias("legs"))
    sched_date = F.col("sched_dep").cast("date")
    return joined.select(
        "airline",
        with_fallback("__legal_name", UNKNOWN_AIRLINE_PREFIX, "airline").alias("airline_name"),
        "airline_registry",
        "flight_no",
        "auth_code",
        with_fallback("__auth_desc", UNKNOWN_CODE_PREFIX, "auth_code").alias("auth_description"),
        "line_type",
        with_fallback("__line_desc", UNKNOWN_CODE_PREFIX, "line_type").alias("line_description"),
        flight_scope("line_type").alias("flight_scope"),
        "origin",
        "dest",
        F.concat(F.col("origin"), F.lit(" - "), F.col("dest")).alias("route"),
        "sched_dep",
        sched_date.alias("sched_dep_date"),
        clock_text("sched_dep").alias("sched_dep_hhmm"),
        F.hour("sched_dep").alias("sched_hour"),
        weekday_name(sched_date).alias("weekday"),
        month_start(sched_date).alias("month_ref"),
        "actual_dep",
        "sched_arr",
        "actual_arr",
        "dep_delay_min",
        "arr_delay_min",
        "recovered_min",
        "delay_out_of_range",
        "dep_on_time",
        "arr_on_time",
        "status",
        "is_cancelled",
        "is_completed",
        run_time(stamp).alias("processed_at"),
    )


def role_playing_join(
    fact: DataFrame, dimension: DataFrame, roles: dict[str, str], broadcast: bool = False
) -> DataFrame:
    """Join the airport dimension once per role (e.g. origin, dest), adding
    ``<role>_airport_name``, ``<role>_municipality``, ``<role>_state`` and
    ``<role>_country``. The dimension key is unique, so no row is repeated."""
    out = fact
    for role, fk in roles.items():
        dim = maybe_broadcast(
            dimension.select(
                F.col("airport_icao").alias(f"__{role}_icao"),
                *[F.col(src).alias(f"{role}_{dst}") for src, dst in ROLE_ATTRIBUTES],
            ),
            broadcast,
        )
        out = out.join(dim, out[fk] == dim[f"__{role}_icao"], "left").drop(f"__{role}_icao")
    return out


def wide_table(fact: DataFrame, dimension: DataFrame, broadcast: bool = False) -> DataFrame:
    """One row per fact row with every code resolved to a name. Drops the airline
    registry label, renames the route to ``route_icao`` and adds a route by
    municipality, each side falling back to its code."""
    joined = role_playing_join(fact, dimension, {"origin": "origin", "dest": "dest"}, broadcast)
    joined = joined.withColumnRenamed("route", "route_icao").withColumn(
        "route_municipalities",
        F.concat(
            F.coalesce(F.col("origin_municipality"), F.col("origin")),
            F.lit(" - "),
            F.coalesce(F.col("dest_municipality"), F.col("dest")),
        ),
    )
    return joined.select(*WIDE_COLUMNS)
