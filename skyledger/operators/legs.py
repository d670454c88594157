"""Reports over individual flight legs: duplicates, late reporting,
cancellations, first legs and the grain checks of the gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.config import COUNTRY_ABROAD, LEG_KEY, STATUS_CANCELLED
from skyledger.operators.joins import maybe_broadcast

FILE_MONTH_PATTERN = r"^vra_(\d{4})_(0[1-9]|1[0-2])\.csv$"


def exact_duplicate_legs(flights: DataFrame) -> DataFrame:
    """Leg keys recorded more than once, with the number of copies, the files
    they came from and the first load time. Nearly all keys occur once, so
    hashes of the keys are counted first, which need little memory. Only legs
    whose hash occurs again are then compared by their whole keys."""
    legs = flights.select(*LEG_KEY, "source_file", "ingested_at", F.xxhash64(*LEG_KEY).alias("__hash"))
    again = legs.groupBy("__hash").agg(F.count(F.lit(1)).alias("__legs")).where("__legs >= 2")
    return (
        legs.join(again, "__hash", "left_semi")
        .groupBy(*LEG_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_set("source_file")).alias("files"),
            F.min("ingested_at").alias("first_ingested_at"),
        )
        .where("copies >= 2")
    )


def rows_per_file(raw: DataFrame) -> DataFrame:
    """Rows and latest load time per source file."""
    return (
        raw.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("ingested_at").alias("last_ingested_at"))
        .orderBy("source_file")
    )


def _month_number(d):
    return F.year(d) * 12 + F.month(d)


def late_reported_legs(flights: DataFrame) -> DataFrame:
    """Legs delivered in a file of another month than the one they were
    scheduled in, with how many months late the file was."""
    year = F.regexp_extract("source_file", FILE_MONTH_PATTERN, 1)
    month = F.regexp_extract("source_file", FILE_MONTH_PATTERN, 2)
    sched_month = F.trunc(F.col("sched_dep").cast("date"), "month")
    rows = flights.where(
        F.col("sched_dep").isNotNull() & F.col("source_file").rlike(FILE_MONTH_PATTERN)
    ).select(
        "source_file",
        sched_month.alias("sched_month"),
        F.make_date(year.cast("int"), month.cast("int"), F.lit(1)).alias("file_month"),
    )
    return (
        rows.where(F.col("file_month") != F.col("sched_month"))
        .groupBy("source_file", "sched_month", "file_month")
        .agg(F.count(F.lit(1)).alias("legs"))
        .select(
            "source_file",
            "sched_month",
            "legs",
            (_month_number(F.col("file_month")) - _month_number(F.col("sched_month"))).cast("int").alias("months_late"),
        )
    )


def cancellations_by_reason(flights: DataFrame) -> DataFrame:
    """Cancelled legs per airline and justification code, with the share of
    the airline's cancellations. The share window runs over the aggregated
    rows, a handful of reasons per airline."""
    per_reason = (
        flights.where(F.col("status") == F.lit(STATUS_CANCELLED))
        .groupBy("airline", "reason_code")
        .agg(F.count(F.lit(1)).alias("cancelled"))
    )
    total = F.sum("cancelled").over(Window.partitionBy("airline"))
    return per_reason.withColumn("share_of_airline", (F.col("cancelled") / total).cast("double"))


EARLIEST_ORDER = ("sched_dep", "airline", "flight_no", "origin", "dest", "actual_dep", "dep_delay_min", "status")


def earliest_scheduled_legs(flights: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` legs by scheduled departure, legs with no schedule first.
    Each task keeps its own first k before a k-row merge."""
    order = [F.col(c).asc_nulls_first() for c in EARLIEST_ORDER]
    first = flights.select(*EARLIEST_ORDER).orderBy(*order).limit(k)
    return first.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "position", "airline", "flight_no", "origin", "dest", "sched_dep", "actual_dep", "dep_delay_min", "status"
    ).orderBy("position")


def distinct_leg_count(flights: DataFrame) -> DataFrame:
    """One row: the number of distinct eleven-column leg keys."""
    return flights.select(*LEG_KEY).dropDuplicates().agg(F.count(F.lit(1)).alias("n"))


def grain_reconciliation(
    silver: DataFrame, fact: DataFrame, wide: DataFrame, dimension: DataFrame, airport_codes: DataFrame
) -> DataFrame:
    """Row counts of each gold table against what the typed layer implies, as
    one row. Counts come from one union of column-free scans."""
    distinct_keys = silver.select(*LEG_KEY).dropDuplicates()
    parts = {
        "silver_rows": silver,
        "distinct_keys": distinct_keys,
        "fact_rows": fact,
        "wide_rows": wide,
        "dimension_rows": dimension,
        "airport_codes": airport_codes,
    }
    union = None
    for name, df in parts.items():
        part = df.select(F.lit(name).alias("m"))
        union = part if union is None else union.unionByName(part)
    counts = union.agg(*[F.count_if(F.col("m") == name).alias(name) for name in parts])
    return counts.select(
        "silver_rows",
        (F.col("silver_rows") - F.col("distinct_keys")).alias("duplicate_rows"),
        "fact_rows",
        "wide_rows",
        "dimension_rows",
        "airport_codes",
        (
            (F.col("fact_rows") == F.col("distinct_keys"))
            & (F.col("wide_rows") == F.col("fact_rows"))
            & (F.col("dimension_rows") == F.col("airport_codes"))
        ).alias("matches"),
    )


def dimension_coverage(fact: DataFrame, dimension: DataFrame, broadcast: bool = False) -> DataFrame:
    """Per role, fact legs with a code, how many resolve to the dimension, and
    how many of those point at unregistered or foreign airports."""
    roles = F.explode(
        F.array(
            F.struct(F.lit("origin").alias("role"), F.col("origin").alias("code")),
            F.struct(F.lit("dest").alias("role"), F.col("dest").alias("code")),
        )
    ).alias("r")
    coded = fact.select(roles).select("r.*").where(F.col("code").isNotNull() & (F.col("code") != ""))
    dim = maybe_broadcast(
        dimension.select(F.col("airport_icao").alias("code"), "in_registry", "airport_country"), broadcast
    )
    joined = coded.join(dim, "code", "left")
    hit = F.col("in_registry").isNotNull()
    out = joined.groupBy("role").agg(
        F.count(F.lit(1)).alias("with_code"),
        F.count_if(hit).alias("covered"),
        F.count_if(hit & ~F.col("in_registry")).alias("unregistered"),
        F.count_if(hit & (F.col("airport_country") == F.lit(COUNTRY_ABROAD))).alias("foreign"),
    )
    return out.select(
        "role", "with_code", "covered", (F.col("with_code") - F.col("covered")).alias("uncovered"),
        "unregistered", "foreign",
    )


def cancellation_reasons_by_month(flights: DataFrame) -> DataFrame:
    """Cancelled legs per airline, scheduled month and justification code,
    with the share of that airline's cancellations in the month."""
    month = F.trunc(F.col("sched_dep").cast("date"), "month").alias("month")
    per_reason = (
        flights.where(F.col("status") == F.lit(STATUS_CANCELLED))
        .groupBy("airline", month, "reason_code")
        .agg(F.count(F.lit(1)).alias("cancelled"))
    )
    total = F.sum("cancelled").over(Window.partitionBy("airline", "month"))
    return per_reason.withColumn("share_of_airline_month", (F.col("cancelled") / total).cast("double"))
