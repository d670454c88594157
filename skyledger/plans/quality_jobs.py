"""Quality jobs over the flagged flights: metrics, quarantine and breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import quality as Q
from skyledger.plans.model import FlightModel
from skyledger.sources.store import TableStore


def flight_reference_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Typed legs with registry-membership flags for origin, destination and airline."""
    return FlightModel(spark, folder).flagged_flights


def flight_expectation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Passed and failed rows per quality rule."""
    return Q.expectation_metrics(FlightModel(spark, folder).flagged_flights).orderBy("rule_order")


def build_quarantine(model: FlightModel) -> DataFrame:
    return Q.quarantine(model.flagged_flights, stamp=model.stamp)


def flight_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Failing rows with their failed rule names, stored as the quarantine table."""
    store = TableStore.scratch(spark, "quality")
    return store.overwrite(build_quarantine(FlightModel(spark, folder)), "flight_quarantine")


def reason_counts(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows per failed rule and per exact combination of rules."""
    reasons = F.col("quarantine_reasons")
    per_rule = (
        quarantined.select(F.explode(F.split(reasons, r" \| ")).alias("reasons"))
        .groupBy("reasons")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("rule").alias("kind"), "reasons", "rows")
    )
    per_combination = (
        quarantined.groupBy(reasons.alias("reasons"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("combination").alias("kind"), "reasons", "rows")
    )
    return per_rule.unionByName(per_combination)


def quarantine_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many quarantined rows name each rule and each rule combination."""
    return reason_counts(build_quarantine(FlightModel(spark, folder)))


def quarantine_by_source_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and rule: the file's rows, its rows failing the rule and the
    share. A row fails a rule exactly when its quarantine reasons name it, so
    one aggregation over the flagged rows gives both counts."""
    per = Q.rule_failure_table(FlightModel(spark, folder).flagged_flights, [F.col("source_file")])
    return per.select(
        "source_file",
        "rule",
        F.col("rows").alias("file_rows"),
        "failed",
        (F.col("failed") / F.col("rows")).cast("double").alias("failed_share"),
    )


def quality_failures_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per scheduled month and rule: rows and failures."""
    month = F.trunc(F.col("sched_dep").cast("date"), "month").alias("month")
    per = Q.rule_failure_table(FlightModel(spark, folder).flagged_flights, [month])
    return per.select("month", "rule_order", "rule", "rows", "failed")
