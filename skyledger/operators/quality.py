"""Data-quality contract for flight legs: registry flags, nine named rules,
warn-only metrics and a diagnostic quarantine.

Metrics, quarantine filter and quarantine reasons all derive from the one rule
list below, so they cannot disagree. A NULL rule outcome is a failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.config import (
    PLAUSIBLE_DELAY_MAX,
    PLAUSIBLE_DELAY_MIN,
    STATUS_CANCELLED,
    STATUS_COMPLETED,
    QualityRule,
)
from skyledger.operators.conform import run_time
from skyledger.operators.joins import distinct_codes, existence_flags

REASON_SEPARATOR = " | "


def not_null(*cols: str) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in cols)


def one_of(col: str, values: Sequence[str]) -> str:
    quoted = ", ".join("'" + v.replace("'", "''") + "'" for v in values)
    return f"{col} IN ({quoted})"


def ordered(before: str, after: str) -> str:
    return f"{after} > {before} OR {before} IS NULL OR {after} IS NULL"


def in_range(col: str, lo: int, hi: int) -> str:
    return f"{col} BETWEEN {lo} AND {hi} OR {col} IS NULL"


# The nine flight rules, in declaration order. Rule names are the published
# identifiers of each check.
FLIGHT_RULES: tuple[QualityRule, ...] = (
    QualityRule(1, "horarios_previstos_presentes", not_null("sched_dep", "sched_arr")),
    QualityRule(2, "situacao_voo_conhecida", one_of("status", (STATUS_COMPLETED, STATUS_CANCELLED))),
    QualityRule(3, "chegada_prevista_depois_da_partida_prevista", ordered("sched_dep", "sched_arr")),
    QualityRule(4, "chegada_real_depois_da_partida_real", ordered("actual_dep", "actual_arr")),
    QualityRule(5, "atraso_partida_plausivel", in_range("dep_delay_min", PLAUSIBLE_DELAY_MIN, PLAUSIBLE_DELAY_MAX)),
    QualityRule(6, "atraso_chegada_plausivel", in_range("arr_delay_min", PLAUSIBLE_DELAY_MIN, PLAUSIBLE_DELAY_MAX)),
    QualityRule(7, "empresa_no_cadastro_anac", "airline_registered"),
    QualityRule(8, "aeroporto_origem_no_cadastro_anac", "origin_registered"),
    QualityRule(9, "aeroporto_destino_no_cadastro_anac", "dest_registered"),
)


def failed(rule: QualityRule) -> Column:
    """True when the row fails the rule; a NULL outcome fails."""
    return ~F.coalesce(F.expr(rule.passes), F.lit(False))


def reference_flags(
    flights: DataFrame, airports: DataFrame, national: DataFrame, foreign: DataFrame, broadcast: bool = False
) -> DataFrame:
    """Mark each flight row with whether its origin, destination and airline
    codes exist in the registries. Exact comparison; row count unchanged.
    ``broadcast`` hints the registry keys once their size bound is proven."""
    airport_keys = distinct_codes(airports, "icao")
    airline_keys = distinct_codes(national.select("icao").unionByName(foreign.select("icao")), "icao")
    return existence_flags(
        flights,
        [
            ("origin_registered", airport_keys, "origin"),
            ("dest_registered", airport_keys, "dest"),
            ("airline_registered", airline_keys, "airline"),
        ],
        broadcast,
    )


def expectation_metrics(df: DataFrame, rules: Sequence[QualityRule] = FLIGHT_RULES) -> DataFrame:
    """Passed and failed row counts per rule, one row per rule in order, from a
    single aggregation pass. Rules only measure; nothing is dropped."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(failed(r)).alias(f"__f{r.order}") for r in rules]
    totals = df.agg(*aggs)
    per_rule = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.order).alias("rule_order"),
                    F.lit(r.name).alias("rule"),
                    F.col(f"__f{r.order}").alias("failed"),
                )
                for r in rules
            ]
        )
    )
    return totals.select(F.col("__rows"), per_rule.alias("r")).select(
        F.col("r.rule_order").cast("int").alias("rule_order"),
        F.col("r.rule").alias("rule"),
        (F.col("__rows") - F.col("r.failed")).alias("passed"),
        F.col("r.failed").alias("failed"),
    )


def failed_rule_names(rules: Sequence[QualityRule] = FLIGHT_RULES) -> Column:
    """Array of the names of the rules a row fails, in rule order."""
    return F.array_compact(F.array(*[F.when(failed(r), F.lit(r.name)) for r in rules]))


def quarantine(
    df: DataFrame, rules: Sequence[QualityRule] = FLIGHT_RULES, stamp: Column | None = None
) -> DataFrame:
    """Rows failing at least one rule, with the failed rule names joined by
    ' | ' and a quarantine time. Diagnostic only: the input is untouched."""
    names = failed_rule_names(rules)
    return (
        df.withColumn("__reasons", names)
        .where(F.size("__reasons") > 0)
        .withColumn("quarantine_reasons", F.array_join("__reasons", REASON_SEPARATOR))
        .withColumn("quarantined_at", run_time(stamp))
        .drop("__reasons")
    )


def rule_failure_table(
    df: DataFrame, by: Sequence[Column], rules: Sequence[QualityRule] = FLIGHT_RULES
) -> DataFrame:
    """Rows and failures per rule within each group of ``by``: one aggregation
    (partial per task), then one output row per group and rule."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(failed(r)).alias(f"__f{r.order}") for r in rules]
    grouped = df.groupBy(*by).agg(*aggs)
    per_rule = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.order).alias("rule_order"),
                    F.lit(r.name).alias("rule"),
                    F.col(f"__f{r.order}").alias("failed"),
                )
                for r in rules
            ]
        )
    ).alias("r")
    keep = [c for c in grouped.columns if not c.startswith("__f")]
    return grouped.select(*keep, per_rule).select(
        *keep,
        F.col("r.rule_order").cast("int").alias("rule_order"),
        F.col("r.rule").alias("rule"),
        F.col("r.failed").alias("failed"),
    )
