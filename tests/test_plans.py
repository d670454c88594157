"""Physical plan properties: typing needs no shuffle, the fact has exactly one
full-width shuffle, lookups are broadcast, nothing is evaluated in Python, and
scans read only the needed columns."""

from __future__ import annotations

import contextlib
import io

import pytest

from skyledger.operators import conform
from skyledger.operators.conform import MissingColumnsError, rename_checked
from skyledger.plans.model import FlightModel
from skyledger.operators import punctuality as P
from skyledger.sources.tables import read_table


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_typing_needs_no_shuffle_and_no_python(spark, small_dir):
    plan = plan_of(conform.silver_flights(read_table(spark, small_dir, "flight_legs")))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_fact_has_one_wide_shuffle_and_broadcast_lookups(spark, small_dir):
    plan = plan_of(FlightModel(spark, small_dir).flight_fact)
    shuffles = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    wide = [line for line in shuffles if all(k in line for k in ("airline", "flight_no", "sched_dep", "status"))]
    assert len(wide) == 1
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan


def test_wide_table_joins_dimension_by_broadcast(spark, small_dir):
    plan = plan_of(FlightModel(spark, small_dir).wide)
    assert plan.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" not in plan


def test_report_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(P.delay_by_hour(FlightModel(spark, small_dir).report_input()))
    scan = next(line for line in plan.splitlines() if line.startswith("ReadSchema: struct<airline"))
    for unused in ("reason_code", "source_file", "ingested_at"):
        assert unused not in scan


def test_rename_checked_lists_missing_columns(spark):
    df = spark.createDataFrame([(1, "x")], "`Número Voo` int, other string")
    assert rename_checked(df, {"Número Voo": "flight_no"}).columns == ["flight_no"]
    with pytest.raises(MissingColumnsError, match="Situação Voo"):
        rename_checked(df, {"Número Voo": "flight_no", "Situação Voo": "status"})


def test_hot_keys_are_combined_before_each_shuffle(spark, small_dir):
    plan = plan_of(P.airport_punctuality(FlightModel(spark, small_dir).report_input(airports=True), "origin"))
    assert "partial_count" in plan
    fact_plan = plan_of(FlightModel(spark, small_dir).flight_fact)
    lines = fact_plan.splitlines()
    aggregates = [i for i, line in enumerate(lines) if "HashAggregate" in line]
    assert len(aggregates) >= 2
