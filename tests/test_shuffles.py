"""What moves between tasks: key columns rather than whole rows."""

from __future__ import annotations

import contextlib
import io

from skyledger.operators import conform, legs, model
from tests.test_edge_cases import _registries, raw


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("simple")
    return out.getvalue()


def test_legs_are_brought_together_by_month_before_they_are_widened(spark):
    national, foreign, codes = _registries(spark)
    survivors = model.airline_survivors(conform.silver_airlines(national, foreign))
    flights = conform.silver_flights(raw(spark, [{"flight_no": "0001"}, {"flight_no": "0001"}, {"flight_no": "0002"}]))
    fact = model.flight_fact(flights, survivors, codes, broadcast=True, by_month=True)
    plan = _plan(fact)
    assert plan.index("BroadcastHashJoin") < plan.index("REBALANCE_PARTITIONS_BY_COL")
    assert sorted(row.flight_no for row in fact.collect()) == ["0001", "0002"]


def test_duplicates_are_looked_for_by_hashes_of_the_keys(spark):
    flights = conform.silver_flights(raw(spark, [{"flight_no": "0001"}, {"flight_no": "0001"}, {"flight_no": "0002"}]))
    found = legs.exact_duplicate_legs(flights)
    assert "HashAggregate(keys=[__hash" in _plan(found)
    assert [(row.flight_no, row.copies) for row in found.collect()] == [("0001", 2)]
