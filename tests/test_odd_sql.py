"""Queries that do not depend on the code seed agree with their reference SQL
on the odd tables (NULLs, repeated rows, repeated registry keys). The odd seed
repeats a code, so fact-based queries refuse it by design (see
test_edge_cases)."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from tests.test_checks_sql import AUDIT
from tests.test_checks_sql import CASES as CHECK_CASES
from tests.test_governance_sql import CASES as GOVERNANCE_CASES

FACT_BASED = {"fact_grain_reconciliation", "dimension_coverage_check", "route_delay_outliers", "operation_code_seed"}
CASES = [c for c in CHECK_CASES + GOVERNANCE_CASES if c[0] not in FACT_BASED]


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables_match_reference_sql(spark, odd_dir, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql, drop=AUDIT)
