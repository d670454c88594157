"""Quality, profile, reconciliation and registry jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from skyledger.plans import checks as C
from skyledger.plans import checks_sql as CS
from skyledger.plans import quality_jobs as Q
from skyledger.plans import quality_sql as QS
from tests.compare import assert_same_rows

AUDIT = ("transformed_at", "processed_at", "quarantined_at", "loaded_at")

CASES = [
    ("flight_reference_flags", Q.flight_reference_flags, QS.FLAGGED_FLIGHTS_SQL),
    ("flight_expectation_metrics", Q.flight_expectation_metrics, QS.EXPECTATION_METRICS_SQL),
    ("flight_quarantine", Q.flight_quarantine, QS.QUARANTINE_SQL),
    ("quarantine_reason_counts", Q.quarantine_reason_counts, QS.QUARANTINE_REASON_COUNTS_SQL),
    ("quarantine_by_source_file", Q.quarantine_by_source_file, QS.QUARANTINE_BY_SOURCE_FILE_SQL),
    ("quality_failures_by_month", Q.quality_failures_by_month, QS.QUALITY_FAILURES_BY_MONTH_SQL),
    ("silver_airlines", C.silver_airlines, CS.SILVER_AIRLINES_SQL),
    ("silver_airports", C.silver_airports, CS.SILVER_AIRPORTS_SQL),
    ("silver_operation_codes", C.silver_operation_codes, CS.SILVER_OPERATION_CODES_SQL),
    ("operation_code_seed", C.operation_code_seed, CS.OPERATION_CODE_SEED_SQL),
    ("bronze_silver_reconciliation", C.bronze_silver_reconciliation, CS.BRONZE_SILVER_RECONCILIATION_SQL),
    ("sentinel_profile", C.sentinel_profile, CS.SENTINEL_PROFILE_SQL),
    ("cast_success_profile", C.cast_success_profile, CS.CAST_SUCCESS_PROFILE_SQL),
    ("timestamp_format_profile", C.timestamp_format_profile, CS.TIMESTAMP_FORMAT_PROFILE_SQL),
    ("airline_key_coverage", C.airline_key_coverage, CS.AIRLINE_KEY_COVERAGE_SQL),
    ("rows_per_file", C.rows_per_file, CS.ROWS_PER_FILE_SQL),
    ("distinct_airport_codes", C.distinct_airport_codes, CS.DISTINCT_AIRPORT_CODES_SQL),
    ("exact_duplicate_legs", C.exact_duplicate_legs, CS.EXACT_DUPLICATE_LEGS_SQL),
    ("late_reported_legs", C.late_reported_legs, CS.LATE_REPORTED_LEGS_SQL),
    ("cancellations_by_reason", C.cancellations_by_reason, CS.CANCELLATIONS_BY_REASON_SQL),
    ("earliest_scheduled_legs", C.earliest_scheduled_legs, CS.EARLIEST_SCHEDULED_LEGS_SQL),
    ("fact_grain_reconciliation", C.fact_grain_reconciliation, CS.FACT_GRAIN_RECONCILIATION_SQL),
    ("dimension_coverage_check", C.dimension_coverage_check, CS.DIMENSION_COVERAGE_CHECK_SQL),
    ("unregistered_airports_flown", C.unregistered_airports_flown, CS.UNREGISTERED_AIRPORTS_FLOWN_SQL),
    ("unregistered_airlines_flown", C.unregistered_airlines_flown, CS.UNREGISTERED_AIRLINES_FLOWN_SQL),
    ("registry_duplicate_codes", C.registry_duplicate_codes, CS.REGISTRY_DUPLICATE_CODES_SQL),
    ("registry_key_lookup", C.registry_key_lookup, CS.REGISTRY_KEY_LOOKUP_SQL),
    ("airline_reason_mix_by_month", C.airline_reason_mix_by_month, CS.AIRLINE_REASON_MIX_BY_MONTH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, medium_dir, duck_medium, name, job, sql):
    assert_same_rows(job(spark, medium_dir), duck_medium, sql, drop=AUDIT)
