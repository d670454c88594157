"""The flight model and its reports agree with their reference SQL."""

from __future__ import annotations

import pytest

from skyledger.plans import flight_sql as S
from skyledger.plans import checks as C
from skyledger.plans import reports as R
from tests.compare import assert_same_rows

AUDIT = ("transformed_at", "processed_at", "quarantined_at")

CASES = [
    ("silver_flights", C.silver_flights, S.SILVER_FLIGHTS_SQL),
    ("airline_survivors", C.airline_survivors, S.AIRLINE_SURVIVORS_SQL),
    ("airport_dimension", C.airport_dimension, S.AIRPORT_DIMENSION_SQL),
    ("flight_fact", C.flight_fact, S.FLIGHT_FACT_SQL),
    ("flight_wide_table", C.flight_wide_table, S.FLIGHT_WIDE_SQL),
    ("delay_by_hour", R.delay_by_hour, S.DELAY_BY_HOUR_SQL),
    ("critical_hours", R.critical_hours, S.CRITICAL_HOURS_SQL),
    ("airline_performance", R.airline_performance, S.AIRLINE_PERFORMANCE_SQL),
    ("punctuality_by_scope", R.punctuality_by_scope, S.PUNCTUALITY_BY_SCOPE_SQL),
    ("punctuality_by_route", R.punctuality_by_route, S.PUNCTUALITY_BY_ROUTE_SQL),
    ("punctuality_by_weekday", R.punctuality_by_weekday, S.PUNCTUALITY_BY_WEEKDAY_SQL),
    ("punctuality_by_month", R.punctuality_by_month, S.PUNCTUALITY_BY_MONTH_SQL),
    ("auth_code_punctuality", R.auth_code_punctuality, S.AUTH_CODE_PUNCTUALITY_SQL),
    ("airline_month_scorecard", R.airline_month_scorecard, S.AIRLINE_MONTH_SCORECARD_SQL),
    ("recovery_breakdown", R.recovery_breakdown, S.RECOVERY_BREAKDOWN_SQL),
    ("ontime_nulls_by_status", R.ontime_nulls_by_status, S.ONTIME_NULLS_BY_STATUS_SQL),
    ("airport_departure_punctuality", R.airport_departure_punctuality, S.AIRPORT_DEPARTURE_PUNCTUALITY_SQL),
    ("airport_arrival_punctuality", R.airport_arrival_punctuality, S.AIRPORT_ARRIVAL_PUNCTUALITY_SQL),
    ("worst_routes_top_k", R.worst_routes_top_k, S.WORST_ROUTES_TOP_K_SQL),
    ("weekday_hour_grid", R.weekday_hour_grid, S.WEEKDAY_HOUR_GRID_SQL),
    ("airport_daily_movements", R.airport_daily_movements, S.AIRPORT_DAILY_MOVEMENTS_SQL),
    ("airport_peak_hour", R.airport_peak_hour, S.AIRPORT_PEAK_HOUR_SQL),
    ("delay_histogram", R.delay_histogram, S.DELAY_HISTOGRAM_SQL),
    ("scheduled_block_time_by_route", R.scheduled_block_time_by_route, S.SCHEDULED_BLOCK_TIME_BY_ROUTE_SQL),
    ("recovered_minutes_by_route", R.recovered_minutes_by_route, S.RECOVERED_MINUTES_BY_ROUTE_SQL),
    ("route_monthly_trend", R.route_monthly_trend, S.ROUTE_MONTHLY_TREND_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, medium_dir, duck_medium, name, job, sql):
    assert_same_rows(job(spark, medium_dir), duck_medium, sql, drop=AUDIT)
