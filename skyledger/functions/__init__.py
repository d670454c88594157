"""Column expressions built from Spark built-ins only (no Python evaluation)."""

from skyledger.functions.calendar import month_start, weekday_name
from skyledger.functions.classify import classify_codes, classify_prefix, country_of_airport, flight_scope
from skyledger.functions.text import decimal_comma, sentinel_to_null, with_fallback
from skyledger.functions.timestamps import (
    clock_text,
    lenient_timestamp,
    minutes_between,
)

__all__ = [
    "classify_codes",
    "classify_prefix",
    "clock_text",
    "country_of_airport",
    "decimal_comma",
    "flight_scope",
    "lenient_timestamp",
    "minutes_between",
    "month_start",
    "sentinel_to_null",
    "weekday_name",
    "with_fallback",
]
