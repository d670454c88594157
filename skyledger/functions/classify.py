"""Classification expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.config import (
    BRAZIL_AIRPORT_PATTERN,
    COUNTRY_ABROAD,
    COUNTRY_BRAZIL,
    DOMESTIC_LINE_TYPES,
    INTERNATIONAL_LINE_TYPES,
    SCOPE_DOMESTIC,
    SCOPE_INTERNATIONAL,
    SCOPE_UNKNOWN,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_prefix(c: Column | str, pattern: str, match: str, other: str) -> Column:
    """``match`` when the text matches the regex, else ``other`` (NULL included)."""
    return F.when(_col(c).rlike(pattern), F.lit(match)).otherwise(F.lit(other))


def country_of_airport(code: Column | str) -> Column:
    """'Brasil' for Brazilian ICAO prefixes (case-sensitive), else 'Exterior'."""
    return classify_prefix(code, BRAZIL_AIRPORT_PATTERN, COUNTRY_BRAZIL, COUNTRY_ABROAD)


def classify_codes(c: Column | str, groups: Mapping[str, Sequence[str]], default: str) -> Column:
    """Label from the first group whose code list holds the value; ``default``
    for anything else, NULL included."""
    expr = None
    for label, codes in groups.items():
        cond = _col(c).isin(*codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def flight_scope(line_type: Column | str) -> Column:
    """Domestic, international or unclassified, from the line type."""
    return classify_codes(
        line_type,
        {SCOPE_DOMESTIC: DOMESTIC_LINE_TYPES, SCOPE_INTERNATIONAL: INTERNATIONAL_LINE_TYPES},
        SCOPE_UNKNOWN,
    )
