"""Calendar attributes of a scheduled time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.config import WEEKDAY_NAMES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_name(day: Column | str, names: tuple[str, ...] = WEEKDAY_NAMES) -> Column:
    """Name of the weekday of a date, Sunday first; NULL for a NULL date.

    The NULL guard is explicit: an array lookup over literals with a NULL
    index can be folded into a CASE whose fallback is the last element."""
    day = _col(day)
    return F.when(day.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in names]), F.dayofweek(day)))


def month_start(day: Column | str) -> Column:
    """Midnight starting the month of a date, as ``timestamp_ntz`` (zone-free)."""
    return F.trunc(_col(day), "month").cast("timestamp_ntz")
