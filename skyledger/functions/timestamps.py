"""Typing of the airport-local wall-clock times carried as text in flight files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.config import NULL_TIME_TEXT

# Accepted text shapes, surrounding white space aside: yyyy, yyyy-MM or
# yyyy-MM-dd, optionally followed by a space or 'T' and HH:mm, HH:mm:ss or
# HH:mm:ss.fraction. Spark's own cast is more lenient (one-digit fields, a bare
# hour, zone suffixes), so the shape is checked first and the cast (which
# trims white space itself) only validates the calendar.
LOCAL_DATETIME_SHAPE = r"^\s*\d{4}(-\d{2}(-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?)?)?\s*$"


def lenient_timestamp(text: Column | str, sentinel: str = NULL_TIME_TEXT) -> Column:
    """Parse text into ``timestamp_ntz``; the sentinel, bad shapes and impossible
    dates become NULL instead of failing the row. Fractions beyond microseconds
    are truncated."""
    text = F.col(text) if isinstance(text, str) else text
    return (
        F.when(text == F.lit(sentinel), F.lit(None).cast("timestamp_ntz"))
        .when(text.rlike(LOCAL_DATETIME_SHAPE), text.try_cast("timestamp_ntz"))
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, the elapsed time truncated toward
    zero (15m59s is 15, -90s is -1). NULL when either side is NULL."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MINUTE", start, end).cast("int")


def clock_text(ts: Column | str) -> Column:
    """The ``HH:mm`` clock time of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "HH:mm")
