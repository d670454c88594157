"""Flight times on one clock.

Airports write local wall-clock times. An airport's offset from UTC holds from
a date on until its next entry, so a local time needs the latest entry that
isn't after its date. The entries of an airport travel as one array, which
keeps every flight row single and the lookup small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import maybe_broadcast

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
UTC_TIMES = {"sched_dep": "origin", "actual_dep": "origin", "sched_arr": "dest", "actual_arr": "dest"}


def offset_periods(offsets: DataFrame) -> DataFrame:
    """(icao, periods): each airport's (valid_from, utc_offset_min) in order."""
    period = F.struct("valid_from", "utc_offset_min")
    return offsets.groupBy("icao").agg(F.sort_array(F.collect_list(period)).alias("periods"))


def offset_at(periods: str, local_time: str) -> Column:
    """The offset in minutes that holds at a local time; NULL before the first entry."""
    day = F.col(local_time).cast("date")
    return F.try_element_at(F.filter(periods, lambda p: p["valid_from"] <= day), F.lit(-1))["utc_offset_min"]


def instant(local_time: str, offset_min: Column) -> Column:
    """The instant of a local time, whatever the session's time zone."""
    micros = F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, `{local_time}`)")
    return F.timestamp_micros(micros - offset_min.cast("long") * 60_000_000)


def with_utc_times(flights: DataFrame, offsets: DataFrame, times: tuple[str, ...] = tuple(UTC_TIMES), broadcast: bool = False) -> DataFrame:
    """Add ``<time>_utc`` for each of ``times``: departures by the clock of the
    origin, arrivals by that of the destination. Rows are kept one to one; a
    missing time, airport or offset gives NULL."""
    out = flights
    for airport in sorted({UTC_TIMES[t] for t in times}):
        lookup = offset_periods(offsets).select(F.col("icao").alias(f"__{airport}"), F.col("periods").alias(f"__{airport}_periods"))
        out = out.join(maybe_broadcast(lookup, broadcast), F.col(airport) == F.col(f"__{airport}"), "left")
    out = out.withColumns({f"{t}_utc": instant(t, offset_at(f"__{UTC_TIMES[t]}_periods", t)) for t in times})
    return out.drop(*[c for c in out.columns if c.startswith("__")])


def elapsed(flights: DataFrame) -> DataFrame:
    """Add scheduled and actual block minutes, truncated toward zero, and
    whether the arrival comes after the departure, both from UTC times."""
    columns = {}
    for kind in ("sched", "actual"):
        start, end = f"{kind}_dep_utc", f"{kind}_arr_utc"
        columns[f"{kind}_block_min"] = F.expr(f"(unix_micros({end}) - unix_micros({start})) div 60000000").cast("int")
        columns[f"{kind}_order_ok"] = F.col(end) > F.col(start)
    return flights.withColumns(columns)
