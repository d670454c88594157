"""Reference statements, in DuckDB SQL, of the jobs on how flights follow each other."""

from __future__ import annotations

from skyledger.plans.flight_sql import FLIGHT_FACT_SQL, SILVER_FLIGHTS_SQL

_KEY = "airline, flight_no, auth_code, line_type, origin, dest, sched_dep, actual_dep, sched_arr, actual_arr, status"


def _utc(time: str, airport: str) -> str:
    offset = (
        f"(SELECT arg_max(o.utc_offset_min, o.valid_from) FROM airport_clock_offsets o "
        f"WHERE o.icao = l.{airport} AND o.valid_from <= CAST(l.{time} AS DATE))"
    )
    return f"(l.{time} - to_minutes(CAST({offset} AS BIGINT))) AT TIME ZONE 'UTC'"


FLIGHT_UTC_TIMES_SQL = f"""
WITH timed AS (
  SELECT {_KEY}, source_file,
    {_utc('sched_dep', 'origin')} AS sched_dep_utc, {_utc('actual_dep', 'origin')} AS actual_dep_utc,
    {_utc('sched_arr', 'dest')} AS sched_arr_utc, {_utc('actual_arr', 'dest')} AS actual_arr_utc
  FROM ({SILVER_FLIGHTS_SQL}) l
)
SELECT *,
  CAST(trunc((epoch_us(sched_arr_utc) - epoch_us(sched_dep_utc)) / 60000000.0) AS INTEGER) AS sched_block_min,
  CAST(trunc((epoch_us(actual_arr_utc) - epoch_us(actual_dep_utc)) / 60000000.0) AS INTEGER) AS actual_block_min,
  sched_arr_utc > sched_dep_utc AS sched_order_ok, actual_arr_utc > actual_dep_utc AS actual_order_ok
FROM timed
"""

ROUTE_SERVICE_PERIODS_SQL = f"""
WITH days AS (
  SELECT airline, route, sched_dep_date AS d, count(*) AS n FROM ({FLIGHT_FACT_SQL})
  WHERE is_completed AND airline IS NOT NULL AND route IS NOT NULL AND sched_dep_date IS NOT NULL GROUP BY ALL
), starts AS (
  SELECT s.*, lag(d) OVER (PARTITION BY airline, route ORDER BY d) AS before FROM days s
), firsts AS (
  SELECT airline, route, d AS first_date, CAST(d - before AS INTEGER) AS pause_days,
    CAST(row_number() OVER w AS INTEGER) AS period_no, lead(d) OVER w AS next_first
  FROM starts WHERE before IS NULL OR d - before > 30 WINDOW w AS (PARTITION BY airline, route ORDER BY d)
)
SELECT f.airline, f.route, period_no, first_date, max(d) AS last_date, count(*) AS days, CAST(sum(n) AS BIGINT) AS legs, any_value(pause_days) AS pause_days
FROM firsts f JOIN days s ON s.airline = f.airline AND s.route = f.route AND d >= first_date AND (next_first IS NULL OR d < next_first)
GROUP BY f.airline, f.route, period_no, first_date
"""

AIRPORT_DISRUPTION_DAYS_SQL = f"""
WITH days AS (
  SELECT origin AS airport_icao, sched_dep_date AS day, count(*) AS legs,
    count(*) FILTER (is_cancelled OR dep_delay_min > 60) AS disrupted
  FROM ({FLIGHT_FACT_SQL}) WHERE sched_dep_date IS NOT NULL AND origin <> '' GROUP BY ALL
), usual AS (
  SELECT a.airport_icao, a.day, a.legs, a.disrupted, CAST(sum(b.legs) AS BIGINT) AS usual_legs, CAST(sum(b.disrupted) AS BIGINT) AS usual_disrupted
  FROM days a JOIN days b ON a.airport_icao = b.airport_icao AND b.day BETWEEN a.day - 28 AND a.day - 1 GROUP BY ALL
)
SELECT * FROM usual WHERE legs >= 10 AND disrupted * usual_legs > 2 * usual_disrupted * legs
"""
