"""Reference statements, in DuckDB SQL, of the typed-layer, profile and registry
jobs (see ``flight_sql``)."""

from __future__ import annotations

from skyledger.plans.flight_sql import (
    AIRPORT_DIMENSION_SQL,
    FLIGHT_FACT_SQL,
    FLIGHT_WIDE_SQL,
    SILVER_FLIGHTS_SQL,
    _parse,
)

_KEY = "airline, flight_no, auth_code, line_type, origin, dest, sched_dep, actual_dep, sched_arr, actual_arr, status"
_TIMES = ("sched_dep", "actual_dep", "sched_arr", "actual_arr")

SILVER_AIRLINES_SQL = """
SELECT icao, iata_code, legal_name, service, city, state, status, 'nacional' AS registry_origin FROM national_airlines
UNION ALL
SELECT icao, iata_code, legal_name, service, city, state, status, 'estrangeira' FROM foreign_airlines
"""

SILVER_AIRPORTS_SQL = """
SELECT icao, ciad, name, municipality, state AS state_name, served_municipality,
  served_state AS served_state_name, latitude AS latitude_dms, longitude AS longitude_dms,
  try_cast(replace(altitude, ',', '.') AS DOUBLE) AS altitude_m, status
FROM airports
"""

SILVER_OPERATION_CODES_SQL = "SELECT domain, code, description FROM operation_codes"

OPERATION_CODE_SEED_SQL = "SELECT domain, code, description FROM operation_codes"

BRONZE_SILVER_RECONCILIATION_SQL = """
SELECT * , target_rows - source_rows AS difference, target_rows = source_rows AS matches FROM (
  SELECT 'flights' AS target, (SELECT count(*) FROM flight_legs) AS source_rows, (SELECT count(*) FROM flight_legs) AS target_rows
  UNION ALL SELECT 'airlines', (SELECT count(*) FROM national_airlines) + (SELECT count(*) FROM foreign_airlines),
    (SELECT count(*) FROM national_airlines) + (SELECT count(*) FROM foreign_airlines)
  UNION ALL SELECT 'airports', (SELECT count(*) FROM airports), (SELECT count(*) FROM airports)
  UNION ALL SELECT 'operation_codes', (SELECT count(*) FROM operation_codes), (SELECT count(*) FROM operation_codes)
)
"""

SENTINEL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS real_nulls, "
    f"count(*) FILTER (WHERE {c} = 'null') AS null_text, count(*) FILTER (WHERE contains({c}, '.')) AS with_dot FROM flight_legs"
    for c in _TIMES
)

_CAST_COLUMNS = (
    *_TIMES,
    *[f"{t}_date" for t in _TIMES],
    *[f"{t}_hhmm" for t in _TIMES],
    "dep_delay_min", "arr_delay_min", "recovered_min", "reason_code",
)

CAST_SUCCESS_PROFILE_SQL = f"WITH s AS ({SILVER_FLIGHTS_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) AS total FROM s" for c in _CAST_COLUMNS
)

_SHAPE = (
    "CASE WHEN @ IS NULL THEN 'null_value' WHEN @ = 'null' THEN 'null_text' "
    "WHEN regexp_matches(@, '^\\s*$') THEN 'empty' "
    "WHEN regexp_matches(@, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$') THEN 'plain' "
    "WHEN regexp_matches(@, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}\\.\\d{1,9}$') THEN 'fraction' "
    "ELSE 'other' END"
)

TIMESTAMP_FORMAT_PROFILE_SQL = (
    "SELECT column_name, shape, count(*) AS values, count(*) FILTER (WHERE p IS NOT NULL) AS parsed FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {_SHAPE.replace('@', c)} AS shape, {_parse(c)} AS p FROM flight_legs"
        for c in _TIMES
    )
    + ") GROUP BY column_name, shape"
)

AIRLINE_KEY_COVERAGE_SQL = f"""
SELECT registry_origin, count(*) AS rows, count(*) FILTER (WHERE icao IS NOT NULL AND icao <> '') AS with_code
FROM ({SILVER_AIRLINES_SQL}) GROUP BY registry_origin ORDER BY registry_origin
"""

ROWS_PER_FILE_SQL = """
SELECT source_file, count(*) AS rows, max(ingested_at) AS last_ingested_at
FROM flight_legs GROUP BY source_file ORDER BY source_file
"""

DISTINCT_AIRPORT_CODES_SQL = """
SELECT origin AS airport_icao FROM flight_legs WHERE origin IS NOT NULL AND origin <> ''
UNION SELECT dest FROM flight_legs WHERE dest IS NOT NULL AND dest <> ''
"""

EXACT_DUPLICATE_LEGS_SQL = f"""
SELECT {_KEY}, count(*) AS copies, list_sort(list(DISTINCT source_file)) AS files,
  min(ingested_at) AS first_ingested_at
FROM ({SILVER_FLIGHTS_SQL}) GROUP BY ALL HAVING count(*) >= 2
"""

LATE_REPORTED_LEGS_SQL = f"""
SELECT source_file, sched_month, count(*) AS legs,
  CAST((year(file_month) * 12 + month(file_month)) - (year(sched_month) * 12 + month(sched_month)) AS INTEGER) AS months_late
FROM (
  SELECT source_file, CAST(date_trunc('month', sched_dep) AS DATE) AS sched_month,
    make_date(CAST(regexp_extract(source_file, '^vra_(\\d{{4}})_(0[1-9]|1[0-2])\\.csv$', 1) AS INTEGER),
              CAST(regexp_extract(source_file, '^vra_(\\d{{4}})_(0[1-9]|1[0-2])\\.csv$', 2) AS INTEGER), 1) AS file_month
  FROM ({SILVER_FLIGHTS_SQL})
  WHERE sched_dep IS NOT NULL AND regexp_matches(source_file, '^vra_(\\d{{4}})_(0[1-9]|1[0-2])\\.csv$')
) WHERE file_month <> sched_month
GROUP BY source_file, sched_month, file_month
"""

CANCELLATIONS_BY_REASON_SQL = f"""
SELECT airline, reason_code, cancelled, cancelled::DOUBLE / sum(cancelled) OVER (PARTITION BY airline) AS share_of_airline
FROM (SELECT airline, reason_code, count(*) AS cancelled FROM ({SILVER_FLIGHTS_SQL})
      WHERE status = 'CANCELADO' GROUP BY airline, reason_code)
"""

EARLIEST_SCHEDULED_LEGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sched_dep NULLS FIRST, airline NULLS FIRST, flight_no NULLS FIRST,
  origin NULLS FIRST, dest NULLS FIRST, actual_dep NULLS FIRST, dep_delay_min NULLS FIRST, status NULLS FIRST) AS INTEGER) AS position,
  airline, flight_no, origin, dest, sched_dep, actual_dep, dep_delay_min, status
FROM ({SILVER_FLIGHTS_SQL}) ORDER BY position LIMIT 5
"""

FACT_GRAIN_RECONCILIATION_SQL = f"""
WITH s AS ({SILVER_FLIGHTS_SQL}),
c AS (
  SELECT (SELECT count(*) FROM s) AS silver_rows,
    (SELECT count(*) FROM (SELECT DISTINCT {_KEY} FROM s)) AS keys,
    (SELECT count(*) FROM ({FLIGHT_FACT_SQL})) AS fact_rows,
    (SELECT count(*) FROM ({FLIGHT_WIDE_SQL})) AS wide_rows,
    (SELECT count(*) FROM ({AIRPORT_DIMENSION_SQL})) AS dimension_rows,
    (SELECT count(*) FROM ({DISTINCT_AIRPORT_CODES_SQL})) AS airport_codes
)
SELECT silver_rows, silver_rows - keys AS duplicate_rows, fact_rows, wide_rows, dimension_rows, airport_codes,
  fact_rows = keys AND wide_rows = fact_rows AND dimension_rows = airport_codes AS matches FROM c
"""

DIMENSION_COVERAGE_CHECK_SQL = f"""
WITH f AS ({FLIGHT_FACT_SQL}), d AS ({AIRPORT_DIMENSION_SQL}),
r AS (
  SELECT 'origin' AS role, origin AS code FROM f WHERE origin IS NOT NULL AND origin <> ''
  UNION ALL SELECT 'dest', dest FROM f WHERE dest IS NOT NULL AND dest <> ''
)
SELECT role, count(*) AS with_code, count(d.airport_icao) AS covered, count(*) - count(d.airport_icao) AS uncovered,
  count(*) FILTER (WHERE d.airport_icao IS NOT NULL AND NOT d.in_registry) AS unregistered,
  count(*) FILTER (WHERE d.airport_country = 'Exterior') AS foreign
FROM r LEFT JOIN d ON d.airport_icao = r.code GROUP BY role
"""

UNREGISTERED_AIRPORTS_FLOWN_SQL = """
SELECT code AS airport_icao, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals,
  CASE WHEN regexp_matches(code, '^S[BDIJNSW]') THEN 'Brasil' ELSE 'Exterior' END AS country
FROM (SELECT origin AS code, 1 AS dep, 0 AS arr FROM flight_legs UNION ALL SELECT dest, 0, 1 FROM flight_legs)
WHERE code IS NOT NULL AND code <> ''
  AND code NOT IN (SELECT icao FROM airports WHERE icao IS NOT NULL AND icao <> '')
GROUP BY code
"""

UNREGISTERED_AIRLINES_FLOWN_SQL = f"""
SELECT airline, count(*) AS legs, min(sched_dep) AS first_sched_dep, max(sched_dep) AS last_sched_dep
FROM ({SILVER_FLIGHTS_SQL})
WHERE airline IS NOT NULL AND airline <> ''
  AND airline NOT IN (SELECT icao FROM national_airlines WHERE icao IS NOT NULL
                      UNION SELECT icao FROM foreign_airlines WHERE icao IS NOT NULL)
GROUP BY airline
"""

REGISTRY_DUPLICATE_CODES_SQL = """
SELECT kind, icao, count(*) AS rows, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names,
  count(*) FILTER (WHERE active) AS active_rows
FROM (
  SELECT 'airport' AS kind, icao, name, status = 'ATIVO' AS active FROM airports
  UNION ALL SELECT 'airline', icao, legal_name, status = 'ATIVA' FROM national_airlines
  UNION ALL SELECT 'airline', icao, legal_name, status = 'ATIVA' FROM foreign_airlines
) WHERE icao IS NOT NULL AND icao <> '' GROUP BY kind, icao HAVING count(*) >= 2
"""


REGISTRY_KEY_LOOKUP_SQL = """
SELECT 'airport' AS kind, icao, name, municipality AS place, status, CAST(NULL AS VARCHAR) AS registry_origin
FROM airports WHERE icao IN ('SBGR', 'SBSP', 'SBRJ', 'SBGL', 'SBBR', 'SBKP', 'SBCF', 'SBPA')
ORDER BY icao, name NULLS FIRST
"""

AIRLINE_REASON_MIX_BY_MONTH_SQL = f"""
SELECT airline, month, reason_code, cancelled,
  cancelled::DOUBLE / sum(cancelled) OVER (PARTITION BY airline, month) AS share_of_airline_month
FROM (SELECT airline, CAST(date_trunc('month', sched_dep) AS DATE) AS month, reason_code, count(*) AS cancelled
      FROM ({SILVER_FLIGHTS_SQL}) WHERE status = 'CANCELADO' GROUP BY airline, month, reason_code)
"""
