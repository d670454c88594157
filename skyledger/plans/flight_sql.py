"""Reference statements, in DuckDB SQL, of what the flight jobs return.

They restate each job's definition independently of the Spark code and are
used by the tests to check the Spark results on the same Parquet tables
(registered as views under their table names). Run-time audit columns
(``transformed_at``, ``processed_at``, ``quarantined_at``) are left out, as
they differ between any two runs.
"""

from __future__ import annotations

_SHAPE = r"^\d{4}(-\d{2}(-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?)?)?$"


def _parse(col: str) -> str:
    """DuckDB expression typing one raw flight time the way the typed layer does."""
    s = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    norm = (
        f"CASE length({s}) WHEN 4 THEN {s} || '-01-01 00:00:00' "
        f"WHEN 7 THEN {s} || '-01 00:00:00' WHEN 10 THEN {s} || ' 00:00:00' "
        f"WHEN 16 THEN replace({s}, 'T', ' ') || ':00' "
        f"WHEN 19 THEN replace({s}, 'T', ' ') "
        f"ELSE replace(substr({s}, 1, 19), 'T', ' ') || '.' || rpad(substr({s}, 21, 6), 6, '0') END"
    )
    return (
        f"CASE WHEN {col} = 'null' THEN NULL "
        f"WHEN regexp_matches({s}, '{_SHAPE}') THEN try_cast({norm} AS TIMESTAMP) END"
    )


def _minutes(a: str, b: str) -> str:
    return f"CAST(trunc((epoch_us({b}) - epoch_us({a})) / 60000000.0) AS INTEGER)"


SILVER_FLIGHTS_SQL = f"""
SELECT airline, flight_no, auth_code, line_type, origin, dest,
  sd AS sched_dep, CAST(sd AS DATE) AS sched_dep_date, strftime(sd, '%H:%M') AS sched_dep_hhmm,
  ad AS actual_dep, CAST(ad AS DATE) AS actual_dep_date, strftime(ad, '%H:%M') AS actual_dep_hhmm,
  sa AS sched_arr, CAST(sa AS DATE) AS sched_arr_date, strftime(sa, '%H:%M') AS sched_arr_hhmm,
  aa AS actual_arr, CAST(aa AS DATE) AS actual_arr_date, strftime(aa, '%H:%M') AS actual_arr_hhmm,
  status, reason_code, dep_delay_min, arr_delay_min, dep_delay_min - arr_delay_min AS recovered_min,
  source_file, ingested_at
FROM (
  SELECT *, {_minutes('sd', 'ad')} AS dep_delay_min, {_minutes('sa', 'aa')} AS arr_delay_min
  FROM (
    SELECT airline, flight_no, auth_code, line_type, origin, dest,
      {_parse('sched_dep')} AS sd, {_parse('actual_dep')} AS ad,
      {_parse('sched_arr')} AS sa, {_parse('actual_arr')} AS aa,
      status, CASE WHEN reason_code = 'N/A' THEN NULL ELSE reason_code END AS reason_code,
      source_file, ingested_at
    FROM flight_legs
  )
)
"""

AIRLINE_SURVIVORS_SQL = """
SELECT icao, legal_name, registry_origin, status FROM (
  SELECT *, row_number() OVER (PARTITION BY icao ORDER BY
    CASE WHEN status = 'ATIVA' THEN 0 ELSE 1 END, legal_name NULLS FIRST, registry_origin NULLS FIRST,
    iata_code NULLS FIRST, service NULLS FIRST, city NULLS FIRST, state NULLS FIRST) AS rn
  FROM (
    SELECT icao, iata_code, legal_name, service, city, state, status, 'nacional' AS registry_origin FROM national_airlines
    UNION ALL
    SELECT icao, iata_code, legal_name, service, city, state, status, 'estrangeira' FROM foreign_airlines
  ) WHERE icao IS NOT NULL AND icao <> ''
) WHERE rn = 1
"""

AIRPORT_DIMENSION_SQL = f"""
WITH silver AS ({SILVER_FLIGHTS_SQL}),
codes AS (
  SELECT origin AS code FROM silver WHERE origin IS NOT NULL AND origin <> ''
  UNION SELECT dest FROM silver WHERE dest IS NOT NULL AND dest <> ''
),
surv AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY icao ORDER BY name NULLS FIRST, ciad NULLS FIRST) AS rn
    FROM airports WHERE icao IS NOT NULL AND icao <> ''
  ) WHERE rn = 1
)
SELECT c.code AS airport_icao,
  coalesce(s.name, 'AEROPORTO FORA DO CADASTRO ANAC (' || c.code || ')') AS airport_name,
  s.municipality AS airport_municipality, s.state AS airport_state,
  CASE WHEN regexp_matches(c.code, '^S[BDIJNSW]') THEN 'Brasil' ELSE 'Exterior' END AS airport_country,
  s.icao IS NOT NULL AS in_registry
FROM codes c LEFT JOIN surv s ON s.icao = c.code
"""

FLIGHT_FACT_SQL = f"""
WITH legs AS (
  SELECT DISTINCT airline, flight_no, auth_code, line_type, origin, dest, sched_dep, actual_dep,
    sched_arr, actual_arr, status FROM ({SILVER_FLIGHTS_SQL})
),
d AS (
  SELECT *, {_minutes('sched_dep', 'actual_dep')} AS dd, {_minutes('sched_arr', 'actual_arr')} AS ad FROM legs
),
m AS (
  SELECT *, (coalesce(NOT (dd BETWEEN -120 AND 1440), false) OR coalesce(NOT (ad BETWEEN -120 AND 1440), false)) AS oor FROM d
),
surv AS ({AIRLINE_SURVIVORS_SQL}),
auth AS (SELECT code, description FROM operation_codes WHERE domain = 'auth_code'),
line AS (SELECT code, description FROM operation_codes WHERE domain = 'line_type')
SELECT m.airline,
  coalesce(s.legal_name, 'COMPANHIA NAO CADASTRADA (' || m.airline || ')') AS airline_name,
  s.registry_origin AS airline_registry,
  m.flight_no, m.auth_code,
  coalesce(a.description, 'Codigo nao catalogado (' || m.auth_code || ')') AS auth_description,
  m.line_type,
  coalesce(l.description, 'Codigo nao catalogado (' || m.line_type || ')') AS line_description,
  CASE WHEN m.line_type IN ('N', 'C') THEN 'Domestico' WHEN m.line_type IN ('I', 'G') THEN 'Internacional'
       ELSE 'Nao classificado' END AS flight_scope,
  m.origin, m.dest, m.origin || ' - ' || m.dest AS route,
  m.sched_dep, CAST(m.sched_dep AS DATE) AS sched_dep_date, strftime(m.sched_dep, '%H:%M') AS sched_dep_hhmm,
  CAST(hour(m.sched_dep) AS INTEGER) AS sched_hour,
  ['domingo', 'segunda', 'terca', 'quarta', 'quinta', 'sexta', 'sabado'][dayofweek(m.sched_dep) + 1] AS weekday,
  CAST(date_trunc('month', CAST(m.sched_dep AS DATE)) AS TIMESTAMP) AS month_ref,
  m.actual_dep, m.sched_arr, m.actual_arr,
  CASE WHEN NOT m.oor THEN m.dd END AS dep_delay_min,
  CASE WHEN NOT m.oor THEN m.ad END AS arr_delay_min,
  CASE WHEN NOT m.oor THEN m.dd - m.ad END AS recovered_min,
  m.oor AS delay_out_of_range,
  CASE WHEN NOT m.oor THEN m.dd END <= 15 AS dep_on_time,
  CASE WHEN NOT m.oor THEN m.ad END <= 15 AS arr_on_time,
  m.status, m.status = 'CANCELADO' AS is_cancelled, m.status = 'REALIZADO' AS is_completed
FROM m
LEFT JOIN surv s ON s.icao = m.airline
LEFT JOIN auth a ON a.code = m.auth_code
LEFT JOIN line l ON l.code = m.line_type
"""

FLIGHT_WIDE_SQL = f"""
WITH fact AS ({FLIGHT_FACT_SQL}), dim AS ({AIRPORT_DIMENSION_SQL})
SELECT f.airline, f.airline_name, f.flight_no, f.auth_code, f.auth_description, f.line_type,
  f.line_description, f.flight_scope, f.origin, f.dest, f.sched_dep, f.sched_dep_date, f.sched_dep_hhmm,
  f.sched_hour, f.weekday, f.month_ref, f.actual_dep, f.sched_arr, f.actual_arr, f.dep_delay_min,
  f.arr_delay_min, f.recovered_min, f.delay_out_of_range, f.dep_on_time, f.arr_on_time, f.status,
  f.is_cancelled, f.is_completed, f.route AS route_icao,
  coalesce(o.airport_municipality, f.origin) || ' - ' || coalesce(d.airport_municipality, f.dest) AS route_municipalities,
  o.airport_name AS origin_airport_name, o.airport_municipality AS origin_municipality,
  o.airport_state AS origin_state, o.airport_country AS origin_country,
  d.airport_name AS dest_airport_name, d.airport_municipality AS dest_municipality,
  d.airport_state AS dest_state, d.airport_country AS dest_country
FROM fact f LEFT JOIN dim o ON o.airport_icao = f.origin LEFT JOIN dim d ON d.airport_icao = f.dest
"""


def over_wide(select: str) -> str:
    """A statement over the wide table, which it names ``wide``."""
    return f"WITH wide AS ({FLIGHT_WIDE_SQL}) {select}"


_RATE = "CASE WHEN count({f}) = 0 THEN NULL ELSE count(*) FILTER (WHERE {f})::DOUBLE / count({f}) END"
PUNCTUALITY_MEASURES_SQL = (
    "count(*) AS legs, count(*) FILTER (WHERE is_completed) AS completed_legs, count(*) FILTER (WHERE is_cancelled) AS cancelled_legs, "
    "count(*) FILTER (WHERE is_cancelled)::DOUBLE / count(*) AS cancel_rate, avg(dep_delay_min) AS avg_dep_delay, "
    "avg(arr_delay_min) AS avg_arr_delay, "
    + _RATE.format(f="dep_on_time") + " AS dep_on_time_rate, "
    + _RATE.format(f="arr_on_time") + " AS arr_on_time_rate"
)

DELAY_BY_HOUR_SQL = over_wide(
    "SELECT sched_hour, count(*) AS legs, avg(dep_delay_min) AS avg_dep_delay, "
    + _RATE.format(f="dep_on_time") + " AS dep_on_time_rate "
    "FROM wide WHERE sched_hour IS NOT NULL GROUP BY sched_hour ORDER BY sched_hour"
)

CRITICAL_HOURS_SQL = over_wide(
    "SELECT CAST(row_number() OVER (ORDER BY avg_dep_delay DESC, sched_hour) AS INTEGER) AS rank, "
    "sched_hour, legs, avg_dep_delay, dep_on_time_rate FROM ("
    "SELECT sched_hour, count(*) AS legs, avg(dep_delay_min) AS avg_dep_delay, "
    + _RATE.format(f="dep_on_time") + " AS dep_on_time_rate "
    "FROM wide WHERE sched_hour IS NOT NULL GROUP BY sched_hour) WHERE avg_dep_delay IS NOT NULL "
    "ORDER BY rank LIMIT 3"
)

AIRLINE_PERFORMANCE_SQL = over_wide(
    f"SELECT airline, max(airline_name) AS airline_name, {PUNCTUALITY_MEASURES_SQL} FROM wide "
    "GROUP BY airline ORDER BY legs DESC, airline"
)


def punctuality_by_sql(key: str, label: str | None = None) -> str:
    """Punctuality measures grouped by ``key`` (with an optional constant label)."""
    lab = f"max({label}) AS {label}, " if label else ""
    return over_wide(f"SELECT {key}, {lab}{PUNCTUALITY_MEASURES_SQL} FROM wide GROUP BY {key}")


PUNCTUALITY_BY_SCOPE_SQL = punctuality_by_sql("flight_scope")
PUNCTUALITY_BY_ROUTE_SQL = punctuality_by_sql("route_icao")
PUNCTUALITY_BY_WEEKDAY_SQL = punctuality_by_sql("weekday")
PUNCTUALITY_BY_MONTH_SQL = punctuality_by_sql("month_ref")
AUTH_CODE_PUNCTUALITY_SQL = punctuality_by_sql("auth_code", "auth_description")

AIRLINE_MONTH_SCORECARD_SQL = over_wide(
    f"SELECT airline, max(airline_name) AS airline_name, month_ref, {PUNCTUALITY_MEASURES_SQL} "
    "FROM wide GROUP BY airline, month_ref"
)

RECOVERY_BREAKDOWN_SQL = over_wide(
    "SELECT count(*) AS recovered_legs, count(*) FILTER (WHERE arr_delay_min <= 0) AS arrived_early_or_on_schedule, "
    "count(*) FILTER (WHERE arr_delay_min > 0) AS arrived_late, count(*) FILTER (WHERE arr_delay_min > 15) AS late_over_15 "
    "FROM wide WHERE recovered_min > 0"
)

ONTIME_NULLS_BY_STATUS_SQL = over_wide(
    "SELECT status, count(*) AS legs, count(*) FILTER (WHERE dep_on_time IS NULL) AS null_dep_on_time, "
    "count(*) FILTER (WHERE month_ref IS NULL) AS null_month FROM wide GROUP BY status"
)


def airport_punctuality_sql(role: str) -> str:
    side = "dep" if role == "origin" else "arr"
    return over_wide(
        f"SELECT {role} AS airport_icao, max({role}_airport_name) AS airport_name, "
        f"max({role}_country) AS airport_country, count(*) AS legs, "
        "count(*) FILTER (WHERE is_cancelled)::DOUBLE / count(*) AS cancel_rate, "
        f"avg({side}_delay_min) AS avg_delay, " + _RATE.format(f=f"{side}_on_time") + " AS on_time_rate "
        f"FROM wide WHERE {role} IS NOT NULL AND {role} <> '' GROUP BY {role} ORDER BY legs DESC, airport_icao"
    )


AIRPORT_DEPARTURE_PUNCTUALITY_SQL = airport_punctuality_sql("origin")
AIRPORT_ARRIVAL_PUNCTUALITY_SQL = airport_punctuality_sql("dest")

WORST_ROUTES_TOP_K_SQL = over_wide(
    "SELECT CAST(row_number() OVER (ORDER BY avg_arr_delay DESC, route_icao) AS INTEGER) AS rank, "
    "route_icao, route_municipalities, legs, measured, avg_arr_delay FROM ("
    "SELECT route_icao, max(route_municipalities) AS route_municipalities, count(*) AS legs, "
    "count(arr_delay_min) AS measured, avg(arr_delay_min) AS avg_arr_delay FROM wide "
    "WHERE route_icao IS NOT NULL GROUP BY route_icao) WHERE measured >= 50 ORDER BY rank LIMIT 10"
)

WEEKDAY_HOUR_GRID_SQL = over_wide(
    "SELECT weekday, sched_hour, count(*) AS legs, avg(dep_delay_min) AS avg_dep_delay, "
    + _RATE.format(f="dep_on_time") + " AS dep_on_time_rate "
    "FROM wide WHERE sched_hour IS NOT NULL GROUP BY weekday, sched_hour"
)

AIRPORT_DAILY_MOVEMENTS_SQL = over_wide(
    "SELECT airport_icao, day, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals, "
    "count(*) AS movements FROM ("
    "SELECT origin AS airport_icao, CAST(sched_dep AS DATE) AS day, 1 AS dep, 0 AS arr FROM wide "
    "WHERE origin IS NOT NULL AND origin <> '' AND sched_dep IS NOT NULL "
    "UNION ALL SELECT dest, CAST(sched_arr AS DATE), 0, 1 FROM wide "
    "WHERE dest IS NOT NULL AND dest <> '' AND sched_arr IS NOT NULL) GROUP BY airport_icao, day"
)

AIRPORT_PEAK_HOUR_SQL = over_wide(
    "SELECT airport_icao, sum(n)::BIGINT AS departures, "
    "CAST(arg_max(sched_hour, n * 100 - sched_hour) AS INTEGER) AS peak_hour, max(n) AS peak_departures, "
    "max(n)::DOUBLE / sum(n) AS peak_share FROM ("
    "SELECT origin AS airport_icao, sched_hour, count(*) AS n FROM wide "
    "WHERE origin IS NOT NULL AND origin <> '' AND sched_hour IS NOT NULL GROUP BY origin, sched_hour"
    ") GROUP BY airport_icao"
)

DELAY_HISTOGRAM_SQL = over_wide(
    "SELECT kind, bucket_start, legs, legs::DOUBLE / sum(legs) OVER (PARTITION BY kind) AS share FROM ("
    "SELECT kind, CAST(floor(delay / 15) * 15 AS INTEGER) AS bucket_start, count(*) AS legs FROM ("
    "SELECT 'dep' AS kind, dep_delay_min AS delay FROM wide UNION ALL "
    "SELECT 'arr', arr_delay_min FROM wide) WHERE delay IS NOT NULL GROUP BY ALL)"
)

SCHEDULED_BLOCK_TIME_BY_ROUTE_SQL = over_wide(
    "SELECT route_icao, count(*) AS legs, avg(b) AS avg_block_min, min(b) AS min_block_min, "
    "max(b) AS max_block_min, count(*) FILTER (WHERE b <= 0) AS nonpositive FROM ("
    f"SELECT route_icao, {_minutes('sched_dep', 'sched_arr')} AS b FROM wide "
    "WHERE route_icao IS NOT NULL AND sched_dep IS NOT NULL AND sched_arr IS NOT NULL) GROUP BY route_icao"
)

RECOVERED_MINUTES_BY_ROUTE_SQL = over_wide(
    "SELECT route_icao, count(*) AS legs, avg(recovered_min) AS avg_recovered_min, "
    "count(*) FILTER (WHERE recovered_min > 0)::DOUBLE / count(*) AS recovered_share, "
    "count(*) FILTER (WHERE recovered_min > 0 AND arr_delay_min > 15)::DOUBLE / count(*) AS still_late_share "
    "FROM wide WHERE route_icao IS NOT NULL AND recovered_min IS NOT NULL GROUP BY route_icao"
)

ROUTE_DELAY_OUTLIERS_SQL = over_wide(
    """
, r AS (SELECT route_icao, airline, flight_no, sched_dep, dep_delay_min FROM wide
        WHERE route_icao IS NOT NULL AND dep_delay_min IS NOT NULL),
n AS (SELECT route_icao, count(*) AS n FROM r GROUP BY route_icao HAVING count(*) >= 20),
med AS (
  SELECT route_icao, v AS med FROM (
    SELECT r.route_icao, r.dep_delay_min AS v, n.n,
      row_number() OVER (PARTITION BY r.route_icao ORDER BY r.dep_delay_min) AS i
    FROM r JOIN n USING (route_icao)) WHERE i = CAST(ceil(n / 2.0) AS BIGINT)
),
mad AS (
  SELECT route_icao, d AS mad FROM (
    SELECT r.route_icao, abs(r.dep_delay_min - med.med) AS d, n.n,
      row_number() OVER (PARTITION BY r.route_icao ORDER BY abs(r.dep_delay_min - med.med)) AS i
    FROM r JOIN n USING (route_icao) JOIN med USING (route_icao)) WHERE i = CAST(ceil(n / 2.0) AS BIGINT)
)
SELECT r.route_icao, r.airline, r.flight_no, r.sched_dep, r.dep_delay_min,
  CAST(med.med AS INTEGER) AS route_median, CAST(mad.mad AS INTEGER) AS route_mad
FROM r JOIN med USING (route_icao) JOIN mad USING (route_icao)
WHERE abs(r.dep_delay_min - med.med) > 5 * greatest(mad.mad, 1)
"""
)

MONTH_PARTITIONED_WIDE_WRITE_SQL = over_wide("SELECT month_ref, count(*) AS rows FROM wide GROUP BY month_ref")

ROUTE_MONTHLY_TREND_SQL = over_wide(
    "SELECT route_icao, month_ref, legs, dep_on_time_rate, arr_on_time_rate, "
    "dep_on_time_rate - lag(dep_on_time_rate) OVER (PARTITION BY route_icao ORDER BY month_ref) AS dep_rate_change "
    "FROM (SELECT route_icao, month_ref, count(*) AS legs, "
    + _RATE.format(f="dep_on_time") + " AS dep_on_time_rate, "
    + _RATE.format(f="arr_on_time") + " AS arr_on_time_rate "
    "FROM wide WHERE route_icao IS NOT NULL AND month_ref IS NOT NULL GROUP BY route_icao, month_ref)"
)
