"""Reference statements, in DuckDB SQL, of the quality jobs (see ``flight_sql``)."""

from __future__ import annotations

from skyledger.plans.flight_sql import SILVER_FLIGHTS_SQL

FLAGGED_FLIGHTS_SQL = f"""
WITH s AS ({SILVER_FLIGHTS_SQL}),
ap AS (SELECT DISTINCT icao FROM airports WHERE icao IS NOT NULL AND icao <> ''),
al AS (
  SELECT DISTINCT icao FROM (SELECT icao FROM national_airlines UNION ALL SELECT icao FROM foreign_airlines)
  WHERE icao IS NOT NULL AND icao <> ''
)
SELECT s.*,
  EXISTS (SELECT 1 FROM ap WHERE ap.icao = s.origin) AS origin_registered,
  EXISTS (SELECT 1 FROM ap WHERE ap.icao = s.dest) AS dest_registered,
  EXISTS (SELECT 1 FROM al WHERE al.icao = s.airline) AS airline_registered
FROM s
"""

# (order, name, failure condition) with NULL outcomes counted as failures.
RULE_FAILURES = (
    (1, "horarios_previstos_presentes", "sched_dep IS NULL OR sched_arr IS NULL"),
    (2, "situacao_voo_conhecida", "status IS NULL OR status NOT IN ('REALIZADO', 'CANCELADO')"),
    (3, "chegada_prevista_depois_da_partida_prevista", "sched_arr <= sched_dep"),
    (4, "chegada_real_depois_da_partida_real", "actual_arr <= actual_dep"),
    (5, "atraso_partida_plausivel", "dep_delay_min < -120 OR dep_delay_min > 1440"),
    (6, "atraso_chegada_plausivel", "arr_delay_min < -120 OR arr_delay_min > 1440"),
    (7, "empresa_no_cadastro_anac", "NOT airline_registered"),
    (8, "aeroporto_origem_no_cadastro_anac", "NOT origin_registered"),
    (9, "aeroporto_destino_no_cadastro_anac", "NOT dest_registered"),
)

_FAIL_COLUMNS = ", ".join(f"coalesce({cond}, false) AS f{i}" for i, _, cond in RULE_FAILURES)

FLAGGED_WITH_FAILURES_SQL = f"SELECT *, {_FAIL_COLUMNS} FROM ({FLAGGED_FLIGHTS_SQL})"

EXPECTATION_METRICS_SQL = f"WITH f AS ({FLAGGED_WITH_FAILURES_SQL}) " + " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS rule_order, '{name}' AS rule, count(*) FILTER (WHERE NOT f{i}) AS passed, "
    f"count(*) FILTER (WHERE f{i}) AS failed FROM f"
    for i, name, _ in RULE_FAILURES
) + " ORDER BY rule_order"

_REASONS = "concat_ws(' | ', " + ", ".join(f"CASE WHEN f{i} THEN '{name}' END" for i, name, _ in RULE_FAILURES) + ")"
_ANY = " OR ".join(f"f{i}" for i, _, _ in RULE_FAILURES)
_FLAG_COLS = ", ".join(f"f{i}" for i, _, _ in RULE_FAILURES)

QUARANTINE_SQL = (
    f"SELECT * EXCLUDE ({_FLAG_COLS}), {_REASONS} AS quarantine_reasons "
    f"FROM ({FLAGGED_WITH_FAILURES_SQL}) WHERE {_ANY}"
)

QUARANTINE_REASON_COUNTS_SQL = f"""
WITH q AS ({QUARANTINE_SQL})
SELECT 'rule' AS kind, r AS reasons, count(*) AS rows FROM (SELECT unnest(string_split(quarantine_reasons, ' | ')) AS r FROM q) GROUP BY r
UNION ALL
SELECT 'combination', quarantine_reasons, count(*) FROM q GROUP BY quarantine_reasons
"""

QUARANTINE_BY_SOURCE_FILE_SQL = f"WITH f AS ({FLAGGED_WITH_FAILURES_SQL}) " + " UNION ALL ".join(
    f"SELECT source_file, '{name}' AS rule, count(*) AS file_rows, count(*) FILTER (WHERE f{i}) AS failed, "
    f"count(*) FILTER (WHERE f{i})::DOUBLE / count(*) AS failed_share FROM f GROUP BY source_file"
    for i, name, _ in RULE_FAILURES
)

QUALITY_FAILURES_BY_MONTH_SQL = f"WITH f AS (SELECT *, CAST(date_trunc('month', sched_dep) AS DATE) AS month FROM ({FLAGGED_WITH_FAILURES_SQL})) " + " UNION ALL ".join(
    f"SELECT month, CAST({i} AS INTEGER) AS rule_order, '{name}' AS rule, count(*) AS rows, "
    f"count(*) FILTER (WHERE f{i}) AS failed FROM f GROUP BY month"
    for i, name, _ in RULE_FAILURES
)
