"""Reference statements, in DuckDB SQL, of the documentation, tag and lineage
audits (see ``flight_sql``)."""

from __future__ import annotations

DOCUMENTATION_COVERAGE_SQL = """
SELECT table_schema, table_name, count(*) AS columns,
  count(*) FILTER (WHERE comment IS NULL OR comment = '') AS undocumented,
  CAST(round(CAST(100 * (count(*) - count(*) FILTER (WHERE comment IS NULL OR comment = '')) AS DECIMAL(20, 0)) / count(*), 1) AS DOUBLE) AS pct_documented
FROM catalog_columns WHERE table_catalog = 'flightops' AND table_schema IN ('silver', 'gold')
GROUP BY table_schema, table_name ORDER BY table_schema, table_name
"""

UNDOCUMENTED_COLUMNS_LIST_SQL = """
SELECT table_schema, table_name, column_name, ordinal_position,
  CASE WHEN comment IS NULL THEN 'null' WHEN comment = '' THEN 'empty' ELSE 'blank' END AS problem
FROM catalog_columns
WHERE table_catalog = 'flightops' AND table_schema IN ('bronze', 'silver', 'quality', 'gold')
  AND (comment IS NULL OR comment = '' OR regexp_matches(comment, '^\\s+$'))
ORDER BY table_schema, table_name, ordinal_position
"""

TAG_LISTING_SQL = """
SELECT table_name, tag_name, tag_value FROM table_tags
WHERE catalog_name = 'flightops' AND schema_name = 'gold'
ORDER BY table_name, tag_name
"""

LINEAGE_EDGES_SQL = """
SELECT DISTINCT coalesce(nullif(source_table_full_name, ''), '(arquivo no volume)') AS source,
  target_table_full_name AS target
FROM lineage_events
WHERE event_date >= DATE '2026-09-01' - INTERVAL 7 DAY AND starts_with(target_table_full_name, 'flightops.')
ORDER BY target, source
"""

TABLE_LAST_LINEAGE_ACTIVITY_SQL = """
SELECT target_table_full_name AS target, count(*) AS writes, count(DISTINCT run_id) AS runs,
  min(event_time) AS first_write, max(event_time) AS last_write,
  coalesce(list_sort(list(DISTINCT source_table_full_name) FILTER (WHERE source_table_full_name IS NOT NULL AND source_table_full_name <> '')), []) AS sources
FROM lineage_events WHERE target_table_full_name IS NOT NULL GROUP BY target_table_full_name
"""

LINEAGE_DOWNSTREAM_IMPACT_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT source_table_full_name AS src, target_table_full_name AS dst FROM lineage_events
  WHERE source_table_full_name IS NOT NULL AND source_table_full_name <> '' AND target_table_full_name IS NOT NULL
),
walk(node, hops) AS (
  SELECT dst, 1 FROM e WHERE src = 'flightops.bronze.flights'
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN e ON e.src = w.node
  WHERE w.hops < (SELECT count(*) FROM e)
)
SELECT node AS table_name, CAST(min(hops) AS INTEGER) AS hops FROM walk
WHERE node <> 'flightops.bronze.flights' GROUP BY node
"""

LINEAGE_UPSTREAM_ORIGINS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT coalesce(nullif(source_table_full_name, ''), '(arquivo no volume)') AS src,
    target_table_full_name AS dst
  FROM lineage_events WHERE target_table_full_name IS NOT NULL
),
walk(table_name, upstream, hops) AS (
  SELECT dst, src, 1 FROM e WHERE starts_with(dst, 'flightops.')
  UNION
  SELECT w.table_name, e.src, w.hops + 1 FROM walk w JOIN e ON e.dst = w.upstream
  WHERE w.hops < (SELECT count(*) FROM e)
)
SELECT table_name, upstream, CAST(min(hops) AS INTEGER) AS hops,
  upstream NOT IN (SELECT dst FROM e) AS is_root
FROM walk WHERE upstream <> table_name GROUP BY table_name, upstream
"""
