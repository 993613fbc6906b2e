-- External lineage reads and writes since 2026-10-01 with distinct principals.
SELECT direction, count(*) AS events, count(DISTINCT email) AS principals FROM (
SELECT
  (event_time AT TIME ZONE 'UTC') AS event_time,
  coalesce(nullif(created_by, ''), 'unknown') AS email,
  coalesce(entity_type, '') AS entity_type,
  coalesce(source_type, '') AS source_type,
  coalesce(source_path, source_table_full_name, '') AS source,
  coalesce(target_type, '') AS target_type,
  coalesce(target_path, target_table_full_name, '') AS target,
  CASE WHEN coalesce(target_type = 'PATH', false) THEN 'write_external' ELSE 'read_external' END AS direction
FROM table_lineage
WHERE event_date >= DATE '2026-10-01'
  AND event_time >= TIMESTAMPTZ '2026-10-01 00:00:00+00'
  AND (coalesce(source_type = 'PATH' AND source_path IS NOT NULL AND source_path NOT LIKE '%__unitystorage%', false)
    OR coalesce(target_type = 'PATH' AND target_path IS NOT NULL AND target_path NOT LIKE '%__unitystorage%', false))
) GROUP BY direction
