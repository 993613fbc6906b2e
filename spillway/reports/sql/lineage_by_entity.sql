-- Entities touching external paths since 2026-10-01.
SELECT entity_type, entity_id,
  count(*) FILTER (WHERE coalesce(source_type = 'PATH' AND source_path IS NOT NULL AND source_path NOT LIKE '%__unitystorage%', false)) AS reads,
  count(*) FILTER (WHERE coalesce(target_type = 'PATH' AND target_path IS NOT NULL AND target_path NOT LIKE '%__unitystorage%', false)) AS writes,
  min(event_time AT TIME ZONE 'UTC') AS first_seen,
  max(event_time AT TIME ZONE 'UTC') AS last_seen,
  count(DISTINCT coalesce(nullif(created_by, ''), 'unknown')) AS principals
FROM table_lineage
WHERE event_date >= DATE '2026-10-01' AND event_time >= TIMESTAMPTZ '2026-10-01 00:00:00+00'
  AND (coalesce(source_type = 'PATH' AND source_path IS NOT NULL AND source_path NOT LIKE '%__unitystorage%', false) OR coalesce(target_type = 'PATH' AND target_path IS NOT NULL AND target_path NOT LIKE '%__unitystorage%', false))
GROUP BY entity_type, entity_id
