-- External storage locations with reads, writes, time range and principals.
WITH sides AS (
  SELECT source_path AS path, 'read' AS kind, event_time, created_by FROM table_lineage WHERE coalesce(source_type = 'PATH' AND source_path IS NOT NULL AND source_path NOT LIKE '%__unitystorage%', false)
  UNION ALL
  SELECT target_path, 'write', event_time, created_by FROM table_lineage WHERE coalesce(target_type = 'PATH' AND target_path IS NOT NULL AND target_path NOT LIKE '%__unitystorage%', false)
)
SELECT
  CASE WHEN contains(path, '://') THEN coalesce(nullif(regexp_extract(path, '^(.*?://[^/]*)', 1), ''), path)
       ELSE coalesce(nullif(regexp_extract(path, '^([^/]*/[^/]*/[^/]*)/', 1), ''), path) END AS location,
  count(*) FILTER (WHERE kind = 'read') AS reads,
  count(*) FILTER (WHERE kind = 'write') AS writes,
  min(event_time AT TIME ZONE 'UTC') AS first_seen,
  max(event_time AT TIME ZONE 'UTC') AS last_seen,
  count(DISTINCT coalesce(nullif(created_by, ''), 'unknown')) AS principals
FROM sides GROUP BY 1
