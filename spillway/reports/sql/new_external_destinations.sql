-- External storage locations whose first read or write is on or after 2026-09-08, with the first
-- principal and kind (least event time, then principal, then kind) and the contributions since then.
WITH sides AS (
  SELECT source_path AS path, 'read' AS kind, event_time, created_by FROM table_lineage WHERE coalesce(source_type = 'PATH' AND source_path IS NOT NULL AND source_path NOT LIKE '%__unitystorage%', false)
  UNION ALL
  SELECT target_path, 'write', event_time, created_by FROM table_lineage WHERE coalesce(target_type = 'PATH' AND target_path IS NOT NULL AND target_path NOT LIKE '%__unitystorage%', false)
), located AS (
  SELECT
    CASE WHEN contains(path, '://') THEN coalesce(nullif(regexp_extract(path, '^(.*?://[^/]*)', 1), ''), path)
         ELSE coalesce(nullif(regexp_extract(path, '^([^/]*/[^/]*/[^/]*)/', 1), ''), path) END AS location,
    kind,
    (event_time AT TIME ZONE 'UTC') AS event_time,
    coalesce(nullif(created_by, ''), 'unknown') AS principal
  FROM sides
)
SELECT
  location,
  min(event_time) AS first_seen,
  arg_min(principal, (event_time, principal, kind)) AS first_principal,
  arg_min(kind, (event_time, principal, kind)) AS first_kind,
  count(*) FILTER (WHERE event_time >= TIMESTAMP '2026-09-08 00:00:00' AND kind = 'read') AS reads_since,
  count(*) FILTER (WHERE event_time >= TIMESTAMP '2026-09-08 00:00:00' AND kind = 'write') AS writes_since,
  count(DISTINCT principal) FILTER (WHERE event_time >= TIMESTAMP '2026-09-08 00:00:00') AS principals_since
FROM located GROUP BY location
HAVING min(event_time) >= TIMESTAMP '2026-09-08 00:00:00'
