-- What each workspace's first run writes per surface: rows since 2026-10-30 (now minus two days), seen alone.
WITH calls AS (
  SELECT workspace_id, event_date, user_identity.email AS email, service_name, action_name, count(*) AS n
  FROM audit_log WHERE event_date >= DATE '2026-10-16' GROUP BY ALL
),
scored AS (
  SELECT *, avg(n) OVER k AS m, stddev_samp(n) OVER k AS s
  FROM calls WINDOW k AS (PARTITION BY workspace_id, email, service_name, action_name)
),
written AS (
  SELECT workspace_id, 'audit' AS surface, NULL AS spike, event_time AT TIME ZONE 'UTC' AS at FROM audit_log
  WHERE event_date >= DATE '2026-10-30' AND event_time >= TIMESTAMPTZ '2026-10-30 00:00:00+00'
    AND action_name IN ('workspaceExport', 'createDownloadUrl', 'getResults', 'downloadQueryResult',
      'generateTemporaryTableCredential', 'generateTemporaryVolumeCredential', 'getForeignCredentials',
      'tokenLogin', 'oidcTokenAuthorization')
  UNION ALL
  SELECT workspace_id, 'api_usage', coalesce(s > 0 AND (n - m) / s > 3.0, false), CAST(event_date AS TIMESTAMP)
  FROM scored WHERE event_date >= DATE '2026-10-30'
  UNION ALL
  SELECT workspace_id, 'lineage', NULL, event_time AT TIME ZONE 'UTC' FROM table_lineage
  WHERE event_date >= DATE '2026-10-30' AND event_time >= TIMESTAMPTZ '2026-10-30 00:00:00+00'
    AND (coalesce(source_type = 'PATH' AND source_path IS NOT NULL AND source_path NOT LIKE '%__unitystorage%', false)
      OR coalesce(target_type = 'PATH' AND target_path IS NOT NULL AND target_path NOT LIKE '%__unitystorage%', false))
  UNION ALL
  SELECT workspace_id, 'outbound_network', NULL, event_time AT TIME ZONE 'UTC' FROM outbound_network
  WHERE event_time >= TIMESTAMPTZ '2026-10-30 00:00:00+00'
),
workspaces AS (
  SELECT workspace_id FROM audit_log UNION SELECT workspace_id FROM table_lineage UNION SELECT workspace_id FROM outbound_network
)
SELECT w.workspace_id, s.surface, count(r.surface) AS rows_written,
  CASE WHEN s.surface = 'api_usage' THEN count(*) FILTER (WHERE r.spike) END AS spikes,
  max(r.at) AS last_event_time, CAST(NULL AS VARCHAR) AS error
FROM workspaces w CROSS JOIN (VALUES ('audit'), ('api_usage'), ('lineage'), ('outbound_network')) s(surface)
LEFT JOIN written r ON r.workspace_id = w.workspace_id AND r.surface = s.surface
WHERE w.workspace_id IS NOT NULL GROUP BY 1, 2
