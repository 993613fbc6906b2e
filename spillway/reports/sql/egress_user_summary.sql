-- Per principal: egress by category and external lineage by direction since 2026-10-01.
WITH a AS (
  SELECT coalesce(nullif(user_identity.email, ''), 'unknown') AS email,
    CASE action_name
      WHEN 'workspaceExport' THEN 'workspace_export'
      WHEN 'createDownloadUrl' THEN 'file_download'
      WHEN 'getResults' THEN 'result_download'
      WHEN 'downloadQueryResult' THEN 'result_download'
      WHEN 'generateTemporaryTableCredential' THEN 'credential_vend'
      WHEN 'generateTemporaryVolumeCredential' THEN 'credential_vend'
      WHEN 'getForeignCredentials' THEN 'credential_vend'
      ELSE 'api_token_auth' END AS kind
  FROM audit_log
  WHERE event_date >= DATE '2026-10-01' AND event_time >= TIMESTAMPTZ '2026-10-01 00:00:00+00'
    AND action_name IN ('workspaceExport', 'createDownloadUrl', 'getResults', 'downloadQueryResult',
      'generateTemporaryTableCredential', 'generateTemporaryVolumeCredential', 'getForeignCredentials',
      'tokenLogin', 'oidcTokenAuthorization')
),
l AS (
  SELECT email, 'lineage_' || direction AS kind FROM (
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
  )
),
u AS (SELECT * FROM a UNION ALL SELECT * FROM l)
SELECT email,
  count(*) FILTER (WHERE kind = 'workspace_export') AS workspace_export,
  count(*) FILTER (WHERE kind = 'file_download') AS file_download,
  count(*) FILTER (WHERE kind = 'result_download') AS result_download,
  count(*) FILTER (WHERE kind = 'credential_vend') AS credential_vend,
  count(*) FILTER (WHERE kind = 'api_token_auth') AS api_token_auth,
  count(*) FILTER (WHERE kind = 'lineage_write_external') AS lineage_write_external,
  count(*) FILTER (WHERE kind = 'lineage_read_external') AS lineage_read_external
FROM u GROUP BY email
