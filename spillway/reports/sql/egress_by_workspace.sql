-- Egress events, distinct printed callers and time range per workspace and category since the standard start.
SELECT
  workspace_id,
  CASE action_name
    WHEN 'workspaceExport' THEN 'workspace_export'
    WHEN 'createDownloadUrl' THEN 'file_download'
    WHEN 'getResults' THEN 'result_download'
    WHEN 'downloadQueryResult' THEN 'result_download'
    WHEN 'generateTemporaryTableCredential' THEN 'credential_vend'
    WHEN 'generateTemporaryVolumeCredential' THEN 'credential_vend'
    WHEN 'getForeignCredentials' THEN 'credential_vend'
    WHEN 'tokenLogin' THEN 'api_token_auth'
    WHEN 'oidcTokenAuthorization' THEN 'api_token_auth'
    ELSE 'other' END AS category,
  count(*) AS events,
  count(DISTINCT coalesce(nullif(user_identity.email, ''), 'unknown')) AS principals,
  min(event_time AT TIME ZONE 'UTC') AS first_event_time,
  max(event_time AT TIME ZONE 'UTC') AS last_event_time
FROM audit_log
WHERE event_date >= DATE '2026-10-27'
  AND event_time >= TIMESTAMPTZ '2026-10-27 06:00:00+00'
  AND action_name IN ('workspaceExport', 'createDownloadUrl', 'getResults', 'downloadQueryResult',
    'generateTemporaryTableCredential', 'generateTemporaryVolumeCredential', 'getForeignCredentials',
    'tokenLogin', 'oidcTokenAuthorization')
GROUP BY 1, 2
