-- Egress events and distinct printed callers per category since the standard start.
WITH egress AS (
SELECT
  (event_time AT TIME ZONE 'UTC') AS event_time,
  coalesce(nullif(user_identity.email, ''), 'unknown') AS email,
  coalesce(service_name, '') AS service_name,
  coalesce(action_name, '') AS action_name,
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
  coalesce(source_ip_address, '') AS source_ip_address,
  coalesce(user_agent, '') AS user_agent,
  coalesce(request_id, '') AS request_id,
  '{' || concat_ws(',',
    CASE WHEN map_contains(request_params, 'path') THEN '"path":' || coalesce(CAST(to_json(request_params['path']) AS VARCHAR), 'null') END,
    CASE WHEN map_contains(request_params, 'name') THEN '"name":' || coalesce(CAST(to_json(request_params['name']) AS VARCHAR), 'null') END,
    CASE WHEN map_contains(request_params, 'full_name_arg') THEN '"full_name_arg":' || coalesce(CAST(to_json(request_params['full_name_arg']) AS VARCHAR), 'null') END,
    CASE WHEN map_contains(request_params, 'securable_type') THEN '"securable_type":' || coalesce(CAST(to_json(request_params['securable_type']) AS VARCHAR), 'null') END,
    CASE WHEN map_contains(request_params, 'operation') THEN '"operation":' || coalesce(CAST(to_json(request_params['operation']) AS VARCHAR), 'null') END
  ) || '}' AS request_summary
FROM audit_log
WHERE event_date >= DATE '2026-10-27'
  AND event_time >= TIMESTAMPTZ '2026-10-27 06:00:00+00'
  AND action_name IN ('workspaceExport', 'createDownloadUrl', 'getResults', 'downloadQueryResult',
    'generateTemporaryTableCredential', 'generateTemporaryVolumeCredential', 'getForeignCredentials',
    'tokenLogin', 'oidcTokenAuthorization')
)
SELECT category, count(*) AS events, count(DISTINCT email) AS principals
FROM egress GROUP BY category
