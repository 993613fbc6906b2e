-- Egress calls since 2026-10-01 per printed caller, split into sessions wherever the pause since the
-- caller's previous egress call exceeds 30 minutes; per session its first and last time, calls and
-- distinct categories.
WITH egress AS (
  SELECT
    (event_time AT TIME ZONE 'UTC') AS event_time,
    coalesce(nullif(user_identity.email, ''), 'unknown') AS email,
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
      ELSE 'other' END AS category
  FROM audit_log
  WHERE event_date >= DATE '2026-10-01'
    AND event_time >= TIMESTAMPTZ '2026-10-01 00:00:00+00'
    AND action_name IN ('workspaceExport', 'createDownloadUrl', 'getResults', 'downloadQueryResult',
      'generateTemporaryTableCredential', 'generateTemporaryVolumeCredential', 'getForeignCredentials',
      'tokenLogin', 'oidcTokenAuthorization')
), ordered AS (
  SELECT *, lag(event_time) OVER (PARTITION BY email ORDER BY event_time) AS prev FROM egress
), numbered AS (
  SELECT *, sum(CASE WHEN prev IS NOT NULL AND event_time - prev <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
    OVER (PARTITION BY email ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM ordered
)
SELECT email, min(event_time) AS session_start, max(event_time) AS session_end,
  count(*) AS events, count(DISTINCT category) AS categories
FROM numbered GROUP BY email, session
