-- Probed egress actions in the seven days before 2026-11-01 per service and action.
SELECT service_name, action_name, count(*) AS c FROM audit_log
WHERE event_date >= DATE '2026-10-25'
  AND action_name IN ('workspaceExport', 'createDownloadUrl', 'getResults', 'downloadQueryResult',
    'generateTemporaryTableCredential', 'generateTemporaryVolumeCredential', 'getForeignCredentials')
GROUP BY service_name, action_name ORDER BY c DESC
