-- Counts of audit rows the detectors treat specially or miss.
WITH a AS (
  SELECT *, user_identity.email AS em FROM audit_log
)
SELECT * FROM (VALUES
  ('email_missing', (SELECT count(*) FROM a WHERE em IS NULL OR em = '')),
  ('email_unknown_literal', (SELECT count(*) FROM a WHERE em = 'unknown')),
  ('email_not_canonical', (SELECT count(*) FROM a WHERE em IS NOT NULL AND em <> lower(regexp_replace(em, '^\s+|\s+$', '', 'g')))),
  ('service_missing', (SELECT count(*) FROM a WHERE service_name IS NULL)),
  ('action_variant', (SELECT count(*) FROM a WHERE action_name NOT IN ('workspaceExport', 'createDownloadUrl', 'getResults', 'downloadQueryResult',
      'generateTemporaryTableCredential', 'generateTemporaryVolumeCredential', 'getForeignCredentials', 'tokenLogin', 'oidcTokenAuthorization')
    AND lower(regexp_replace(action_name, '^\s+|\s+$', '', 'g')) IN ('workspaceexport', 'createdownloadurl', 'getresults', 'downloadqueryresult',
      'generatetemporarytablecredential', 'generatetemporaryvolumecredential', 'getforeigncredentials', 'tokenlogin', 'oidctokenauthorization'))),
  ('params_missing', (SELECT count(*) FROM a WHERE request_params IS NULL)),
  ('date_mismatch', (SELECT count(*) FROM a WHERE event_date <> CAST(event_time AT TIME ZONE 'UTC' AS DATE))),
  ('repeated_delivery', (SELECT count(*) - count(DISTINCT event_id) FROM a))
) t(check_name, rows)
