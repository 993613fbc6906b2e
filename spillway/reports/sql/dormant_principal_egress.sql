-- Callers (e-mail neither null nor '') whose first active day at least 14 days after their previous
-- active day (any audit row, by event_date) includes egress calls, with the count and the first call.
WITH active AS (
  SELECT user_identity.email AS email, event_date AS day
  FROM audit_log
  WHERE user_identity.email IS NOT NULL AND user_identity.email <> ''
  GROUP BY 1, 2
), gaps AS (
  SELECT email, day, lag(day) OVER (PARTITION BY email ORDER BY day) AS last_active_date
  FROM active
), egress AS (
  SELECT user_identity.email AS email, event_date AS day,
    count(*) AS egress_events,
    min(event_time AT TIME ZONE 'UTC') AS first_egress_time,
    arg_min(action_name, (event_time, action_name)) AS first_egress_action
  FROM audit_log
  WHERE user_identity.email IS NOT NULL AND user_identity.email <> ''
    AND action_name IN ('workspaceExport', 'createDownloadUrl', 'getResults', 'downloadQueryResult',
      'generateTemporaryTableCredential', 'generateTemporaryVolumeCredential', 'getForeignCredentials',
      'tokenLogin', 'oidcTokenAuthorization')
  GROUP BY 1, 2
)
SELECT g.email, g.last_active_date, g.day AS return_date,
  CAST(date_diff('day', g.last_active_date, g.day) AS INTEGER) AS days_since_last,
  e.egress_events, e.first_egress_time, e.first_egress_action
FROM gaps g JOIN egress e ON e.email = g.email AND e.day = g.day
WHERE g.last_active_date IS NOT NULL AND date_diff('day', g.last_active_date, g.day) >= 14
