-- Daily counts per raw key over the whole log, keys printed.
SELECT event_date, coalesce(user_identity.email, 'unknown') AS email,
  coalesce(service_name, '') AS service_name, coalesce(action_name, '') AS action_name,
  count(*) AS call_count
FROM audit_log GROUP BY event_date, user_identity.email, audit_log.service_name, audit_log.action_name
