-- Per key: active days, mean and sample spread of daily counts since 2026-10-11.
WITH daily AS (
  SELECT event_date, user_identity.email AS email, service_name, action_name, count(*) AS call_count
  FROM audit_log WHERE event_date >= DATE '2026-10-11'
  GROUP BY ALL
)
SELECT coalesce(email, 'unknown') AS email, coalesce(service_name, '') AS service_name,
  coalesce(action_name, '') AS action_name, count(*) AS days,
  avg(call_count) AS baseline_mean, coalesce(stddev_samp(call_count), 0.0) AS baseline_stddev
FROM daily GROUP BY daily.email, daily.service_name, daily.action_name
