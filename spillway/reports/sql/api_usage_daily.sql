-- Daily counts since 2026-10-25 with a baseline over all days from 2026-10-11.
WITH daily AS (
  SELECT event_date, user_identity.email AS email, service_name, action_name, count(*) AS call_count
  FROM audit_log WHERE event_date >= DATE '2026-10-11'
  GROUP BY ALL
),
scored AS (
  SELECT *,
    avg(call_count) OVER k AS m,
    stddev_samp(call_count) OVER k AS s
  FROM daily WINDOW k AS (PARTITION BY email, service_name, action_name)
)
SELECT event_date,
  coalesce(email, 'unknown') AS email,
  coalesce(service_name, '') AS service_name,
  coalesce(action_name, '') AS action_name,
  call_count,
  coalesce(m, 0.0) AS baseline_mean,
  coalesce(s, 0.0) AS baseline_stddev,
  CASE WHEN coalesce(s, 0.0) > 0 THEN (call_count - m) / s ELSE 0.0 END AS zscore,
  coalesce(s, 0.0) > 0 AND CASE WHEN coalesce(s, 0.0) > 0 THEN (call_count - m) / s ELSE 0.0 END > 3.0 AS is_spike
FROM scored WHERE event_date >= DATE '2026-10-25'
