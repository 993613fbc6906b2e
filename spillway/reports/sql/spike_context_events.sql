-- Audit rows behind each spike day, joined on raw keys (null matches null).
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
),
spikes AS (
  SELECT event_date AS d, email AS e, service_name AS sv, action_name AS ac, call_count,
    (call_count - m) / s AS zscore
  FROM scored WHERE event_date >= DATE '2026-10-25' AND coalesce(s, 0.0) > 0 AND (call_count - m) / s > 3.0
)
SELECT a.event_date,
  coalesce(a.user_identity.email, 'unknown') AS email,
  coalesce(a.service_name, '') AS service_name,
  coalesce(a.action_name, '') AS action_name,
  p.zscore, p.call_count, a.event_id, (a.event_time AT TIME ZONE 'UTC') AS event_time,
  a.source_ip_address, a.user_agent
FROM audit_log a JOIN spikes p
  ON a.event_date = p.d AND a.user_identity.email IS NOT DISTINCT FROM p.e
  AND a.service_name IS NOT DISTINCT FROM p.sv AND a.action_name IS NOT DISTINCT FROM p.ac
