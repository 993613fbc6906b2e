-- Calls since 2026-10-01 per (service, action), per service, and in total.
WITH r AS (SELECT * FROM audit_log WHERE event_date >= DATE '2026-10-01')
SELECT 'action' AS level, coalesce(service_name, '') AS service_name, action_name, count(*) AS calls
  FROM r GROUP BY r.service_name, r.action_name
UNION ALL
SELECT 'service', coalesce(service_name, ''), NULL, count(*) FROM r GROUP BY r.service_name
UNION ALL
SELECT 'total', NULL, NULL, count(*) FROM r
