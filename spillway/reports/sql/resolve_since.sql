-- The start each surface would use on a run at 2026-11-01 with a two-day lookback.
WITH cur AS (
SELECT surface, (last_event_time AT TIME ZONE 'UTC') AS last_event_time, run_id, (run_ts AT TIME ZONE 'UTC') AS run_ts
FROM (SELECT *, row_number() OVER (PARTITION BY surface ORDER BY run_ts DESC, last_event_time DESC NULLS LAST) AS rk FROM scan_state)
WHERE rk = 1
),
s(surface) AS (VALUES ('notebooks'), ('audit'), ('api_usage'), ('lineage'), ('outbound_network'))
SELECT s.surface,
  CASE WHEN c.last_event_time IS NOT NULL THEN c.last_event_time
       WHEN s.surface = 'notebooks' THEN NULL
       ELSE TIMESTAMP '2026-10-30 00:00:00' END AS since,
  CASE WHEN c.last_event_time IS NOT NULL THEN 'stored'
       WHEN s.surface = 'notebooks' THEN 'none'
       ELSE 'lookback' END AS how
FROM s LEFT JOIN cur c ON c.surface = s.surface
