-- The current stored point of each surface.
SELECT surface, (last_event_time AT TIME ZONE 'UTC') AS last_event_time, run_id, (run_ts AT TIME ZONE 'UTC') AS run_ts
FROM (SELECT *, row_number() OVER (PARTITION BY surface ORDER BY run_ts DESC, last_event_time DESC NULLS LAST) AS rk FROM scan_state)
WHERE rk = 1
