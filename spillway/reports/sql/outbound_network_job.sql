-- Rows appended by the network job: no stored point, so 2026-10-30 (now minus two days).
SELECT (event_time AT TIME ZONE 'UTC') AS event_time, workspace_id, destination_type, destination, access_type,
  coalesce(network_source_type, '') AS network_source_type, event_id,
  'run-20261101' AS run_id, TIMESTAMP '2026-11-01 00:00:00' AS run_ts
FROM outbound_network WHERE event_time >= TIMESTAMPTZ '2026-10-30 00:00:00+00'
