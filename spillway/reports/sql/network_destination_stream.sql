-- The network log streamed to completion: same as the batch summary.
WITH e AS (SELECT DISTINCT * FROM outbound_network)
SELECT lower(destination) AS destination, destination_type,
  count(DISTINCT event_id) AS events,
  count(DISTINCT event_id) FILTER (WHERE access_type = 'DROP') AS drops,
  count(DISTINCT event_id) FILTER (WHERE access_type = 'ALLOW') AS allows,
  min(event_time AT TIME ZONE 'UTC') AS first_seen,
  max(event_time AT TIME ZONE 'UTC') AS last_seen,
  count(DISTINCT workspace_id) AS workspaces
FROM e GROUP BY 1, 2
