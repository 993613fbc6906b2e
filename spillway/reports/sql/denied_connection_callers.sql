-- Denied connections with the latest code run at or before them in the same workspace.
WITH denied AS (
    SELECT DISTINCT event_id, event_time, workspace_id, destination FROM outbound_network WHERE access_type = 'DROP'
), runs AS (
    SELECT workspace_id, event_time, min(event_id) AS event_id FROM audit_log
    WHERE action_name IN ('runCommand', 'commandSubmit', 'runStart', 'submitRun') GROUP BY ALL
), callers AS (
    SELECT DISTINCT event_id, action_name, coalesce(nullif(user_identity.email, ''), 'unknown') AS email FROM audit_log
)
SELECT d.event_id, d.event_time, d.workspace_id, d.destination,
       r.event_id AS run_event_id, r.event_time AS run_time, c.action_name, c.email
FROM denied d
ASOF LEFT JOIN runs r ON d.workspace_id = r.workspace_id AND d.event_time >= r.event_time
LEFT JOIN callers c ON c.event_id = r.event_id
