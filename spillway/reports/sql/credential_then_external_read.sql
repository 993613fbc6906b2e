-- Credential vends followed within an hour by the same principal external lineage event.
WITH vends AS (
  SELECT user_identity.email AS email, event_time AS vend_time, action_name AS vend_action, request_id
  FROM audit_log
  WHERE action_name IN ('generateTemporaryTableCredential', 'generateTemporaryVolumeCredential', 'getForeignCredentials')
    AND user_identity.email IS NOT NULL AND user_identity.email <> ''
),
lin AS (
  SELECT created_by, event_time,
    CASE WHEN coalesce(target_type = 'PATH', false) THEN 'write_external' ELSE 'read_external' END AS direction,
    coalesce(source_path, source_table_full_name, '') AS source,
    coalesce(target_path, target_table_full_name, '') AS target
  FROM table_lineage WHERE coalesce(source_type = 'PATH' AND source_path IS NOT NULL AND source_path NOT LIKE '%__unitystorage%', false) OR coalesce(target_type = 'PATH' AND target_path IS NOT NULL AND target_path NOT LIKE '%__unitystorage%', false)
)
SELECT v.email, (v.vend_time AT TIME ZONE 'UTC') AS vend_time, v.vend_action, v.request_id,
  (l.event_time AT TIME ZONE 'UTC') AS lineage_time, l.direction, l.source, l.target
FROM vends v JOIN lin l ON l.created_by = v.email
  AND l.event_time >= v.vend_time AND l.event_time <= v.vend_time + INTERVAL 1 HOUR
