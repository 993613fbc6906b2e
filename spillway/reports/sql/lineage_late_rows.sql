-- External lineage records by the daily run that reports them, up to seven days late.
WITH kept AS (
    SELECT DISTINCT record_id, event_time, created_by, entity_type, source_type, source_path, source_table_full_name,
           target_type, target_path, target_table_full_name
    FROM table_lineage
    WHERE event_time IS NOT NULL
      AND ((source_type = 'PATH' AND source_path NOT LIKE '%__unitystorage%')
        OR (target_type = 'PATH' AND target_path NOT LIKE '%__unitystorage%'))
), arrived AS (
    SELECT kept.*, coalesce(a.arrived_at, event_time) AS arrival FROM kept LEFT JOIN lineage_arrivals a USING (record_id)
), runs AS (
    SELECT *, CASE WHEN arrival = date_trunc('day', arrival) THEN arrival
                   ELSE date_trunc('day', arrival) + INTERVAL 1 DAY END AS run_time FROM arrived
), points AS (
    SELECT r.run_time, (SELECT max(event_time) FROM runs e WHERE e.run_time < r.run_time) AS point
    FROM (SELECT DISTINCT run_time FROM runs) r
)
SELECT run_time, record_id, coalesce(event_time < point, false) AS late, event_time,
       coalesce(nullif(created_by, ''), 'unknown') AS email, coalesce(entity_type, '') AS entity_type,
       coalesce(source_type, '') AS source_type, coalesce(source_path, source_table_full_name, '') AS source,
       coalesce(target_type, '') AS target_type, coalesce(target_path, target_table_full_name, '') AS target,
       CASE WHEN target_type = 'PATH' THEN 'write_external' ELSE 'read_external' END AS direction
FROM runs JOIN points USING (run_time)
WHERE event_time >= date_trunc('second', coalesce(point - INTERVAL 7 DAY, run_time - INTERVAL 2 DAY))
