-- Every chain of lineage rows that carries the catalog's data on, by its time and length.
WITH RECURSIVE passed AS (
    SELECT DISTINCT source_table_full_name AS source, event_time AS moment, 'table' AS kind, target_table_full_name AS name
    FROM table_lineage WHERE target_table_full_name IS NOT NULL AND NOT starts_with(target_table_full_name, 'finance.')
    UNION
    SELECT source_table_full_name, event_time, 'path', target_path
    FROM table_lineage WHERE target_type = 'PATH' AND target_path NOT LIKE '%__unitystorage%'
), held AS (
    SELECT kind, name, moment, 1 AS hops FROM passed
    WHERE starts_with(source, 'finance.') AND moment >= TIMESTAMPTZ '2026-09-15 00:00:00+00'
    UNION
    SELECT p.kind, p.name, min(p.moment), h.hops + 1
    FROM (SELECT name, hops, min(moment) AS moment FROM held WHERE kind = 'table' GROUP BY ALL) h
    JOIN passed p ON p.source = h.name AND p.moment >= h.moment
    WHERE h.hops < 25
    GROUP BY p.kind, p.name, h.hops
)
SELECT kind, name, min(moment) AS first_time, min(hops)::INTEGER AS hops FROM held GROUP BY kind, name
