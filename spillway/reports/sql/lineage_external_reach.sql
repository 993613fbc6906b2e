-- Tables reaching an external write through table-to-table lineage.
WITH RECURSIVE edges AS (
  SELECT DISTINCT source_table_full_name AS src, target_table_full_name AS dst FROM table_lineage
  WHERE source_table_full_name IS NOT NULL AND target_table_full_name IS NOT NULL
),
exits AS (
  SELECT DISTINCT source_table_full_name AS t, target_path AS path FROM table_lineage
  WHERE source_table_full_name IS NOT NULL AND coalesce(target_type = 'PATH' AND target_path IS NOT NULL AND target_path NOT LIKE '%__unitystorage%', false)
),
tables AS (
  SELECT count(*) AS n FROM (SELECT src FROM edges UNION SELECT dst FROM edges UNION SELECT t FROM exits)
),
reach(t, path, hops) AS (
  SELECT t, path, 1 FROM exits
  UNION
  SELECT e.src, r.path, r.hops + 1 FROM reach r JOIN edges e ON e.dst = r.t
  WHERE r.hops <= (SELECT n FROM tables)
)
SELECT t AS table_name, CAST(min(hops) AS INTEGER) AS min_hops, count(DISTINCT path) AS external_targets
FROM reach GROUP BY t
