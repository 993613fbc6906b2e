-- The onboarding probe counts (same as probe_counts).
SELECT 'audit_7d' AS t, count(*) AS c FROM audit_log WHERE event_date >= DATE '2026-10-25'
UNION ALL SELECT 'outbound_7d', count(*) FROM outbound_network WHERE event_time >= TIMESTAMPTZ '2026-10-25 00:00:00+00'
UNION ALL SELECT 'lineage_7d', count(*) FROM table_lineage WHERE event_time >= TIMESTAMPTZ '2026-10-25 00:00:00+00'
