-- Enabled rules per category and severity with names in rule-id order.
SELECT category, severity, count(*) AS rules, list(rule_name ORDER BY rule_id) AS rule_names
FROM egress_rules WHERE enabled GROUP BY category, severity
