-- Callers with at least one percent of all audit calls (exact counts).
SELECT user_identity.email AS email, count(*) AS calls_estimate
FROM audit_log
WHERE user_identity.email IS NOT NULL AND user_identity.email <> ''
GROUP BY user_identity.email
HAVING count(*) >= 0.01 * (SELECT count(*) FROM audit_log)
