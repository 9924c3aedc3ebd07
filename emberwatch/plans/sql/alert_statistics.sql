SELECT 'total' AS scope, 'all' AS name, count(*) AS alert_count FROM alert_history
UNION ALL
SELECT 'severity', severity, count(*) FROM alert_history GROUP BY severity
UNION ALL
SELECT 'type', alert_type, count(*) FROM alert_history GROUP BY alert_type
