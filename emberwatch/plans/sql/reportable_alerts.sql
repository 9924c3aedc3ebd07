SELECT alert_no, alert_type, severity, ts, source_ip, details, context, verdict
FROM alert_history
WHERE severity IN ('WARNING', 'CRITICAL')
