WITH parsed AS {{normalize_log_lines}}
SELECT source_name, 'brute_force_login' AS alert_type, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
       source_ip, CASE WHEN count(*) > 20 THEN 'CRITICAL' ELSE 'HIGH' END AS severity,
       count(*) AS event_count, 10::BIGINT AS threshold,
       NULL::BIGINT AS unique_ports, NULL::BIGINT AS total_connections,
       'Detected ' || count(*) || ' failed logins from ' || source_ip || ' in 5 min' AS description
FROM parsed
WHERE action = 'failed_login'
GROUP BY 1, 3, 4
HAVING count(*) > 10
UNION ALL
SELECT source_name, 'port_scan', time_bucket(INTERVAL 1 HOUR, ts), source_ip, 'HIGH', NULL, NULL,
       count(DISTINCT port), count(*),
       'Potential port scan: ' || count(DISTINCT port) || ' unique ports from ' || source_ip
FROM parsed
GROUP BY 1, 3, 4
HAVING count(DISTINCT port) > 50
