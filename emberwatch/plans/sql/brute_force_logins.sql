SELECT source_name, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, source_ip,
       'brute_force_login' AS alert_type, CASE WHEN count(*) > 20 THEN 'CRITICAL' ELSE 'HIGH' END AS severity,
       count(*) AS event_count, 10::BIGINT AS threshold,
       'Detected ' || count(*) || ' failed logins from ' || source_ip || ' in 5 min' AS description
FROM security_events
WHERE action = 'failed_login' AND ts IS NOT NULL AND source_ip IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) > 10
