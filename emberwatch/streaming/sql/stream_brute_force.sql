SELECT source_name, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, source_ip, count(*) AS event_count,
       CASE WHEN count(*) > 20 THEN 'CRITICAL' ELSE 'HIGH' END AS severity,
       list(received_at ORDER BY received_at)[11] AS raised_at,
       list(received_at ORDER BY received_at)[21] AS escalated_at
FROM security_events
WHERE action = 'failed_login' AND ts IS NOT NULL AND source_ip IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) > 10
