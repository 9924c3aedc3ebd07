SELECT source_name, time_bucket(INTERVAL 1 HOUR, ts) AS window_start, source_ip,
       count(DISTINCT port) AS unique_ports, count(*) AS total_connections
FROM security_events
WHERE ts IS NOT NULL AND source_ip IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(port) > 0
