SELECT source_name, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, split_part(path, '?', 1) AS endpoint,
       count(*) AS call_count, count(DISTINCT source_ip) AS unique_ips
FROM security_events
WHERE ts IS NOT NULL AND path IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) > 100
