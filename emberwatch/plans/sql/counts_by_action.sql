SELECT source_name, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, action, count(*) AS event_count
FROM security_events
WHERE ts IS NOT NULL AND action IS NOT NULL
GROUP BY 1, 2, 3
