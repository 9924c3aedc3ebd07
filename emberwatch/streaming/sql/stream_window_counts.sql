SELECT source_name, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, source_ip,
       count(*) FILTER (ts >= received_at - INTERVAL 1 HOUR AND ts <= received_at + INTERVAL 5 MINUTE) AS event_count,
       count(*) - event_count AS set_aside
FROM (SELECT DISTINCT * FROM security_events)
WHERE ts IS NOT NULL AND source_ip IS NOT NULL
GROUP BY 1, 2, 3
