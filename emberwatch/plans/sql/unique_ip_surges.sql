WITH visits AS (
    SELECT source_name, source_ip, time_bucket(INTERVAL 1 HOUR, ts) AS window_start,
           min(ts) OVER (PARTITION BY source_name, source_ip) AS first_seen
    FROM security_events
    WHERE ts IS NOT NULL AND source_ip IS NOT NULL
)
SELECT source_name, window_start, count(DISTINCT source_ip) AS unique_ips,
       count(DISTINCT source_ip) FILTER (first_seen >= window_start) AS new_ips, count(*) AS event_count
FROM visits
GROUP BY 1, 2
HAVING unique_ips > 100
