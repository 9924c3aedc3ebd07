SELECT source_name, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, source_ip, count(*) AS probe_count,
       count(*) FILTER (status = 403) AS forbidden_count, count(DISTINCT path) AS distinct_paths,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM security_events
WHERE status IN (403, 404) AND ts IS NOT NULL AND source_ip IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) > 50
