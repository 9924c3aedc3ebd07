SELECT ts::DATE AS day, source_ip, list_sort(list(DISTINCT log_type)) AS log_types,
       count(DISTINCT source_name) AS source_count,
       count(*) FILTER (action = 'failed_login') AS failed_logins,
       count(*) FILTER (status IN (403, 404)) AS web_probes,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM security_events
WHERE (action = 'failed_login' OR status IN (403, 404)) AND ts IS NOT NULL AND source_ip IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT log_type) >= 2
