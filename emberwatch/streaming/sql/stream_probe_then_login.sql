SELECT f.event_id, f.source_name, f.source_ip, f.user_name, f.ts,
       count(DISTINCT p.event_id) AS probe_count, max(p.ts) AS last_probe_ts
FROM security_events f
JOIN security_events p ON p.source_ip = f.source_ip AND p.ts BETWEEN f.ts - INTERVAL 1 HOUR AND f.ts
WHERE f.action = 'failed_login' AND p.status IN (403, 404)
GROUP BY 1, 2, 3, 4, 5
