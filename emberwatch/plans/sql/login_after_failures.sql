SELECT s.event_id, s.source_name, s.source_ip, s.user_name, s.hostname, s.ts,
       count(*) AS failed_logins, max(f.ts) AS last_failure_ts
FROM (SELECT DISTINCT * FROM security_events WHERE action IN ('accepted_login', 'successful_login')) s
JOIN security_events f ON f.source_name = s.source_name AND f.source_ip = s.source_ip
                      AND f.ts >= s.ts - INTERVAL 300 SECOND AND f.ts < s.ts
WHERE f.action = 'failed_login'
GROUP BY 1, 2, 3, 4, 5, 6
HAVING count(*) > 10
