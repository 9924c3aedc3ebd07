SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, source_ip, count(DISTINCT user_name) AS account_count,
       count(*) AS failed_logins, count(DISTINCT source_name) AS source_count
FROM security_events
WHERE action = 'failed_login' AND ts IS NOT NULL AND source_ip IS NOT NULL AND user_name IS NOT NULL
GROUP BY 1, 2
HAVING account_count > 10
