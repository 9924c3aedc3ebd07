WITH top_paths AS (
    SELECT source_ip, path AS top_path
    FROM security_events
    WHERE path IS NOT NULL
    GROUP BY source_ip, path
    QUALIFY row_number() OVER (PARTITION BY source_ip ORDER BY count(*) DESC, path) = 1
)
SELECT source_ip, count(*) AS event_count, min(ts) AS first_seen, max(ts) AS last_seen,
       count(DISTINCT ts::DATE) AS active_days, count(DISTINCT source_name) AS source_count,
       count(DISTINCT user_name) AS account_count,
       count(*) FILTER (action = 'failed_login') AS failed_logins,
       count(*) FILTER (action IN ('accepted_login', 'successful_login')) AS successful_logins,
       count(*) FILTER (status BETWEEN 400 AND 599) AS http_errors,
       coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent, top_path
FROM security_events LEFT JOIN top_paths USING (source_ip)
WHERE source_ip IS NOT NULL
GROUP BY source_ip, top_path
