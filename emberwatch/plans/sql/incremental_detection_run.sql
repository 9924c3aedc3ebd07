SELECT source_name, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, source_ip,
       count(*) AS event_count,
       count(*) FILTER (action = 'failed_login') AS failed_logins,
       max(received_at) AS last_received_at,
       (list(received_at ORDER BY received_at) FILTER (action = 'failed_login'))[11] AS alerted_at
FROM {{parsed_lines}}
WHERE problem IS NULL AND ts IS NOT NULL
GROUP BY 1, 2, 3
