SELECT source_name, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, 'WARNING' AS severity,
       count(*) FILTER (status BETWEEN 400 AND 599) AS error_count,
       count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       count(*) AS request_count
FROM security_events
WHERE ts IS NOT NULL AND status IS NOT NULL
GROUP BY 1, 2
HAVING error_count > 50
