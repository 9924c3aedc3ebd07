WITH punctual AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start
    FROM security_events
    WHERE ts BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 5 MINUTE
), closed AS (
    FROM punctual WHERE window_start + INTERVAL 65 MINUTE <= (SELECT max(received_at) FROM punctual)
)
SELECT 'http_error_spike' AS alert_type, source_name, window_start, '*' AS subject, count(*) AS observed
FROM closed WHERE status BETWEEN 400 AND 599 GROUP BY ALL HAVING observed > 50
UNION ALL
SELECT 'hot_endpoint', source_name, window_start, split_part(path, '?', 1), count(*) AS observed
FROM closed WHERE path IS NOT NULL GROUP BY ALL HAVING observed > 100
