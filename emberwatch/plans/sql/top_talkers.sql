WITH daily AS (
    SELECT source_name, ts::DATE AS day, source_ip, count(*) AS event_count
    FROM security_events
    WHERE ts IS NOT NULL AND source_ip IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT source_name, day,
       (row_number() OVER (PARTITION BY source_name, day ORDER BY event_count DESC, source_ip))::INTEGER AS position,
       source_ip, event_count, event_count / sum(event_count) OVER (PARTITION BY source_name, day) AS share
FROM daily
QUALIFY position <= 10
