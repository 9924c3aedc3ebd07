WITH once AS (
    SELECT event_id, source_name, received_at, ts, source_ip, count(*) AS copies
    FROM security_events
    GROUP BY 1, 2, 3, 4, 5
), gaps AS (
    SELECT *, epoch_us(received_at) - epoch_us(lag(received_at) OVER (PARTITION BY source_name ORDER BY received_at))
                  AS gap
    FROM once
)
SELECT source_name, received_at::DATE AS day, count(*) AS event_count, sum(copies - 1)::BIGINT AS redelivered,
       count(*) FILTER (ts IS NULL OR source_ip IS NULL) AS incomplete,
       count(*) FILTER (received_at > ts + INTERVAL 300 SECOND) AS late,
       count(*) FILTER (ts > received_at) AS clock_ahead, max(gap) // 1000000 AS longest_gap_seconds
FROM gaps
GROUP BY 1, 2
