WITH marked AS (
    SELECT source_ip, ts, ts > lag(ts) OVER (PARTITION BY source_ip ORDER BY ts) + INTERVAL 24 HOUR AS opens
    FROM incoming_alerts
    WHERE severity IN ('CRITICAL', 'HIGH') AND ts IS NOT NULL AND source_ip IS NOT NULL
), blocks AS (
    SELECT source_ip, min(ts) AS block_start, max(ts) + INTERVAL 24 HOUR AS block_end, count(*) AS alert_count
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source_ip ORDER BY ts) AS block FROM marked)
    GROUP BY source_ip, block
)
SELECT b.source_ip, block_start, block_end, alert_count, count(e.event_id) AS stopped_events,
       count(*) FILTER (action IN ('accepted_login', 'successful_login')) AS stopped_logins
FROM blocks b LEFT JOIN security_events e ON e.source_ip = b.source_ip AND e.ts >= block_start AND e.ts < block_end
GROUP BY 1, 2, 3, 4
