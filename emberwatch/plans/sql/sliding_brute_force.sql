WITH hot AS (
    SELECT source_name, source_ip, ts,
           count(*) OVER (PARTITION BY source_name, source_ip ORDER BY epoch_us(ts)
                          RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW) AS recent
    FROM security_events
    WHERE action = 'failed_login' AND ts IS NOT NULL AND source_ip IS NOT NULL
    QUALIFY recent > 10
), marked AS (
    SELECT *, ts >= lag(ts) OVER (PARTITION BY source_name, source_ip ORDER BY ts) + INTERVAL 300 SECOND AS opens
    FROM hot
)
SELECT source_name, source_ip, min(ts) AS first_hot_ts, max(ts) AS last_hot_ts,
       count(*) AS hot_failures, max(recent) AS peak_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source_name, source_ip ORDER BY ts) AS attack FROM marked)
GROUP BY source_name, source_ip, attack
