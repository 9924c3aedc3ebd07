WITH hourly AS (
    SELECT source_name, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(*) AS event_count
    FROM security_events
    WHERE ts IS NOT NULL
    GROUP BY 1, 2
)
SELECT h.source_name, h.hour_start, h.event_count, count(p.event_count) AS peer_count,
       avg(p.event_count) AS peer_mean,
       CASE WHEN stddev_samp(p.event_count) = 0 THEN 0
            ELSE (h.event_count - peer_mean) / stddev_samp(p.event_count) END AS z_score,
       coalesce(round(abs(z_score), 12) > 3, false) AS is_anomaly
FROM hourly h
LEFT JOIN hourly p ON p.source_name = h.source_name AND p.hour_start != h.hour_start
                  AND isodow(p.hour_start) = isodow(h.hour_start) AND hour(p.hour_start) = hour(h.hour_start)
GROUP BY 1, 2, 3
