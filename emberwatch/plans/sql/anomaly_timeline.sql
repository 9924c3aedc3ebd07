WITH scored AS {{zscore_anomalies}},
grid AS (
    SELECT source_name, day + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT source_name, window_start::DATE AS day FROM scored)
)
SELECT g.source_name, hour_start, coalesce(sum(event_count), 0)::BIGINT AS hour_events,
       count(*) FILTER (is_anomaly) AS anomaly_count, max(z_score) AS max_z_score
FROM grid g
LEFT JOIN scored s ON s.source_name = g.source_name AND time_bucket(INTERVAL 1 HOUR, window_start) = hour_start
GROUP BY 1, 2
