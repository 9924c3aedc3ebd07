WITH counts AS {{counts_by_source_ip}},
baselines AS (
    SELECT source_name, avg(event_count) AS mean, stddev_samp(event_count) AS std
    FROM counts
    WHERE window_start < TIMESTAMP '2024-02-19'
    GROUP BY source_name
)
SELECT c.*, CASE WHEN std = 0 THEN 0 ELSE (event_count - mean) / std END AS z_score,
       coalesce(round(abs(z_score), 12) > 3, false) AS is_anomaly
FROM counts c LEFT JOIN baselines USING (source_name)
WHERE window_start >= TIMESTAMP '2024-02-19'
