SELECT source_name, window_start, source_ip, event_count,
       CASE WHEN stddev_samp(event_count) OVER own = 0 THEN 0
            ELSE (event_count - avg(event_count) OVER own) / stddev_samp(event_count) OVER own END AS z_score,
       coalesce(round(abs(z_score), 12) > 3, false) AS is_anomaly
FROM {{incremental_detection_run}}
WINDOW own AS (PARTITION BY source_name)
