SELECT source_name, window_start AS ts, 'statistical_anomaly' AS alert_type, 'WARNING' AS severity,
       arg_min(event_count, source_ip) AS event_count, count(*) - 1 AS suppressed
FROM {{zscore_anomalies}}
WHERE is_anomaly
GROUP BY 1, 2
