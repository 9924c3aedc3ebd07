SELECT source_name, window_start, source_ip, z.event_count, z.is_anomaly AS by_zscore, i.is_anomaly AS by_iqr,
       b.alert_type IS NOT NULL AS by_rule, by_zscore::INTEGER + by_iqr::INTEGER + by_rule::INTEGER AS votes
FROM {{zscore_anomalies}} z
JOIN {{iqr_anomalies}} i USING (source_name, window_start, source_ip)
LEFT JOIN {{brute_force_logins}} b USING (source_name, window_start, source_ip)
WHERE votes > 0
