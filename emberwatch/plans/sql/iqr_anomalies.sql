SELECT c.*, q25 - 1.5 * iqr AS lower_bound, q75 + 1.5 * iqr AS upper_bound,
       event_count < lower_bound OR event_count > upper_bound AS is_anomaly
FROM {{counts_by_source_ip}} c JOIN {{series_statistics}} s USING (source_name)
