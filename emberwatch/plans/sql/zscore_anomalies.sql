SELECT c.*, CASE WHEN std = 0 THEN 0 ELSE (event_count - mean) / std END AS z_score,
       coalesce(round(abs(z_score), 12) > 3, false) AS is_anomaly
FROM {{counts_by_source_ip}} c JOIN {{series_statistics}} s USING (source_name)
