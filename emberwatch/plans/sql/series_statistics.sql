SELECT source_name, count(*) AS window_count, avg(event_count) AS mean, stddev_samp(event_count) AS std,
       min(event_count) AS min_count, max(event_count) AS max_count,
       quantile_cont(event_count, 0.25) AS q25, quantile_cont(event_count, 0.5) AS median,
       quantile_cont(event_count, 0.75) AS q75, q75 - q25 AS iqr
FROM {{counts_by_source_ip}}
GROUP BY source_name
