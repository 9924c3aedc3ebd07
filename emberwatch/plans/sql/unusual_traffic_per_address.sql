SELECT source_name, window_start, source_ip, 'unusual_traffic_pattern' AS alert_type, 'WARNING' AS severity,
       event_count, count(*) OVER past AS earlier_windows, avg(event_count) OVER past AS baseline,
       100 * (event_count - baseline) / baseline AS deviation_percent
FROM {{counts_by_source_ip}}
WINDOW past AS (PARTITION BY source_name, source_ip ORDER BY window_start
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY earlier_windows >= 5 AND event_count >= 4 * baseline
