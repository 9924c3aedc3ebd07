WITH counts AS {{counts_by_source_ip}}
SELECT c.source_name, c.window_start, c.source_ip, c.event_count,
       count(*) AS hour_windows, sum(p.event_count)::BIGINT AS hour_events, avg(p.event_count) AS rolling_mean,
       c.event_count - max(p.event_count) FILTER (p.window_start = c.window_start - INTERVAL 5 MINUTE)
           AS count_change
FROM counts c
JOIN counts p ON p.source_name = c.source_name AND p.source_ip = c.source_ip
             AND p.window_start BETWEEN c.window_start - INTERVAL 55 MINUTE AND c.window_start
GROUP BY 1, 2, 3, 4
