WITH counts AS (
    SELECT source_name, window_minutes, count(*) AS n
    FROM (SELECT *, unnest([5, 60]) AS window_minutes FROM security_events)
    WHERE ts IS NOT NULL AND source_ip IS NOT NULL
    GROUP BY source_name, window_minutes, source_ip, time_bucket(to_minutes(window_minutes), ts)
), scored AS (
    SELECT *, (n - avg(n) OVER own) / nullif(stddev_samp(n) OVER own, 0) AS z
    FROM counts
    WINDOW own AS (PARTITION BY source_name, window_minutes)
)
SELECT source_name, window_minutes, threshold, count(*) AS window_count,
       count(*) FILTER (round(abs(z), 12) > threshold) AS anomaly_count,
       anomaly_count / window_count AS anomaly_share
FROM (SELECT *, unnest([2, 3, 4, 5]) AS threshold FROM scored)
GROUP BY 1, 2, 3
