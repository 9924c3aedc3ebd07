WITH daily AS (
    SELECT source_name, ts::DATE AS day, count(*) AS event_count
    FROM security_events
    WHERE ts IS NOT NULL
    GROUP BY 1, 2
), fortnight AS (
    SELECT d.*, coalesce(p.event_count, 0) AS n
    FROM (SELECT *, unnest(range(14))::INTEGER AS back FROM daily) d
    LEFT JOIN daily p ON p.source_name = d.source_name AND p.day = d.day - back
)
SELECT source_name, day, event_count, avg(n) FILTER (back < 7) AS week_mean,
       sum(n * (3 - back)) FILTER (back < 7) / sum((3 - back) * (3 - back)) FILTER (back < 7) AS week_slope,
       sum(n) FILTER (back < 7) / nullif(sum(n) FILTER (back >= 7), 0) AS week_ratio
FROM fortnight
GROUP BY 1, 2, 3
