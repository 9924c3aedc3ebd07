WITH failures AS (
    SELECT source_name, source_ip, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS n
    FROM security_events
    WHERE action = 'failed_login'
    GROUP BY 1, 2, 3
), cases AS (
    SELECT incident_id, attack_type = 'brute_force' AS positive, coalesce(max(n), 0) AS peak
    FROM incident_labels i
    LEFT JOIN failures f ON f.source_name = i.source_name AND f.source_ip = i.source_ip
                        AND window_start < end_ts AND window_start + INTERVAL 5 MINUTE > start_ts
    WHERE attack_type IS NOT NULL
    GROUP BY 1, 2
)
SELECT threshold,
       count(*) FILTER (positive AND peak > threshold) AS true_positives,
       count(*) FILTER (NOT positive AND peak > threshold) AS false_positives,
       count(*) FILTER (positive AND peak <= threshold) AS false_negatives,
       count(*) FILTER (NOT positive AND peak <= threshold) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS "precision",
       true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM (SELECT unnest([5, 10, 20, 40]) AS threshold) LEFT JOIN cases ON true
GROUP BY threshold
