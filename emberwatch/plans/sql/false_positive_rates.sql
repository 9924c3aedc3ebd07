WITH monthly AS (
    SELECT date_trunc('month', ts)::DATE AS month_start, alert_type, count(*) AS alert_count,
           count(*) FILTER (verdict = 'true_positive') AS true_positives,
           count(*) FILTER (verdict = 'false_positive') AS false_positives,
           false_positives / nullif(true_positives + false_positives, 0) AS false_positive_rate
    FROM alert_history
    GROUP BY 1, 2
)
SELECT m.*, p.false_positive_rate AS previous_rate
FROM monthly m LEFT JOIN monthly p ON p.alert_type = m.alert_type AND p.month_start + INTERVAL 1 MONTH = m.month_start
