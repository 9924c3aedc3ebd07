WITH dated AS (
    SELECT 'raw_logs' AS dataset, received_at::DATE AS day, 30 AS kept_days FROM log_lines
    UNION ALL
    SELECT 'alerts', ts::DATE, 90 FROM alert_history
    UNION ALL
    SELECT 'reports', created_at::DATE, 365 FROM report_archive
)
SELECT dataset, day, count(*) AS rows_before,
       count(*) FILTER (DATE '2024-03-11' - day <= kept_days) AS rows_after,
       DATE '2024-03-11' - day > kept_days AS expired
FROM dated
GROUP BY dataset, day, kept_days
