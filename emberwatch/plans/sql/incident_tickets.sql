WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY source_ip ORDER BY ts) + INTERVAL 1 HOUR AS opens
    FROM {{reportable_alerts}}
    WHERE source_ip IS NOT NULL
)
SELECT source_ip, min(ts) AS opened_at, max(ts) AS last_alert_at, min(alert_no) AS first_alert_no,
       count(*) AS alert_count, min(severity) AS severity, list_sort(list(DISTINCT alert_type)) AS alert_types
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source_ip ORDER BY ts) AS ticket FROM marked)
GROUP BY source_ip, ticket
