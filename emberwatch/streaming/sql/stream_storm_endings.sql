WITH marked AS (
    SELECT *, received_at >= lag(received_at) OVER in_order + INTERVAL 300 SECOND AS opens
    FROM incoming_alerts
    WHERE alert_type IS NOT NULL AND ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY alert_type, source_ip ORDER BY received_at, submission_id)
), runs AS (
    SELECT *, count(*) FILTER (opens) OVER in_order AS run,
           submission_id IN (SELECT submission_id FROM {{stream_alert_dedup}}) AS is_kept
    FROM marked
    WINDOW in_order AS (PARTITION BY alert_type, source_ip ORDER BY received_at, submission_id)
)
SELECT first(submission_id ORDER BY received_at, submission_id) AS first_submission_id, alert_type, source_ip,
       min(received_at) AS started_at, max(received_at) + INTERVAL 300 SECOND AS ended_at,
       count(*) AS alert_count, count(*) FILTER (NOT is_kept) AS suppressed
FROM runs
GROUP BY alert_type, source_ip, run
HAVING alert_count > 1 AND ended_at < (SELECT max(received_at) FROM marked)
