WITH RECURSIVE arrivals AS (
    SELECT NULL::BIGINT AS submission_id, NULL::TIMESTAMP AS received_at, alert_type, source_ip, max(ts) AS ts,
           NULL::VARCHAR AS severity
    FROM alert_history
    GROUP BY alert_type, source_ip
    UNION ALL
    SELECT submission_id, received_at, alert_type, source_ip, ts, severity
    FROM incoming_alerts
    WHERE alert_type IS NOT NULL AND ts IS NOT NULL
), queue AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY alert_type, source_ip) AS storm,
           row_number() OVER (PARTITION BY alert_type, source_ip
                              ORDER BY received_at NULLS FIRST, submission_id) AS turn
    FROM arrivals
), decided AS (
    SELECT *, true AS kept, ts AS kept_ts FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.*, q.ts >= d.kept_ts + INTERVAL 300 SECOND,
           CASE WHEN q.ts >= d.kept_ts + INTERVAL 300 SECOND THEN q.ts ELSE d.kept_ts END
    FROM decided d JOIN queue q ON q.storm = d.storm AND q.turn = d.turn + 1
)
SELECT alert_no, NULL::BIGINT AS submission_id, alert_type, severity, ts, source_ip, verdict FROM alert_history
UNION ALL
SELECT (SELECT coalesce(max(alert_no), 0) FROM alert_history)
           + row_number() OVER (ORDER BY received_at, submission_id),
       submission_id, alert_type,
       CASE WHEN severity IN ('CRITICAL', 'HIGH') THEN 'CRITICAL' WHEN severity = 'WARNING' THEN 'WARNING'
            ELSE 'INFO' END,
       ts, source_ip, NULL
FROM decided
WHERE kept AND submission_id IS NOT NULL
