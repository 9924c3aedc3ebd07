WITH RECURSIVE queue AS MATERIALIZED (
    SELECT submission_id, alert_type, source_ip, ts, dense_rank() OVER (ORDER BY alert_type, source_ip) AS storm,
           row_number() OVER (PARTITION BY alert_type, source_ip ORDER BY received_at, submission_id) AS turn
    FROM incoming_alerts
    WHERE alert_type IS NOT NULL AND ts IS NOT NULL
), decided AS (
    SELECT *, submission_id AS kept_id, ts AS kept_ts FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.*,
           CASE WHEN q.ts >= d.kept_ts + INTERVAL 300 SECOND THEN q.submission_id ELSE d.kept_id END,
           CASE WHEN q.ts >= d.kept_ts + INTERVAL 300 SECOND THEN q.ts ELSE d.kept_ts END
    FROM decided d JOIN queue q ON q.storm = d.storm AND q.turn = d.turn + 1
)
SELECT submission_id, alert_type, source_ip, ts,
       CASE WHEN kept_id = submission_id THEN 'kept' WHEN ts < kept_ts THEN 'stale' ELSE 'duplicate' END AS outcome,
       kept_id AS kept_submission_id, count(*) OVER (PARTITION BY kept_id) AS storm_size
FROM decided
