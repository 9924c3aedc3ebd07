WITH RECURSIVE queue AS MATERIALIZED (
    SELECT f.*, s.source_order,
           row_number() OVER (PARTITION BY alert_type, source_ip ORDER BY source_order, window_start) AS turn
    FROM {{rule_detection_run}} f JOIN log_sources s USING (source_name)
), decided AS (
    SELECT *, true AS kept, window_start AS last_kept FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.*, q.window_start >= d.last_kept + INTERVAL 300 SECOND,
           CASE WHEN q.window_start >= d.last_kept + INTERVAL 300 SECOND THEN q.window_start ELSE d.last_kept END
    FROM decided d JOIN queue q ON q.alert_type = d.alert_type AND q.source_ip = d.source_ip AND q.turn = d.turn + 1
)
SELECT printf('ALERT_%06d', row_number() OVER (ORDER BY source_order, alert_type, window_start, source_ip))
           AS alert_id,
       alert_type, 'CRITICAL' AS severity, window_start AS ts, source_name, source_ip,
       event_count, threshold, unique_ports, total_connections, description
FROM decided
WHERE kept
