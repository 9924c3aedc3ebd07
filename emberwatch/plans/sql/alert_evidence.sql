WITH alerts AS {{engine_run}}, events AS (
    SELECT e.*, l.received_at, l.line FROM {{normalize_log_lines}} e JOIN log_lines l USING (line_id)
), paired AS (
    SELECT a.alert_id, e.line_id, a.alert_type, a.source_ip, e.source_name, e.received_at, e.line,
           e.source_name = a.source_name AND coalesce(CASE a.alert_type
               WHEN 'port_scan' THEN time_bucket(INTERVAL 1 HOUR, e.ts) = a.ts
               ELSE e.action = 'failed_login' AND time_bucket(INTERVAL 5 MINUTE, e.ts) = a.ts END, false) AS is_trigger
    FROM alerts a JOIN events e USING (source_ip)
), anchored AS (
    SELECT *, min(received_at) FILTER (is_trigger) OVER (PARTITION BY alert_id) AS anchor FROM paired
)
SELECT alert_id, line_id, alert_type, source_ip, CASE WHEN is_trigger THEN 'trigger' ELSE 'context' END AS role,
       row_number() OVER (PARTITION BY alert_id ORDER BY received_at, line_id) AS position,
       source_name, received_at, line
FROM anchored
WHERE is_trigger OR received_at BETWEEN anchor - INTERVAL 1 HOUR AND anchor + INTERVAL 1 HOUR
