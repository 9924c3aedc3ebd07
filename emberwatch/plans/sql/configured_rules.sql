WITH defaults (rule_name, threshold, window_minutes, severity) AS (
    VALUES ('brute_force', 10, 5, 'CRITICAL'), ('port_scan', 50, 60, 'HIGH'), ('http_errors', 50, 5, 'WARNING')
), in_force AS (
    SELECT setting_id, rule_name, source_name, coalesce(s.threshold, d.threshold) AS threshold,
           coalesce(s.window_minutes, d.window_minutes) AS window_minutes,
           coalesce(s.severity, d.severity) AS severity
    FROM rule_settings s JOIN defaults d USING (rule_name)
    WHERE coalesce(enabled, true) AND coalesce(s.threshold, 0) >= 0 AND coalesce(s.window_minutes, 1) >= 1
)
SELECT setting_id, e.source_name,
       time_bucket(to_minutes(window_minutes), ts, TIMESTAMP '1970-01-01') AS window_start,
       CASE WHEN rule_name = 'http_errors' THEN '*' ELSE source_ip END AS subject,
       rule_name,
       CASE rule_name WHEN 'brute_force' THEN count(*) FILTER (action = 'failed_login')
                      WHEN 'port_scan' THEN count(DISTINCT port)
                      ELSE count(*) FILTER (status BETWEEN 400 AND 599) END AS observed,
       threshold, severity
FROM in_force s JOIN security_events e ON s.source_name IS NULL OR s.source_name = e.source_name
WHERE ts IS NOT NULL AND subject IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 7, 8
HAVING observed > threshold
