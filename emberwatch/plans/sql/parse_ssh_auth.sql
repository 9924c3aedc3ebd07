SELECT line_id, source_name, log_type, ts, hostname, user_name, source_ip, port, action, auth_type
FROM {{parsed_lines}}
WHERE kind = 'ssh' AND ts IS NOT NULL
