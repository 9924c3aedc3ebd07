SELECT line_id, source_name, log_type, ts, source_ip, user_name, action, hostname, port, auth_type,
       method, path, status, bytes_sent, event_code, description
FROM {{parsed_lines}}
WHERE problem IS NULL AND ts IS NOT NULL
