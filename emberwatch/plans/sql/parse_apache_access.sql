SELECT line_id, source_name, log_type, ts, source_ip, user_name, method, path, status, bytes_sent
FROM {{parsed_lines}}
WHERE kind = 'apache' AND ts IS NOT NULL
