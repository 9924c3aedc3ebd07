SELECT line_id, source_name, log_type, ts, event_code, description, source_ip, user_name, action
FROM {{parsed_lines}}
WHERE kind = 'windows' AND ts IS NOT NULL
