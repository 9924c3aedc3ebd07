SELECT DISTINCT event_id, ts::DATE AS event_date, source_name, received_at, log_type, ts, source_ip, user_name,
       action, hostname, port, auth_type, method, path, status, bytes_sent, event_code, description
FROM security_events
WHERE ts IS NOT NULL
