SELECT event_id, source_name, log_type, ts, source_ip, user_name, action, path
FROM security_events
WHERE source_ip IN (SELECT indicator FROM {{reputation_feed_upsert}})
