WITH timed AS {{events_in_utc}}
SELECT line_id, source_name, 'event' AS outcome, log_type, utc_ts, source_ip, user_name, action, status FROM timed
UNION ALL
SELECT line_id, source_name, reason, NULL, NULL, NULL, NULL, NULL, NULL
FROM {{parse_quarantine}}
WHERE line_id NOT IN (SELECT line_id FROM timed)
